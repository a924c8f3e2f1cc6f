WITH r AS (SELECT staff_id, CAST(date_trunc('month', rental_date AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n FROM rental GROUP BY 1, 2),
p AS (SELECT staff_id, CAST(date_trunc('month', payment_date AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n, sum(amount) AS amt FROM dpay GROUP BY 1, 2)
SELECT coalesce(r.staff_id, p.staff_id) AS staff_id, coalesce(r.month, p.month) AS month,
       coalesce(r.n, 0) AS rentals, coalesce(p.n, 0) AS payments, CAST(coalesce(p.amt, 0) AS DECIMAL(15,2)) AS amount
FROM r FULL JOIN p ON p.staff_id = r.staff_id AND p.month = r.month
