WITH days AS (SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(g)),
s AS (SELECT CAST(rental_date AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS n FROM rental GROUP BY 1),
b AS (SELECT CAST(return_date AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS n FROM rental WHERE return_date IS NOT NULL GROUP BY 1),
p AS (SELECT CAST(payment_date AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS n, sum(amount) AS amt FROM dpay GROUP BY 1)
SELECT CAST(strftime(days.d, '%Y%m%d') AS INTEGER) AS date_id, coalesce(s.n, 0) AS rentals, coalesce(b.n, 0) AS returns,
       coalesce(p.n, 0) AS payments, CAST(coalesce(p.amt, 0) AS DECIMAL(15,2)) AS amount
FROM days LEFT JOIN s ON s.d = days.d LEFT JOIN b ON b.d = days.d LEFT JOIN p ON p.d = days.d
