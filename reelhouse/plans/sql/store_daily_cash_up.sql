WITH p AS (SELECT payment_id, staff_id, rental_id, amount, CAST(payment_date AT TIME ZONE 'UTC' AS DATE) AS day FROM dpay),
t AS (SELECT s.store_id, p.day, count(*) AS n, sum(p.amount) AS amt FROM p JOIN staff s ON s.staff_id = p.staff_id GROUP BY 1, 2),
e AS (SELECT i.store_id, p.day, count(*) AS n, sum(p.amount) AS amt FROM p JOIN rental r ON r.rental_id = p.rental_id
      JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1, 2)
SELECT coalesce(t.store_id, e.store_id) AS store_id, coalesce(t.day, e.day) AS day,
       coalesce(t.n, 0) AS taken_payments, CAST(coalesce(t.amt, 0) AS DECIMAL(15,2)) AS taken,
       coalesce(e.n, 0) AS earned_payments, CAST(coalesce(e.amt, 0) AS DECIMAL(15,2)) AS earned,
       CAST(coalesce(t.amt, 0) - coalesce(e.amt, 0) AS DECIMAL(15,2)) AS difference
FROM t FULL JOIN e ON e.store_id = t.store_id AND e.day = t.day
