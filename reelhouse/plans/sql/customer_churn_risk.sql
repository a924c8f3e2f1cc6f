WITH m AS (SELECT CAST(g AS DATE) AS month FROM generate_series(DATE '2022-01-01', DATE '2022-07-01', INTERVAL 1 MONTH) t(g)),
c AS (SELECT customer_id, CAST(date_trunc('month', rental_date AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS n
      FROM rental WHERE rental_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND rental_date < TIMESTAMPTZ '2022-08-01 00:00:00+00'
      GROUP BY 1, 2),
g AS (SELECT r.customer_id, m.month, coalesce(c.n, 0) AS rentals FROM renter r CROSS JOIN m
      LEFT JOIN c ON c.customer_id = r.customer_id AND c.month = m.month),
w AS (SELECT *, avg(rentals) OVER (PARTITION BY customer_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS trailing_avg,
             count(*) OVER (PARTITION BY customer_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS prior FROM g)
SELECT customer_id, month, CAST(rentals AS BIGINT) AS rentals, CAST(trailing_avg AS DOUBLE) AS trailing_avg
FROM w WHERE prior = 3 AND trailing_avg > 0 AND rentals < 0.5 * trailing_avg
