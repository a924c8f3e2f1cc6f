WITH m AS (SELECT CAST(g AS DATE) AS month FROM generate_series(DATE '2022-01-01', DATE '2022-07-01', INTERVAL 1 MONTH) t(g)),
ch AS (
  SELECT r.customer_id, r.rental_date, f.rental_rate AS rate,
         CASE WHEN r.return_date IS NULL THEN 0 ELSE
           greatest(0, epoch_us(r.return_date) - epoch_us(r.rental_date) - f.rental_duration * 86400000000) END AS over_us
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id),
grid AS (SELECT c.customer_id, m.month, CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC' AS cut FROM renter c, m),
b AS (
  SELECT g.customer_id, g.month,
         CAST(coalesce((SELECT sum(rate) FROM ch WHERE ch.customer_id = g.customer_id AND ch.rental_date < g.cut), 0) AS DECIMAL(20,2)) AS rent_fees,
         CAST(floor(coalesce((SELECT sum(over_us) FROM ch WHERE ch.customer_id = g.customer_id AND ch.rental_date < g.cut), 0) / 86400000000) * 1.00 AS DECIMAL(20,2)) AS late_fees,
         CAST(coalesce((SELECT sum(amount) FROM dpay p WHERE p.customer_id = g.customer_id AND p.payment_date < g.cut), 0) AS DECIMAL(20,2)) AS payments
  FROM grid g)
SELECT *, CAST(rent_fees + late_fees - payments AS DECIMAL(20,2)) AS balance FROM b
