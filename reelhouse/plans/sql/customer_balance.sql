WITH ch AS (
  SELECT r.customer_id, sum(f.rental_rate) AS rent,
         sum(CASE WHEN r.return_date IS NULL THEN 0 ELSE
             greatest(0, epoch_us(r.return_date) - epoch_us(r.rental_date) - f.rental_duration * 86400000000) END) AS over_us
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE r.rental_date <= TIMESTAMPTZ '2022-08-01 00:00:00+00' GROUP BY 1),
p AS (SELECT customer_id, sum(amount) AS paid FROM dpay WHERE payment_date <= TIMESTAMPTZ '2022-08-01 00:00:00+00' GROUP BY 1),
b AS (
  SELECT c.customer_id, CAST(coalesce(ch.rent, 0) AS DECIMAL(20,2)) AS rent_fees,
         CAST(floor(coalesce(ch.over_us, 0) / 86400000000) * 1.00 AS DECIMAL(20,2)) AS late_fees,
         CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS payments
  FROM renter c LEFT JOIN ch ON ch.customer_id = c.customer_id LEFT JOIN p ON p.customer_id = c.customer_id)
SELECT *, CAST(rent_fees + late_fees - payments AS DECIMAL(20,2)) AS balance FROM b
