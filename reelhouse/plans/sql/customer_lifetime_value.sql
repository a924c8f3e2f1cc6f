WITH r AS (SELECT customer_id, count(*) AS n, min(rental_date) AS first_rental, max(rental_date) AS last_rental FROM rental GROUP BY 1),
p AS (SELECT customer_id, count(*) AS n, sum(amount) AS total FROM dpay GROUP BY 1)
SELECT c.customer_id, coalesce(r.n, 0) AS rentals, r.first_rental, r.last_rental, coalesce(p.n, 0) AS payments,
       CAST(coalesce(p.total, 0) AS DECIMAL(15,2)) AS total_paid, CAST(p.total AS DOUBLE) / p.n AS avg_payment
FROM renter c LEFT JOIN r ON r.customer_id = c.customer_id LEFT JOIN p ON p.customer_id = c.customer_id
