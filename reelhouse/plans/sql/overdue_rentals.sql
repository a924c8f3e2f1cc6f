WITH o AS (
  SELECT r.rental_id, r.customer_id, f.title,
         make_timestamptz(epoch_us(r.rental_date) + f.rental_duration * 86400000000) AS due_date
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE r.return_date IS NULL)
SELECT o.rental_id, o.customer_id, c.first_name || ' ' || c.last_name AS name, a.phone, o.title, o.due_date,
       CAST(floor((epoch_us(TIMESTAMPTZ '2022-08-01 00:00:00+00') - epoch_us(o.due_date)) / 86400000000) AS BIGINT) AS days_overdue
FROM o LEFT JOIN renter c ON c.customer_id = o.customer_id LEFT JOIN address a ON a.address_id = c.address_id
WHERE o.due_date < TIMESTAMPTZ '2022-08-01 00:00:00+00'
