WITH x AS (
  SELECT i.store_id, (epoch_us(r.return_date) - epoch_us(r.rental_date)) > f.rental_duration * 86400000000 AS late
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  WHERE r.return_date IS NOT NULL)
SELECT store_id, count(*) AS returned, count(*) FILTER (WHERE late) AS late,
       CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_rate
FROM x GROUP BY store_id
