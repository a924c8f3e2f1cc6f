SELECT c.name AS category, count(*) AS returned,
       avg((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 86400000000.0) AS avg_days,
       max((epoch_us(r.return_date) - epoch_us(r.rental_date)) / 86400000000.0) AS max_days
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film_category fc ON fc.film_id = i.film_id JOIN category c ON c.category_id = fc.category_id
WHERE r.return_date IS NOT NULL GROUP BY c.name
