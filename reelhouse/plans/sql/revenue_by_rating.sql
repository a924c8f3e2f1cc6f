WITH pr AS (SELECT rental_id, sum(amount) AS amt FROM dpay GROUP BY 1)
SELECT f.rating, count(*) AS rentals, CAST(coalesce(sum(pr.amt), 0) AS DECIMAL(15,2)) AS revenue
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
LEFT JOIN pr ON pr.rental_id = r.rental_id GROUP BY f.rating
