WITH c AS (SELECT i.store_id, i.film_id, count(*) AS rentals FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY rentals DESC, film_id) AS rank FROM c)
SELECT k.store_id, CAST(k.rank AS INTEGER) AS rank, k.film_id, f.title, k.rentals
FROM k LEFT JOIN film f ON f.film_id = k.film_id WHERE k.rank <= 10
