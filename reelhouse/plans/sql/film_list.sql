WITH cast_names AS (
  SELECT fa.film_id, string_agg(a.first_name || ' ' || a.last_name, ', ' ORDER BY a.first_name || ' ' || a.last_name) AS actors
  FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id GROUP BY fa.film_id),
cats AS (SELECT DISTINCT fc.film_id, c.name AS category FROM film_category fc JOIN category c ON c.category_id = fc.category_id)
SELECT f.film_id AS fid, f.title, f.description, k.category, f.rental_rate AS price, f.length, f.rating, n.actors
FROM film f JOIN cast_names n ON n.film_id = f.film_id JOIN cats k ON k.film_id = f.film_id
