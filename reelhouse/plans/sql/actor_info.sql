WITH per_cat AS (
  SELECT fa.actor_id, c.category_id, c.name || ': ' || string_agg(f.title, ', ' ORDER BY f.title) AS entry
  FROM film_actor fa JOIN film f ON f.film_id = fa.film_id
  JOIN film_category fc ON fc.film_id = fa.film_id JOIN category c ON c.category_id = fc.category_id
  GROUP BY fa.actor_id, c.category_id, c.name),
info AS (SELECT actor_id, string_agg(DISTINCT entry, ', ' ORDER BY entry) AS film_info FROM per_cat GROUP BY actor_id)
SELECT a.actor_id, a.first_name, a.last_name, i.film_info FROM actor a LEFT JOIN info i ON i.actor_id = a.actor_id
