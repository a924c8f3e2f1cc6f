SELECT * FROM (
  SELECT f.film_id, f.title,
         EXISTS (SELECT 1 FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id WHERE fa.film_id = f.film_id) AS has_cast,
         EXISTS (SELECT 1 FROM film_category fc JOIN category c ON c.category_id = fc.category_id WHERE fc.film_id = f.film_id) AS has_category
  FROM film f) WHERE NOT has_cast OR NOT has_category
