WITH tc AS (
  SELECT actor_id,
         array_to_string(list_transform(regexp_extract_all(first_name, '(\p{L}+|[^\p{L}]+)'),
           lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(substr(x, 1, 1)) || lower(substr(x, 2)) ELSE x END), '')
         || ' ' ||
         array_to_string(list_transform(regexp_extract_all(last_name, '(\p{L}+|[^\p{L}]+)'),
           lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(substr(x, 1, 1)) || lower(substr(x, 2)) ELSE x END), '') AS name
  FROM actor),
fa AS (SELECT fa.film_id, list_sort(list(DISTINCT tc.name)) AS actor FROM film_actor fa JOIN tc ON tc.actor_id = fa.actor_id GROUP BY 1)
SELECT f.film_id, f.title, f.description, c.name AS category, rtrim(l.name) AS language, f.rating, f.release_year,
       f.rental_duration, coalesce(fa.actor, ['UNKNOWN NAME']) AS actor, f.special_features, f.fulltext, f.length,
       f.rental_rate, f.replacement_cost
FROM film f LEFT JOIN film_category fc ON fc.film_id = f.film_id LEFT JOIN category c ON c.category_id = fc.category_id
LEFT JOIN language l ON l.language_id = f.language_id LEFT JOIN fa ON fa.film_id = f.film_id
