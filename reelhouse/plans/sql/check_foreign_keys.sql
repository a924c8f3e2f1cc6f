WITH lid AS (
  SELECT source_file, f,
         CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN CAST(f[1] AS BIGINT) END AS id
  FROM el),
ids AS (SELECT source_file, id FROM lid WHERE id IS NOT NULL),
refs AS (
  SELECT 'city' AS t, 'country_id->country' AS c, CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN CAST(f[3] AS BIGINT) END AS k, 'country' AS p FROM lid WHERE source_file = 'city.csv'
  UNION ALL SELECT 'address', 'city_id->city', city_id, 'city' FROM address
  UNION ALL SELECT 'store', 'address_id->address', CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN CAST(f[3] AS BIGINT) END, 'address' FROM lid WHERE source_file = 'store.csv'
  UNION ALL SELECT 'store', 'manager_staff_id->staff', CASE WHEN regexp_matches(f[2], '^[+-]?[0-9]+$') THEN CAST(f[2] AS BIGINT) END, 'staff' FROM lid WHERE source_file = 'store.csv'
  UNION ALL SELECT 'staff', 'address_id->address', address_id, 'address' FROM staff
  UNION ALL SELECT 'staff', 'store_id->store', store_id, 'store' FROM staff
  UNION ALL SELECT 'renter', 'address_id->address', address_id, 'address' FROM renter
  UNION ALL SELECT 'renter', 'store_id->store', store_id, 'store' FROM renter
  UNION ALL SELECT 'film', 'language_id->language', language_id, 'language' FROM film
  UNION ALL SELECT 'film', 'original_language_id->language', original_language_id, 'language' FROM film
  UNION ALL SELECT 'film_actor', 'actor_id->actor', actor_id, 'actor' FROM film_actor
  UNION ALL SELECT 'film_actor', 'film_id->film', film_id, 'film' FROM film_actor
  UNION ALL SELECT 'film_category', 'film_id->film', film_id, 'film' FROM film_category
  UNION ALL SELECT 'film_category', 'category_id->category', category_id, 'category' FROM film_category
  UNION ALL SELECT 'inventory', 'film_id->film', film_id, 'film' FROM inventory
  UNION ALL SELECT 'inventory', 'store_id->store', store_id, 'store' FROM inventory
  UNION ALL SELECT 'rental', 'inventory_id->inventory', inventory_id, 'inventory' FROM rental
  UNION ALL SELECT 'rental', 'customer_id->renter', customer_id, 'renter' FROM rental
  UNION ALL SELECT 'rental', 'staff_id->staff', staff_id, 'staff' FROM rental
  UNION ALL SELECT 'payment', 'customer_id->renter', customer_id, 'renter' FROM payment
  UNION ALL SELECT 'payment', 'staff_id->staff', staff_id, 'staff' FROM payment
  UNION ALL SELECT 'payment', 'rental_id->rental', rental_id, 'rental' FROM payment),
parents AS (
  SELECT 'country' AS p, id FROM ids WHERE source_file = 'country.csv'
  UNION ALL SELECT 'city', id FROM ids WHERE source_file = 'city.csv'
  UNION ALL SELECT 'language', id FROM ids WHERE source_file = 'language.csv'
  UNION ALL SELECT 'category', id FROM ids WHERE source_file = 'category.csv'
  UNION ALL SELECT 'store', id FROM ids WHERE source_file = 'store.csv'
  UNION ALL SELECT 'staff', id FROM ids WHERE source_file = 'staff.csv'
  UNION ALL SELECT 'address', address_id FROM address
  UNION ALL SELECT 'renter', customer_id FROM renter
  UNION ALL SELECT 'actor', actor_id FROM actor
  UNION ALL SELECT 'film', film_id FROM film
  UNION ALL SELECT 'inventory', inventory_id FROM inventory
  UNION ALL SELECT 'rental', rental_id FROM rental)
SELECT r.t AS table_name, r.c AS constraint_name, CAST(r.k AS VARCHAR) AS key, count(*) AS n
FROM refs r WHERE r.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM parents q WHERE q.p = r.p AND q.id = r.k)
GROUP BY 1, 2, 3
