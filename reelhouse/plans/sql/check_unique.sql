WITH k AS (
  SELECT 'country' AS t, 'country_id' AS c, CAST(CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN CAST(f[1] AS BIGINT) END AS VARCHAR) AS k FROM el WHERE source_file = 'country.csv'
  UNION ALL SELECT 'city', 'city_id', CAST(CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN CAST(f[1] AS BIGINT) END AS VARCHAR) FROM el WHERE source_file = 'city.csv'
  UNION ALL SELECT 'language', 'language_id', CAST(CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN CAST(f[1] AS BIGINT) END AS VARCHAR) FROM el WHERE source_file = 'language.csv'
  UNION ALL SELECT 'category', 'category_id', CAST(CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN CAST(f[1] AS BIGINT) END AS VARCHAR) FROM el WHERE source_file = 'category.csv'
  UNION ALL SELECT 'store', 'store_id', CAST(CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN CAST(f[1] AS BIGINT) END AS VARCHAR) FROM el WHERE source_file = 'store.csv'
  UNION ALL SELECT 'store', 'manager_staff_id', CAST(CASE WHEN regexp_matches(f[2], '^[+-]?[0-9]+$') THEN CAST(f[2] AS BIGINT) END AS VARCHAR) FROM el WHERE source_file = 'store.csv'
  UNION ALL SELECT 'staff', 'staff_id', CAST(staff_id AS VARCHAR) FROM staff
  UNION ALL SELECT 'address', 'address_id', CAST(address_id AS VARCHAR) FROM address
  UNION ALL SELECT 'renter', 'customer_id', CAST(customer_id AS VARCHAR) FROM renter
  UNION ALL SELECT 'actor', 'actor_id', CAST(actor_id AS VARCHAR) FROM actor
  UNION ALL SELECT 'film', 'film_id', CAST(film_id AS VARCHAR) FROM film
  UNION ALL SELECT 'film_actor', 'actor_id,film_id', CASE WHEN actor_id IS NOT NULL AND film_id IS NOT NULL THEN actor_id || ',' || film_id END FROM film_actor
  UNION ALL SELECT 'film_category', 'film_id,category_id', CASE WHEN film_id IS NOT NULL AND category_id IS NOT NULL THEN film_id || ',' || category_id END FROM film_category
  UNION ALL SELECT 'inventory', 'inventory_id', CAST(inventory_id AS VARCHAR) FROM inventory
  UNION ALL SELECT 'rental', 'rental_id', CAST(rental_id AS VARCHAR) FROM rental
  UNION ALL SELECT 'rental', 'rental_date,inventory_id,customer_id',
    CASE WHEN rental_date IS NOT NULL AND inventory_id IS NOT NULL AND customer_id IS NOT NULL
         THEN strftime(rental_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') || ',' || inventory_id || ',' || customer_id END FROM rental
  UNION ALL SELECT 'payment', 'payment_date,payment_id',
    CASE WHEN payment_date IS NOT NULL AND payment_id IS NOT NULL
         THEN strftime(payment_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') || ',' || payment_id END FROM payment)
SELECT t AS table_name, c AS constraint_name, k AS key, count(*) AS n FROM k WHERE k IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
