-- Counts of rows breaking each value rule, per table and column; rows with no violation are left out.
WITH c_country AS (SELECT count(*) FILTER (WHERE country_id IS NULL) AS r0, count(*) FILTER (WHERE country IS NULL) AS r1, count(*) FILTER (WHERE last_update IS NULL) AS r2 FROM (SELECT CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS country_id, f[2] AS country, TRY_CAST(f[3] AS TIMESTAMPTZ) AS last_update FROM el WHERE source_file = 'country.csv') x),
c_city AS (SELECT count(*) FILTER (WHERE city_id IS NULL) AS r0, count(*) FILTER (WHERE city IS NULL) AS r1, count(*) FILTER (WHERE country_id IS NULL) AS r2, count(*) FILTER (WHERE last_update IS NULL) AS r3 FROM (SELECT CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS city_id, f[2] AS city, CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS BIGINT) END AS country_id, TRY_CAST(f[4] AS TIMESTAMPTZ) AS last_update FROM el WHERE source_file = 'city.csv') x),
c_language AS (SELECT count(*) FILTER (WHERE language_id IS NULL) AS r0, count(*) FILTER (WHERE name IS NULL) AS r1, count(*) FILTER (WHERE last_update IS NULL) AS r2, count(*) FILTER (WHERE length(name) > 20) AS r3 FROM (SELECT CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS language_id, f[2] AS name, TRY_CAST(f[3] AS TIMESTAMPTZ) AS last_update FROM el WHERE source_file = 'language.csv') x),
c_category AS (SELECT count(*) FILTER (WHERE category_id IS NULL) AS r0, count(*) FILTER (WHERE name IS NULL) AS r1, count(*) FILTER (WHERE last_update IS NULL) AS r2 FROM (SELECT CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS category_id, f[2] AS name, TRY_CAST(f[3] AS TIMESTAMPTZ) AS last_update FROM el WHERE source_file = 'category.csv') x),
c_store AS (SELECT count(*) FILTER (WHERE store_id IS NULL) AS r0, count(*) FILTER (WHERE manager_staff_id IS NULL) AS r1, count(*) FILTER (WHERE address_id IS NULL) AS r2, count(*) FILTER (WHERE last_update IS NULL) AS r3 FROM (SELECT CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS store_id, CASE WHEN regexp_matches(f[2], '^[+-]?[0-9]+$') THEN TRY_CAST(f[2] AS BIGINT) END AS manager_staff_id, CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS BIGINT) END AS address_id, TRY_CAST(f[4] AS TIMESTAMPTZ) AS last_update FROM el WHERE source_file = 'store.csv') x),
c_staff AS (SELECT count(*) FILTER (WHERE staff_id IS NULL) AS r0, count(*) FILTER (WHERE first_name IS NULL) AS r1, count(*) FILTER (WHERE last_name IS NULL) AS r2, count(*) FILTER (WHERE address_id IS NULL) AS r3, count(*) FILTER (WHERE store_id IS NULL) AS r4, count(*) FILTER (WHERE active IS NULL) AS r5, count(*) FILTER (WHERE username IS NULL) AS r6, count(*) FILTER (WHERE last_update IS NULL) AS r7 FROM (SELECT CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS BIGINT) END AS staff_id, f[2] AS first_name, f[3] AS last_name, CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') THEN TRY_CAST(f[4] AS BIGINT) END AS address_id, f[5] AS email, CASE WHEN regexp_matches(f[6], '^[+-]?[0-9]+$') THEN TRY_CAST(f[6] AS BIGINT) END AS store_id, CASE f[7] WHEN 't' THEN TRUE WHEN 'f' THEN FALSE END AS active, f[8] AS username, f[9] AS password, TRY_CAST(f[10] AS TIMESTAMPTZ) AS last_update, CASE WHEN regexp_matches(f[11], '^\\x([0-9a-fA-F]{2})*$') THEN unhex(substr(f[11], 3)) END AS picture FROM el WHERE source_file = 'staff.csv') x),
c_address AS (SELECT count(*) FILTER (WHERE address_id IS NULL) AS r0, count(*) FILTER (WHERE address IS NULL) AS r1, count(*) FILTER (WHERE district IS NULL) AS r2, count(*) FILTER (WHERE city_id IS NULL) AS r3, count(*) FILTER (WHERE phone IS NULL) AS r4, count(*) FILTER (WHERE last_update IS NULL) AS r5 FROM address x),
c_renter AS (SELECT count(*) FILTER (WHERE customer_id IS NULL) AS r0, count(*) FILTER (WHERE store_id IS NULL) AS r1, count(*) FILTER (WHERE first_name IS NULL) AS r2, count(*) FILTER (WHERE last_name IS NULL) AS r3, count(*) FILTER (WHERE address_id IS NULL) AS r4, count(*) FILTER (WHERE activebool IS NULL) AS r5, count(*) FILTER (WHERE create_date IS NULL) AS r6 FROM renter x),
c_actor AS (SELECT count(*) FILTER (WHERE actor_id IS NULL) AS r0, count(*) FILTER (WHERE first_name IS NULL) AS r1, count(*) FILTER (WHERE last_name IS NULL) AS r2, count(*) FILTER (WHERE last_update IS NULL) AS r3 FROM actor x),
c_film AS (SELECT count(*) FILTER (WHERE film_id IS NULL) AS r0, count(*) FILTER (WHERE title IS NULL) AS r1, count(*) FILTER (WHERE language_id IS NULL) AS r2, count(*) FILTER (WHERE rental_duration IS NULL) AS r3, count(*) FILTER (WHERE rental_rate IS NULL) AS r4, count(*) FILTER (WHERE replacement_cost IS NULL) AS r5, count(*) FILTER (WHERE last_update IS NULL) AS r6, count(*) FILTER (WHERE fulltext IS NULL) AS r7, count(*) FILTER (WHERE rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')) AS r8, count(*) FILTER (WHERE release_year IS NOT NULL AND release_year NOT BETWEEN 1901 AND 2155) AS r9 FROM film x),
c_film_actor AS (SELECT count(*) FILTER (WHERE actor_id IS NULL) AS r0, count(*) FILTER (WHERE film_id IS NULL) AS r1, count(*) FILTER (WHERE last_update IS NULL) AS r2 FROM film_actor x),
c_film_category AS (SELECT count(*) FILTER (WHERE film_id IS NULL) AS r0, count(*) FILTER (WHERE category_id IS NULL) AS r1, count(*) FILTER (WHERE last_update IS NULL) AS r2 FROM film_category x),
c_inventory AS (SELECT count(*) FILTER (WHERE inventory_id IS NULL) AS r0, count(*) FILTER (WHERE film_id IS NULL) AS r1, count(*) FILTER (WHERE store_id IS NULL) AS r2, count(*) FILTER (WHERE last_update IS NULL) AS r3 FROM inventory x),
c_rental AS (SELECT count(*) FILTER (WHERE rental_id IS NULL) AS r0, count(*) FILTER (WHERE rental_date IS NULL) AS r1, count(*) FILTER (WHERE inventory_id IS NULL) AS r2, count(*) FILTER (WHERE customer_id IS NULL) AS r3, count(*) FILTER (WHERE staff_id IS NULL) AS r4, count(*) FILTER (WHERE last_update IS NULL) AS r5 FROM rental x),
c_payment AS (SELECT count(*) FILTER (WHERE payment_id IS NULL) AS r0, count(*) FILTER (WHERE customer_id IS NULL) AS r1, count(*) FILTER (WHERE staff_id IS NULL) AS r2, count(*) FILTER (WHERE rental_id IS NULL) AS r3, count(*) FILTER (WHERE amount IS NULL) AS r4, count(*) FILTER (WHERE payment_date IS NULL) AS r5 FROM payment x)
SELECT * FROM (
SELECT 'country' AS table_name, 'country_id' AS column_name, 'not_null' AS rule, r0 AS n FROM c_country UNION ALL SELECT 'country' AS table_name, 'country' AS column_name, 'not_null' AS rule, r1 AS n FROM c_country UNION ALL SELECT 'country' AS table_name, 'last_update' AS column_name, 'not_null' AS rule, r2 AS n FROM c_country
UNION ALL
SELECT 'city' AS table_name, 'city_id' AS column_name, 'not_null' AS rule, r0 AS n FROM c_city UNION ALL SELECT 'city' AS table_name, 'city' AS column_name, 'not_null' AS rule, r1 AS n FROM c_city UNION ALL SELECT 'city' AS table_name, 'country_id' AS column_name, 'not_null' AS rule, r2 AS n FROM c_city UNION ALL SELECT 'city' AS table_name, 'last_update' AS column_name, 'not_null' AS rule, r3 AS n FROM c_city
UNION ALL
SELECT 'language' AS table_name, 'language_id' AS column_name, 'not_null' AS rule, r0 AS n FROM c_language UNION ALL SELECT 'language' AS table_name, 'name' AS column_name, 'not_null' AS rule, r1 AS n FROM c_language UNION ALL SELECT 'language' AS table_name, 'last_update' AS column_name, 'not_null' AS rule, r2 AS n FROM c_language UNION ALL SELECT 'language' AS table_name, 'name' AS column_name, 'length' AS rule, r3 AS n FROM c_language
UNION ALL
SELECT 'category' AS table_name, 'category_id' AS column_name, 'not_null' AS rule, r0 AS n FROM c_category UNION ALL SELECT 'category' AS table_name, 'name' AS column_name, 'not_null' AS rule, r1 AS n FROM c_category UNION ALL SELECT 'category' AS table_name, 'last_update' AS column_name, 'not_null' AS rule, r2 AS n FROM c_category
UNION ALL
SELECT 'store' AS table_name, 'store_id' AS column_name, 'not_null' AS rule, r0 AS n FROM c_store UNION ALL SELECT 'store' AS table_name, 'manager_staff_id' AS column_name, 'not_null' AS rule, r1 AS n FROM c_store UNION ALL SELECT 'store' AS table_name, 'address_id' AS column_name, 'not_null' AS rule, r2 AS n FROM c_store UNION ALL SELECT 'store' AS table_name, 'last_update' AS column_name, 'not_null' AS rule, r3 AS n FROM c_store
UNION ALL
SELECT 'staff' AS table_name, 'staff_id' AS column_name, 'not_null' AS rule, r0 AS n FROM c_staff UNION ALL SELECT 'staff' AS table_name, 'first_name' AS column_name, 'not_null' AS rule, r1 AS n FROM c_staff UNION ALL SELECT 'staff' AS table_name, 'last_name' AS column_name, 'not_null' AS rule, r2 AS n FROM c_staff UNION ALL SELECT 'staff' AS table_name, 'address_id' AS column_name, 'not_null' AS rule, r3 AS n FROM c_staff UNION ALL SELECT 'staff' AS table_name, 'store_id' AS column_name, 'not_null' AS rule, r4 AS n FROM c_staff UNION ALL SELECT 'staff' AS table_name, 'active' AS column_name, 'not_null' AS rule, r5 AS n FROM c_staff UNION ALL SELECT 'staff' AS table_name, 'username' AS column_name, 'not_null' AS rule, r6 AS n FROM c_staff UNION ALL SELECT 'staff' AS table_name, 'last_update' AS column_name, 'not_null' AS rule, r7 AS n FROM c_staff
UNION ALL
SELECT 'address' AS table_name, 'address_id' AS column_name, 'not_null' AS rule, r0 AS n FROM c_address UNION ALL SELECT 'address' AS table_name, 'address' AS column_name, 'not_null' AS rule, r1 AS n FROM c_address UNION ALL SELECT 'address' AS table_name, 'district' AS column_name, 'not_null' AS rule, r2 AS n FROM c_address UNION ALL SELECT 'address' AS table_name, 'city_id' AS column_name, 'not_null' AS rule, r3 AS n FROM c_address UNION ALL SELECT 'address' AS table_name, 'phone' AS column_name, 'not_null' AS rule, r4 AS n FROM c_address UNION ALL SELECT 'address' AS table_name, 'last_update' AS column_name, 'not_null' AS rule, r5 AS n FROM c_address
UNION ALL
SELECT 'renter' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, r0 AS n FROM c_renter UNION ALL SELECT 'renter' AS table_name, 'store_id' AS column_name, 'not_null' AS rule, r1 AS n FROM c_renter UNION ALL SELECT 'renter' AS table_name, 'first_name' AS column_name, 'not_null' AS rule, r2 AS n FROM c_renter UNION ALL SELECT 'renter' AS table_name, 'last_name' AS column_name, 'not_null' AS rule, r3 AS n FROM c_renter UNION ALL SELECT 'renter' AS table_name, 'address_id' AS column_name, 'not_null' AS rule, r4 AS n FROM c_renter UNION ALL SELECT 'renter' AS table_name, 'activebool' AS column_name, 'not_null' AS rule, r5 AS n FROM c_renter UNION ALL SELECT 'renter' AS table_name, 'create_date' AS column_name, 'not_null' AS rule, r6 AS n FROM c_renter
UNION ALL
SELECT 'actor' AS table_name, 'actor_id' AS column_name, 'not_null' AS rule, r0 AS n FROM c_actor UNION ALL SELECT 'actor' AS table_name, 'first_name' AS column_name, 'not_null' AS rule, r1 AS n FROM c_actor UNION ALL SELECT 'actor' AS table_name, 'last_name' AS column_name, 'not_null' AS rule, r2 AS n FROM c_actor UNION ALL SELECT 'actor' AS table_name, 'last_update' AS column_name, 'not_null' AS rule, r3 AS n FROM c_actor
UNION ALL
SELECT 'film' AS table_name, 'film_id' AS column_name, 'not_null' AS rule, r0 AS n FROM c_film UNION ALL SELECT 'film' AS table_name, 'title' AS column_name, 'not_null' AS rule, r1 AS n FROM c_film UNION ALL SELECT 'film' AS table_name, 'language_id' AS column_name, 'not_null' AS rule, r2 AS n FROM c_film UNION ALL SELECT 'film' AS table_name, 'rental_duration' AS column_name, 'not_null' AS rule, r3 AS n FROM c_film UNION ALL SELECT 'film' AS table_name, 'rental_rate' AS column_name, 'not_null' AS rule, r4 AS n FROM c_film UNION ALL SELECT 'film' AS table_name, 'replacement_cost' AS column_name, 'not_null' AS rule, r5 AS n FROM c_film UNION ALL SELECT 'film' AS table_name, 'last_update' AS column_name, 'not_null' AS rule, r6 AS n FROM c_film UNION ALL SELECT 'film' AS table_name, 'fulltext' AS column_name, 'not_null' AS rule, r7 AS n FROM c_film UNION ALL SELECT 'film' AS table_name, 'rating' AS column_name, 'enum' AS rule, r8 AS n FROM c_film UNION ALL SELECT 'film' AS table_name, 'release_year' AS column_name, 'range' AS rule, r9 AS n FROM c_film
UNION ALL
SELECT 'film_actor' AS table_name, 'actor_id' AS column_name, 'not_null' AS rule, r0 AS n FROM c_film_actor UNION ALL SELECT 'film_actor' AS table_name, 'film_id' AS column_name, 'not_null' AS rule, r1 AS n FROM c_film_actor UNION ALL SELECT 'film_actor' AS table_name, 'last_update' AS column_name, 'not_null' AS rule, r2 AS n FROM c_film_actor
UNION ALL
SELECT 'film_category' AS table_name, 'film_id' AS column_name, 'not_null' AS rule, r0 AS n FROM c_film_category UNION ALL SELECT 'film_category' AS table_name, 'category_id' AS column_name, 'not_null' AS rule, r1 AS n FROM c_film_category UNION ALL SELECT 'film_category' AS table_name, 'last_update' AS column_name, 'not_null' AS rule, r2 AS n FROM c_film_category
UNION ALL
SELECT 'inventory' AS table_name, 'inventory_id' AS column_name, 'not_null' AS rule, r0 AS n FROM c_inventory UNION ALL SELECT 'inventory' AS table_name, 'film_id' AS column_name, 'not_null' AS rule, r1 AS n FROM c_inventory UNION ALL SELECT 'inventory' AS table_name, 'store_id' AS column_name, 'not_null' AS rule, r2 AS n FROM c_inventory UNION ALL SELECT 'inventory' AS table_name, 'last_update' AS column_name, 'not_null' AS rule, r3 AS n FROM c_inventory
UNION ALL
SELECT 'rental' AS table_name, 'rental_id' AS column_name, 'not_null' AS rule, r0 AS n FROM c_rental UNION ALL SELECT 'rental' AS table_name, 'rental_date' AS column_name, 'not_null' AS rule, r1 AS n FROM c_rental UNION ALL SELECT 'rental' AS table_name, 'inventory_id' AS column_name, 'not_null' AS rule, r2 AS n FROM c_rental UNION ALL SELECT 'rental' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, r3 AS n FROM c_rental UNION ALL SELECT 'rental' AS table_name, 'staff_id' AS column_name, 'not_null' AS rule, r4 AS n FROM c_rental UNION ALL SELECT 'rental' AS table_name, 'last_update' AS column_name, 'not_null' AS rule, r5 AS n FROM c_rental
UNION ALL
SELECT 'payment' AS table_name, 'payment_id' AS column_name, 'not_null' AS rule, r0 AS n FROM c_payment UNION ALL SELECT 'payment' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, r1 AS n FROM c_payment UNION ALL SELECT 'payment' AS table_name, 'staff_id' AS column_name, 'not_null' AS rule, r2 AS n FROM c_payment UNION ALL SELECT 'payment' AS table_name, 'rental_id' AS column_name, 'not_null' AS rule, r3 AS n FROM c_payment UNION ALL SELECT 'payment' AS table_name, 'amount' AS column_name, 'not_null' AS rule, r4 AS n FROM c_payment UNION ALL SELECT 'payment' AS table_name, 'payment_date' AS column_name, 'not_null' AS rule, r5 AS n FROM c_payment
) WHERE n > 0
