SELECT r.customer_id, r.store_id, r.first_name, r.last_name, r.email, r.active,
       a.address,
       CASE WHEN a.address_id IS NULL THEN NULL WHEN coalesce(a.district, '') = '' THEN 'No district' ELSE a.district END AS district,
       c.city, k.country,
       CASE WHEN regexp_matches(a.postal_code, '^[0-9]+$') THEN TRY_CAST(a.postal_code AS BIGINT) END AS zip,
       CASE WHEN regexp_matches(a.phone, '^[0-9]+$') THEN TRY_CAST(a.phone AS BIGINT) END AS phone
FROM renter r
LEFT JOIN address a ON a.address_id = r.address_id
LEFT JOIN city c ON c.city_id = a.city_id
LEFT JOIN country k ON k.country_id = c.country_id
