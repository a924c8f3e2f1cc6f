SELECT r.customer_id AS id, r.first_name || ' ' || r.last_name AS name, a.address, a.postal_code AS zip_code, a.phone,
       c.city, k.country, CASE WHEN r.activebool THEN 'active' ELSE '' END AS notes, r.store_id AS sid
FROM renter r JOIN address a ON a.address_id = r.address_id JOIN city c ON c.city_id = a.city_id
JOIN country k ON k.country_id = c.country_id
ORDER BY id LIMIT 25 OFFSET 20
