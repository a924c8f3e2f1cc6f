SELECT s.staff_id AS id, s.first_name || ' ' || s.last_name AS name, a.address, a.postal_code AS zip_code, a.phone,
       c.city, k.country, s.store_id AS sid
FROM staff s JOIN address a ON a.address_id = s.address_id JOIN city c ON c.city_id = a.city_id
JOIN country k ON k.country_id = c.country_id
