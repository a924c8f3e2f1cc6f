SELECT a.address_id, a.address, a.district, c.city, k.country, a.postal_code AS zip, a.phone
FROM address a LEFT JOIN city c ON c.city_id = a.city_id LEFT JOIN country k ON k.country_id = c.country_id
