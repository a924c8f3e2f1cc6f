SELECT c.city_id, c.city, k.country FROM city c LEFT JOIN country k ON k.country_id = c.country_id
