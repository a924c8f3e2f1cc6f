SELECT i.inventory_id, i.film_id, s.manager_staff_id, a.address, a.district, c.city, k.country
FROM inventory i
LEFT JOIN store s ON s.store_id = i.store_id
LEFT JOIN address a ON a.address_id = s.address_id
LEFT JOIN city c ON c.city_id = a.city_id
LEFT JOIN country k ON k.country_id = c.country_id
