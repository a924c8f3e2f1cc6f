SELECT c.city || ',' || k.country AS store, m.first_name || ' ' || m.last_name AS manager,
       CAST(sum(p.amount) AS DECIMAL(15,2)) AS total_sales
FROM dpay p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN store s ON s.store_id = i.store_id JOIN address a ON a.address_id = s.address_id
JOIN city c ON c.city_id = a.city_id JOIN country k ON k.country_id = c.country_id
JOIN staff m ON m.staff_id = s.manager_staff_id
GROUP BY s.store_id, c.city, k.country, m.first_name, m.last_name
ORDER BY k.country, c.city
