SELECT i.inventory_id, i.film_id, i.store_id FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id)
