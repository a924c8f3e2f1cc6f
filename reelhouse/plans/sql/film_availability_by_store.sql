WITH s AS (SELECT i.*, NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL) AS in_stock FROM inventory i)
SELECT film_id, store_id, count(*) AS copies, count(*) FILTER (WHERE in_stock) AS available FROM s GROUP BY 1, 2
