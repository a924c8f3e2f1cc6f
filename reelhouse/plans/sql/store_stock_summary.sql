WITH s AS (SELECT i.*, NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL) AS in_stock FROM inventory i)
SELECT store_id, count(*) AS copies, count(*) FILTER (WHERE in_stock) AS in_stock,
       count(*) FILTER (WHERE NOT in_stock) AS out, count(DISTINCT film_id) AS films
FROM s GROUP BY store_id
