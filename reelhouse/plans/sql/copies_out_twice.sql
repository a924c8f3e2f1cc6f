SELECT inventory_id, count(*) AS open_rentals, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM rental WHERE return_date IS NULL GROUP BY inventory_id HAVING count(*) >= 2
