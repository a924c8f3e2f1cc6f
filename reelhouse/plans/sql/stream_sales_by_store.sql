SELECT i.store_id, count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(15,2)) AS amount
FROM dpay p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY i.store_id
