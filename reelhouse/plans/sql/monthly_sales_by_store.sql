SELECT i.store_id, CAST(date_trunc('month', p.payment_date AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(15,2)) AS amount
FROM dpay p LEFT JOIN rental r ON r.rental_id = p.rental_id LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1, 2
