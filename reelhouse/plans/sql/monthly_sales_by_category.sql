SELECT c.name AS category, CAST(date_trunc('month', p.payment_date AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS payments, CAST(sum(p.amount) AS DECIMAL(15,2)) AS amount
FROM dpay p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film_category fc ON fc.film_id = i.film_id JOIN category c ON c.category_id = fc.category_id
GROUP BY 1, 2
