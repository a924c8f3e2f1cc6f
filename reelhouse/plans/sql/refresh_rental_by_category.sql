SELECT c.name AS category, CAST(sum(p.amount) AS DECIMAL(15,2)) AS total_sales
FROM dpay p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id JOIN film_category fc ON fc.film_id = f.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY c.name ORDER BY total_sales DESC
