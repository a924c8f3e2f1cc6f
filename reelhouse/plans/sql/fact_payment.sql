SELECT p.payment_id, p.customer_id, p.staff_id, p.rental_id, r.inventory_id, i.film_id, p.amount, p.payment_date
FROM dpay p LEFT JOIN rental r ON r.rental_id = p.rental_id LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
