SELECT r.rental_id, r.rental_date, r.inventory_id, r.customer_id, r.return_date, r.staff_id, i.film_id
FROM rental r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
