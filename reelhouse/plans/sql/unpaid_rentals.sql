SELECT r.rental_id, r.customer_id, r.rental_date, r.return_date FROM rental r
WHERE r.return_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
