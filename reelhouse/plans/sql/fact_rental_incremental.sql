WITH allv AS (SELECT * FROM rental UNION ALL SELECT * FROM rental_updates),
cur AS (SELECT rental_id, v.rental_date, v.inventory_id, v.customer_id, v.return_date, v.staff_id
        FROM (SELECT rental_id, arg_max(allv, last_update) AS v FROM allv GROUP BY rental_id))
SELECT c.*, i.film_id FROM cur c LEFT JOIN inventory i ON i.inventory_id = c.inventory_id
