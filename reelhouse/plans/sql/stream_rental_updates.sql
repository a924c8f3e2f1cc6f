WITH allv AS (SELECT * FROM rental UNION ALL SELECT * FROM rental_updates)
SELECT rental_id, v.rental_date, v.inventory_id, v.customer_id, v.return_date, v.staff_id, v.last_update
FROM (SELECT rental_id, arg_max(allv, last_update) AS v FROM allv GROUP BY rental_id)
