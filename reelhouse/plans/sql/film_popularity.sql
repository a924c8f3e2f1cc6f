WITH pr AS (SELECT rental_id, sum(amount) AS amt FROM dpay GROUP BY 1),
cp AS (SELECT film_id, count(*) AS copies FROM inventory GROUP BY 1),
rn AS (SELECT i.film_id, count(*) AS rentals, sum(pr.amt) AS revenue FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
       LEFT JOIN pr ON pr.rental_id = r.rental_id GROUP BY 1)
SELECT f.film_id, f.title, coalesce(cp.copies, 0) AS copies, coalesce(rn.rentals, 0) AS rentals,
       CAST(coalesce(rn.revenue, 0) AS DECIMAL(15,2)) AS revenue
FROM film f LEFT JOIN cp ON cp.film_id = f.film_id LEFT JOIN rn ON rn.film_id = f.film_id
