WITH pf AS (
  SELECT i.film_id, sum(p.amount) AS amt FROM dpay p JOIN rental r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY 1),
rev AS (SELECT fa.actor_id, sum(pf.amt) AS amt FROM film_actor fa JOIN pf ON pf.film_id = fa.film_id GROUP BY 1),
n AS (SELECT actor_id, count(*) AS films FROM film_actor GROUP BY 1)
SELECT a.actor_id, a.first_name, a.last_name, coalesce(n.films, 0) AS films, CAST(coalesce(rev.amt, 0) AS DECIMAL(15,2)) AS revenue
FROM actor a LEFT JOIN n ON n.actor_id = a.actor_id LEFT JOIN rev ON rev.actor_id = a.actor_id
