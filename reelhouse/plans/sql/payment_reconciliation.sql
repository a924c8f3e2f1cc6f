WITH pr AS (SELECT rental_id, sum(amount) AS amt FROM dpay GROUP BY 1),
x AS (
  SELECT r.rental_id, r.customer_id,
         CAST(f.rental_rate + 1.00 * CASE WHEN r.return_date IS NULL THEN 0 ELSE
           floor(greatest(0, epoch_us(r.return_date) - epoch_us(r.rental_date) - f.rental_duration * 86400000000) / 86400000000) END
           AS DECIMAL(15,2)) AS charge,
         pr.amt
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  LEFT JOIN pr ON pr.rental_id = r.rental_id)
SELECT rental_id, customer_id, charge, CAST(coalesce(amt, 0) AS DECIMAL(15,2)) AS paid,
       CAST(coalesce(amt, 0) - charge AS DECIMAL(15,2)) AS difference,
       CASE WHEN amt IS NULL THEN 'unpaid' WHEN amt = charge THEN 'paid' WHEN amt > charge THEN 'over' ELSE 'under' END AS status
FROM x
