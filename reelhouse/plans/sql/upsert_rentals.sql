WITH ch AS (SELECT DISTINCT * FROM rental_updates),
w AS (SELECT rental_id, arg_max(ch, last_update) AS v FROM ch GROUP BY rental_id)
SELECT r.* FROM rental r WHERE r.rental_id NOT IN (SELECT rental_id FROM w)
UNION ALL
SELECT w.rental_id, w.v.rental_date, w.v.inventory_id, w.v.customer_id, w.v.return_date, w.v.staff_id,
       TIMESTAMPTZ '2022-08-01 00:00:00+00' FROM w
