WITH iv AS (
  SELECT inventory_id,
         greatest(epoch_us(rental_date), epoch_us(TIMESTAMPTZ '2022-01-01 00:00:00+00')) AS s,
         least(coalesce(epoch_us(return_date), epoch_us(TIMESTAMPTZ '2022-08-01 00:00:00+00')), epoch_us(TIMESTAMPTZ '2022-08-01 00:00:00+00')) AS e
  FROM rental),
v AS (SELECT * FROM iv WHERE e > s),
m AS (SELECT *, max(e) OVER (PARTITION BY inventory_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM v),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END) OVER (PARTITION BY inventory_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM m),
isl AS (SELECT inventory_id, island, max(e) - min(s) AS len FROM g GROUP BY 1, 2),
tot AS (SELECT inventory_id, sum(len) AS us FROM isl GROUP BY 1),
cnt AS (SELECT inventory_id, count(*) AS n FROM rental GROUP BY 1)
SELECT i.inventory_id, coalesce(cnt.n, 0) AS rentals, coalesce(tot.us, 0) / 86400000000.0 AS days_out,
       coalesce(tot.us, 0) / 86400000000.0 / 212 AS utilization
FROM inventory i LEFT JOIN cnt ON cnt.inventory_id = i.inventory_id LEFT JOIN tot ON tot.inventory_id = i.inventory_id
