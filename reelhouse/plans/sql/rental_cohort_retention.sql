WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date AT TIME ZONE 'UTC') AS DATE) AS month FROM rental),
c AS (SELECT customer_id, min(month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT c.cohort, a.month, count(*) AS renters FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort, g.month,
       CAST((year(g.month) - year(g.cohort)) * 12 + month(g.month) - month(g.cohort) AS INTEGER) AS months_since,
       g.renters, s.cohort_size, CAST(g.renters AS DOUBLE) / s.cohort_size AS retention
FROM g JOIN s USING (cohort)
