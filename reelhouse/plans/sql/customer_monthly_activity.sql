SELECT customer_id, CAST(date_trunc('month', payment_date AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(15,2)) AS amount
FROM dpay GROUP BY 1, 2
