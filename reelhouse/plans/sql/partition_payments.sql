SELECT CASE WHEN payment_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND payment_date < TIMESTAMPTZ '2022-08-01 00:00:00+00'
            THEN strftime(payment_date AT TIME ZONE 'UTC', '%Y_%m') ELSE 'rejected' END AS partition,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(15,2)) AS amount
FROM dpay GROUP BY 1
