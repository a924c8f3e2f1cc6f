SELECT c.* FROM renter c WHERE c.customer_id IN (
  SELECT customer_id FROM dpay
  WHERE payment_date >= TIMESTAMPTZ '2022-04-01 00:00:00+00' AND payment_date < TIMESTAMPTZ '2022-05-01 00:00:00+00'
  GROUP BY customer_id HAVING count(*) > 7 AND sum(amount) > 20.00)
