WITH r AS (
  SELECT rental_id AS row_id, unnest([
    CASE WHEN NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = x.inventory_id) THEN 'missing_inventory' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM renter c WHERE c.customer_id = x.customer_id) THEN 'missing_customer' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM staff s WHERE s.staff_id = x.staff_id) THEN 'missing_staff' END,
    CASE WHEN x.return_date < x.rental_date THEN 'returned_before_rented' END]) AS reason
  FROM rental x),
p AS (
  SELECT payment_id AS row_id, unnest([
    CASE WHEN NOT EXISTS (SELECT 1 FROM rental r WHERE r.rental_id = x.rental_id) THEN 'missing_rental' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM renter c WHERE c.customer_id = x.customer_id) THEN 'missing_customer' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM staff s WHERE s.staff_id = x.staff_id) THEN 'missing_staff' END,
    CASE WHEN x.amount < 0 THEN 'negative_amount' END,
    CASE WHEN x.payment_date < TIMESTAMPTZ '2022-01-01 00:00:00+00' OR x.payment_date >= TIMESTAMPTZ '2022-08-01 00:00:00+00' THEN 'out_of_range' END]) AS reason
  FROM dpay x)
SELECT 'rental' AS table_name, row_id, reason FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT 'payment', row_id, reason FROM p WHERE reason IS NOT NULL
