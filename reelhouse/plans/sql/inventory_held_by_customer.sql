SELECT i.inventory_id, h.customer_id FROM inventory i LEFT JOIN (
  SELECT inventory_id, arg_max(customer_id, (epoch_us(rental_date), rental_id)) AS customer_id
  FROM rental WHERE return_date IS NULL GROUP BY inventory_id) h ON h.inventory_id = i.inventory_id
