SELECT CAST(isodow(rental_date AT TIME ZONE 'UTC') - 1 AS INTEGER) AS dow, CAST(hour(rental_date AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS rentals FROM rental GROUP BY 1, 2
