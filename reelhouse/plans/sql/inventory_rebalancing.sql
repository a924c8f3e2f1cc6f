WITH s AS (SELECT i.*, NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL) AS in_stock FROM inventory i),
a AS (SELECT film_id, store_id, count(*) FILTER (WHERE in_stock) AS available FROM s GROUP BY 1, 2),
f AS (SELECT film_id,
             coalesce(list_sort(list(store_id) FILTER (WHERE available = 0)), []) AS short_stores,
             coalesce(list_sort(list(store_id) FILTER (WHERE available >= 2)), []) AS spare_stores,
             CAST(coalesce(sum(available - 1) FILTER (WHERE available >= 2), 0) AS BIGINT) AS spare_copies
      FROM a GROUP BY film_id)
SELECT * FROM f WHERE len(short_stores) > 0 AND len(spare_stores) > 0
