SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS fdate,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(isodow(d) - 1 AS INTEGER) AS dow, dayname(d) AS dow_name, monthname(d) AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter,
       year(d) || '-' || month(d) AS y_m, year(d) || '-' || quarter(d) AS y_q
FROM (SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '2022-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(g)
      UNION ALL SELECT DATE '1900-01-01')
