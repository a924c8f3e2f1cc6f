WITH v AS (
  SELECT source_file,
         CASE source_file
           WHEN 'country.csv' THEN nf = 3 AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND f[2] IS NOT NULL AND TRY_CAST(f[3] AS TIMESTAMPTZ) IS NOT NULL
           WHEN 'city.csv' THEN nf = 4 AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND f[2] IS NOT NULL AND regexp_matches(f[3], '^[+-]?[0-9]+$') AND TRY_CAST(f[4] AS TIMESTAMPTZ) IS NOT NULL
           WHEN 'language.csv' THEN nf = 3 AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND f[2] IS NOT NULL AND TRY_CAST(f[3] AS TIMESTAMPTZ) IS NOT NULL
           WHEN 'category.csv' THEN nf = 3 AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND f[2] IS NOT NULL AND TRY_CAST(f[3] AS TIMESTAMPTZ) IS NOT NULL
           WHEN 'store.csv' THEN nf = 4 AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND regexp_matches(f[2], '^[+-]?[0-9]+$') AND regexp_matches(f[3], '^[+-]?[0-9]+$') AND TRY_CAST(f[4] AS TIMESTAMPTZ) IS NOT NULL
           WHEN 'staff.csv' THEN nf = 11 AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND f[2] IS NOT NULL AND f[3] IS NOT NULL
             AND regexp_matches(f[4], '^[+-]?[0-9]+$') AND regexp_matches(f[6], '^[+-]?[0-9]+$') AND f[7] IN ('t', 'f')
             AND f[8] IS NOT NULL AND TRY_CAST(f[10] AS TIMESTAMPTZ) IS NOT NULL
             AND (f[11] IS NULL OR regexp_matches(f[11], '^\\x([0-9a-fA-F]{2})*$'))
           ELSE FALSE END AS ok
  FROM el)
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE coalesce(ok, FALSE)) AS loaded,
       count(*) FILTER (WHERE NOT coalesce(ok, FALSE)) AS rejected
FROM v GROUP BY source_file
