-- The six lookups held as raw extract lines, parsed as the extract loader does:
-- split on tab, '\N' is NULL, backslash escapes decoded in one pass, a line
-- loads only with the right field count, convertible values and required values present.
el AS (
  SELECT source_file, line_no,
         list_transform(string_split(line, chr(9)),
           lambda x: CASE WHEN x = '\N' THEN NULL ELSE
                replace(replace(replace(replace(replace(x, '\\', chr(1)), '\t', chr(9)), '\n', chr(10)), '\r', chr(13)), chr(1), '\')
                END) AS f,
         len(string_split(line, chr(9))) AS nf
  FROM extract_lines
),
country AS (
  SELECT CAST(f[1] AS BIGINT) AS country_id, f[2] AS country, CAST(f[3] AS TIMESTAMPTZ) AS last_update
  FROM el WHERE source_file = 'country.csv' AND nf = 3
    AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND f[2] IS NOT NULL AND TRY_CAST(f[3] AS TIMESTAMPTZ) IS NOT NULL
),
city AS (
  SELECT CAST(f[1] AS BIGINT) AS city_id, f[2] AS city, CAST(f[3] AS BIGINT) AS country_id,
         CAST(f[4] AS TIMESTAMPTZ) AS last_update
  FROM el WHERE source_file = 'city.csv' AND nf = 4
    AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND f[2] IS NOT NULL AND regexp_matches(f[3], '^[+-]?[0-9]+$')
    AND TRY_CAST(f[4] AS TIMESTAMPTZ) IS NOT NULL
),
language AS (
  SELECT CAST(f[1] AS BIGINT) AS language_id, f[2] AS name, CAST(f[3] AS TIMESTAMPTZ) AS last_update
  FROM el WHERE source_file = 'language.csv' AND nf = 3
    AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND f[2] IS NOT NULL AND TRY_CAST(f[3] AS TIMESTAMPTZ) IS NOT NULL
),
category AS (
  SELECT CAST(f[1] AS BIGINT) AS category_id, f[2] AS name, CAST(f[3] AS TIMESTAMPTZ) AS last_update
  FROM el WHERE source_file = 'category.csv' AND nf = 3
    AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND f[2] IS NOT NULL AND TRY_CAST(f[3] AS TIMESTAMPTZ) IS NOT NULL
),
store AS (
  SELECT CAST(f[1] AS BIGINT) AS store_id, CAST(f[2] AS BIGINT) AS manager_staff_id,
         CAST(f[3] AS BIGINT) AS address_id, CAST(f[4] AS TIMESTAMPTZ) AS last_update
  FROM el WHERE source_file = 'store.csv' AND nf = 4
    AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND regexp_matches(f[2], '^[+-]?[0-9]+$')
    AND regexp_matches(f[3], '^[+-]?[0-9]+$') AND TRY_CAST(f[4] AS TIMESTAMPTZ) IS NOT NULL
),
staff AS (
  SELECT CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN CAST(f[1] AS BIGINT) END AS staff_id,
         f[2] AS first_name, f[3] AS last_name,
         CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') THEN CAST(f[4] AS BIGINT) END AS address_id,
         f[5] AS email,
         CASE WHEN regexp_matches(f[6], '^[+-]?[0-9]+$') THEN CAST(f[6] AS BIGINT) END AS store_id,
         CASE f[7] WHEN 't' THEN TRUE WHEN 'f' THEN FALSE END AS active,
         f[8] AS username, f[9] AS password, TRY_CAST(f[10] AS TIMESTAMPTZ) AS last_update,
         CASE WHEN regexp_matches(f[11], '^\\x([0-9a-fA-F]{2})*$') THEN unhex(substr(f[11], 3)) END AS picture
  FROM el WHERE source_file = 'staff.csv'
),
dpay AS (SELECT DISTINCT * FROM payment)
