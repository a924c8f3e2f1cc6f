WITH t AS (
  SELECT film_id, title, regexp_extract_all(lower(title) || ' ' || coalesce(lower(description), ''), '[\p{L}\p{N}]+') AS toks FROM film)
SELECT film_id, title, CAST(len(list_filter(toks, lambda x: x IN ('bramble', 'velvet'))) AS BIGINT) AS matches
FROM t WHERE list_contains(toks, 'bramble') AND list_contains(toks, 'velvet')
