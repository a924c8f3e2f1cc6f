WITH t AS (
  SELECT film_id, regexp_extract_all(lower(title) || ' ' || coalesce(lower(description), ''), '[\p{L}\p{N}]+') AS toks FROM film),
u AS (SELECT film_id, unnest(toks) AS term, unnest(range(1, len(toks) + 1)) AS pos FROM t)
SELECT film_id, term, list_sort(list(CAST(pos AS INTEGER))) AS positions FROM u
WHERE term NOT IN ('a', 'an', 'and', 'at', 'by', 'for', 'in', 'is', 'near', 'of', 'on', 'or', 'the', 'to', 'who', 'with')
GROUP BY film_id, term
