-- factorize_categories: DuckDB statement of the same result over the raw-table views; it continues the master build's CTEs.
, rows AS (
  SELECT *, row_number() OVER (ORDER BY ev_id, narr_row_id NULLS FIRST) AS pos FROM master
  WHERE light_cond IS NOT NULL AND damage IS NOT NULL AND acft_make IS NOT NULL
    AND ev_country IS NOT NULL AND ev_type IS NOT NULL),
firsts AS (
  SELECT column_name, level, min(pos) AS first_pos FROM (
    SELECT pos, light_cond, damage, acft_make, ev_country, ev_type FROM rows)
  UNPIVOT (level FOR column_name IN (light_cond, damage, acft_make, ev_country, ev_type))
  GROUP BY 1, 2)
SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_pos) - 1 AS INTEGER) AS code
FROM firsts
