-- assign_nearest_centre: DuckDB statement of the same result over the raw-table views; it continues the master build's CTEs.
, d AS (
  SELECT ev_id, narr_row_id,
    (latitude - 30) ** 2 + (longitude + 120) ** 2 AS d0, (latitude - 42) ** 2 + (longitude + 95) ** 2 AS d1,
    (latitude - 35) ** 2 + (longitude + 80) ** 2 AS d2, (latitude - 10) ** 2 + (longitude - 20) ** 2 AS d3
  FROM master)
SELECT ev_id, narr_row_id,
  CASE WHEN d0 <= d1 AND d0 <= d2 AND d0 <= d3 THEN 0 WHEN d1 <= d2 AND d1 <= d3 THEN 1
       WHEN d2 <= d3 THEN 2 ELSE 3 END AS cluster
FROM d
