-- bubble_sizes: DuckDB statement of the same result over the raw-table views; it continues the master build's CTEs.
, x AS (SELECT *, coalesce(CAST(inj_total AS DOUBLE), 0.0) AS xv FROM master),
b AS (SELECT min(xv) AS lo, max(xv) AS hi FROM x)
SELECT ev_id, narr_row_id, latitude, longitude,
       CASE WHEN hi = lo THEN 10.0 ELSE (xv - lo) / (hi - lo) * 100 + 10 END AS bubble
FROM x, b
