-- event_type_shares: DuckDB statement of the same result over the raw-table views; it continues the master build's CTEs.
, type_counts AS (SELECT ev_type, count(*) AS rows FROM master WHERE ev_type IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY rows DESC, ev_type) AS rk FROM type_counts),
shares AS (
  SELECT ev_type AS label, rows FROM ranked WHERE rk <= 8
  UNION ALL
  SELECT 'Otros', sum(rows) FROM ranked WHERE rk > 8 HAVING sum(rows) > 0)
SELECT label, rows, 100.0 * rows / (SELECT sum(rows) FROM type_counts) AS pct FROM shares
