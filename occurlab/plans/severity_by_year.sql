-- severity_by_year: DuckDB statement of the same result over the raw-table views; it continues the master build's CTEs.
, c AS (SELECT CAST(year(ev_date) AS INTEGER) AS year, ev_highest_injury, count(*) AS rows
        FROM master WHERE ev_date IS NOT NULL GROUP BY 1, 2)
SELECT year, ev_highest_injury, rows, rows / sum(rows) OVER (PARTITION BY year) AS share FROM c
