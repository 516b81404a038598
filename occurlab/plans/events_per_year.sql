-- events_per_year: DuckDB statement of the same result over the raw-table views; it follows the master build's CTEs.
SELECT CAST(year(ev_date) AS INTEGER) AS year, count(*) AS rows FROM master GROUP BY 1
