-- top_makes: DuckDB statement of the same result over the raw-table views; it follows the master build's CTEs.
SELECT CAST(row_number() OVER (ORDER BY rows DESC, acft_make) AS INTEGER) AS rank, acft_make, rows
FROM (SELECT coalesce(acft_make, '<NA>') AS acft_make, count(*) AS rows FROM master GROUP BY 1)
ORDER BY rows DESC, acft_make LIMIT 10
