-- fatal_share_by_make: DuckDB statement of the same result over the raw-table views; it follows the master build's CTEs.
SELECT acft_make, count(*) AS rows, count(*) FILTER (WHERE ev_highest_injury = 'FATL') AS fatal_rows,
       count(*) FILTER (WHERE ev_highest_injury = 'FATL') / count(*) AS fatal_share
FROM master GROUP BY 1
