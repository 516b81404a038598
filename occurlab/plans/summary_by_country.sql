-- summary_by_country: DuckDB statement of the same result over the raw-table views; it follows the master build's CTEs.
SELECT ev_country, count(inj_total) AS inj_count, coalesce(sum(inj_total), 0) AS inj_sum, avg(inj_total) AS inj_mean
FROM master WHERE ev_country IS NOT NULL GROUP BY 1
