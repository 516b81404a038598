-- summary_by_make_model: DuckDB statement of the same result over the raw-table views; it follows the master build's CTEs.
SELECT acft_make, acft_model, count(ev_id) AS id_count, coalesce(sum(inj_total), 0) AS inj_sum, avg(inj_total) AS inj_mean
FROM master GROUP BY 1, 2
