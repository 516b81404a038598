-- clustering_completeness: DuckDB statement of the same result over the raw-table views; it continues the master build's CTEs.
, aged AS (SELECT *, CASE WHEN year(ev_date) - acft_year >= 0 THEN year(ev_date) - acft_year END AS age FROM master)
SELECT count(*) AS total_rows, count(latitude) AS valid_latitude, count(longitude) AS valid_longitude,
       count(age) AS valid_age,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND age IS NOT NULL) AS complete_rows,
       count(*) - count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND age IS NOT NULL) AS dropped_rows
FROM aged
