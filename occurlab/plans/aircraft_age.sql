-- aircraft_age: DuckDB statement of the same result over the raw-table views; it follows the master build's CTEs.
SELECT ev_id, narr_row_id,
       CASE WHEN year(ev_date) - acft_year >= 0 THEN CAST(year(ev_date) AS DOUBLE) - acft_year END AS aircraft_age
FROM master
