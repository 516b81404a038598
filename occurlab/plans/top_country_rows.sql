-- top_country_rows: DuckDB statement of the same result over the raw-table views; it continues the master build's CTEs.
, kept AS (SELECT * FROM master WHERE ev_country IS NOT NULL AND inj_total IS NOT NULL),
top_countries AS (SELECT ev_country FROM kept GROUP BY 1 ORDER BY count(*) DESC, ev_country LIMIT 8)
SELECT ev_id, narr_row_id, ev_country, inj_total FROM kept WHERE ev_country IN (SELECT ev_country FROM top_countries)
