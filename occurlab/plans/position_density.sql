-- position_density: DuckDB statement of the same result over the raw-table views; it follows the master build's CTEs.
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*) AS rows
FROM master WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
