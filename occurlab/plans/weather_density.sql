-- weather_density: DuckDB statement of the same result over the raw-table views; it follows the master build's CTEs.
SELECT vis_sm, wind_vel_kts, count(*) AS rows
FROM master WHERE vis_sm IS NOT NULL AND wind_vel_kts IS NOT NULL GROUP BY 1, 2
