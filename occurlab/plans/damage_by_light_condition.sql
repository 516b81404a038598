-- damage_by_light_condition: DuckDB statement of the same result over the raw-table views; it continues the master build's CTEs.
, c AS (SELECT light_cond, damage, count(*) AS rows FROM master
        WHERE light_cond IS NOT NULL AND damage IS NOT NULL GROUP BY 1, 2)
SELECT light_cond, damage, rows, rows / sum(rows) OVER (PARTITION BY light_cond) AS share FROM c
