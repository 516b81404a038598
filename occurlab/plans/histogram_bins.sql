-- histogram_bins: DuckDB statement of the same result over the raw-table views; it continues the master build's CTEs.
, long AS (
  SELECT column_name, value FROM (
    SELECT latitude, longitude, vis_sm, wind_vel_kts, wx_temp, inj_tot_t, num_eng, acft_year, total_seats,
           CAST(inj_total AS DOUBLE) AS inj_total FROM master)
  UNPIVOT (value FOR column_name IN (latitude, longitude, vis_sm, wind_vel_kts, wx_temp, inj_tot_t, num_eng, acft_year, total_seats, inj_total))),
bounds AS (
  SELECT column_name,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN min(value) + 0.5 ELSE max(value) END AS hi
  FROM long GROUP BY 1),
binned AS (
  SELECT l.column_name, CAST(least(29, floor((value - lo) / ((hi - lo) / 30))) AS INTEGER) AS bin
  FROM long l JOIN bounds b USING (column_name)),
counts AS (SELECT column_name, bin, count(*) AS rows FROM binned GROUP BY 1, 2)
SELECT b.column_name, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 30) AS bin_lo,
       lo + (g.bin + 1) * ((hi - lo) / 30) AS bin_hi, coalesce(c.rows, 0) AS rows
FROM bounds b, range(30) AS g(bin)
LEFT JOIN counts c ON c.column_name = b.column_name AND c.bin = g.bin
