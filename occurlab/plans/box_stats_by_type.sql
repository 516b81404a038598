-- box_stats_by_type: DuckDB statement of the same result over the raw-table views; it continues the master build's CTEs.
, long AS (
  SELECT ev_type, variable, value FROM (
    SELECT ev_type, vis_sm, wind_vel_kts, wx_temp, latitude, longitude, num_eng, acft_year, total_seats,
           CAST(inj_total AS DOUBLE) AS inj_total, inj_tot_t FROM master WHERE ev_type IS NOT NULL)
  UNPIVOT (value FOR variable IN (vis_sm, wind_vel_kts, wx_temp, latitude, longitude, num_eng, acft_year, total_seats, inj_total, inj_tot_t))),
q AS (
  SELECT variable, ev_type, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3 FROM long GROUP BY 1, 2),
w AS (
  SELECT l.variable, l.ev_type,
         min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
         max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_hi
  FROM long l JOIN q USING (variable, ev_type) GROUP BY 1, 2)
SELECT q.variable, q.ev_type, n, q1, median, q3, whisker_lo, whisker_hi,
       (SELECT count(*) FROM long l WHERE l.variable = q.variable AND l.ev_type = q.ev_type
          AND (l.value < w.whisker_lo OR l.value > w.whisker_hi)) AS outliers
FROM q JOIN w USING (variable, ev_type)
