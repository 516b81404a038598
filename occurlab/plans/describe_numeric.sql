-- describe_numeric: DuckDB statement of the same result over the raw-table views; it continues the master build's CTEs.
, long AS (
  SELECT column_name, value FROM (
    SELECT latitude, longitude, vis_sm, wind_vel_kts, wx_temp, inj_tot_t, num_eng, acft_year, total_seats,
           CAST(inj_total AS DOUBLE) AS inj_total FROM master)
  UNPIVOT (value FOR column_name IN (latitude, longitude, vis_sm, wind_vel_kts, wx_temp, inj_tot_t, num_eng, acft_year, total_seats, inj_total)))
SELECT column_name, count(*) AS count, min(value) AS min, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS median, avg(value) AS mean, quantile_cont(value, 0.75) AS q75,
       max(value) AS max, stddev_pop(value) AS std, var_pop(value) AS var,
       CASE WHEN count(*) < 3 THEN NULL WHEN var_pop(value) = 0 THEN 0.0 ELSE skewness(value) END AS skewness,
       CASE WHEN count(*) < 4 THEN NULL WHEN var_pop(value) = 0 THEN 0.0 ELSE kurtosis(value) END AS kurtosis
FROM long GROUP BY 1
