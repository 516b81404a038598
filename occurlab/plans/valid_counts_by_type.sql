-- valid_counts_by_type: DuckDB statement of the same result over the raw-table views; it follows the master build's CTEs.
SELECT variable, ev_type, valid_count FROM (
  SELECT ev_type, count(vis_sm) AS vis_sm, count(wind_vel_kts) AS wind_vel_kts, count(wx_temp) AS wx_temp,
         count(latitude) AS latitude, count(longitude) AS longitude, count(num_eng) AS num_eng,
         count(acft_year) AS acft_year, count(total_seats) AS total_seats, count(inj_total) AS inj_total,
         count(inj_tot_t) AS inj_tot_t
  FROM master WHERE ev_type IS NOT NULL GROUP BY 1)
UNPIVOT (valid_count FOR variable IN (vis_sm, wind_vel_kts, wx_temp, latitude, longitude, num_eng, acft_year, total_seats, inj_total, inj_tot_t))
