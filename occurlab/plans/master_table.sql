-- Reference statement of the master-table build in DuckDB SQL, one CTE per stage, over views
-- named occurrences, aircraft, injury and narratives. A query appends its own final SELECT.
WITH
occ AS (
  SELECT row_id, ev_id, ev_date, ev_time, ev_city, ev_state, ev_country, latitude, longitude,
         ev_type, light_cond,
         CASE WHEN isnan(vis_sm) THEN NULL ELSE vis_sm END AS vis_sm,
         CASE WHEN isnan(wind_vel_kts) THEN NULL ELSE wind_vel_kts END AS wind_vel_kts,
         CASE WHEN isnan(wx_temp) THEN NULL ELSE wx_temp END AS wx_temp,
         ev_highest_injury,
         CASE WHEN isnan(inj_tot_t) THEN NULL ELSE inj_tot_t END AS inj_tot_t,
         exported_at
  FROM occurrences
),
current_occurrences AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ev_id ORDER BY exported_at DESC, row_id DESC) AS rn
    FROM occ) WHERE rn = 1
),
dated_parsed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim(ev_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(trim(ev_date), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(ev_date), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN CAST(try_strptime(trim(ev_date), '%m/%d/%Y %H:%M:%S') AS DATE)
    END AS ev_date)
  FROM current_occurrences
),
dated_events AS (
  SELECT * FROM dated_parsed WHERE ev_date >= DATE '1980-01-01'
),
time_parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(ev_time), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_extract(trim(ev_time), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS tv
  FROM dated_events
),
time_minutes AS (
  SELECT * EXCLUDE (tv),
    CASE WHEN tv = 2400 THEN 0
         WHEN tv BETWEEN 0 AND 2359 AND tv % 100 <= 59 THEN (tv // 100) * 60 + tv % 100 END AS tm
  FROM time_parts
),
mean_minute AS (
  SELECT CAST(round_even(avg(tm), 0) AS INTEGER) AS mm FROM time_minutes
),
timed_events AS (
  SELECT * EXCLUDE (tm, mm) REPLACE (
    CASE WHEN tm IS NOT NULL THEN printf('%02d:%02d', tm // 60, tm % 60)
         WHEN mm IS NOT NULL THEN printf('%02d:%02d', mm // 60, mm % 60) END AS ev_time)
  FROM time_minutes, mean_minute
),
coord_parts AS (
  SELECT *,
    upper(regexp_replace(latitude, '^\s+|\s+$', '', 'g')) AS la_s,
    upper(regexp_replace(longitude, '^\s+|\s+$', '', 'g')) AS lo_s
  FROM timed_events
  WHERE NOT (ev_city IS NULL OR regexp_full_match(ev_city, '\s*') OR lower(ev_city) IN ('nan', 'none', 'na'))
    AND NOT (ev_country IS NULL OR regexp_full_match(ev_country, '\s*') OR lower(ev_country) IN ('nan', 'none', 'na'))
),
coord_bodies AS (
  SELECT *,
    CASE WHEN right(la_s, 1) IN ('N', 'S') THEN left(la_s, length(la_s) - 1) ELSE la_s END AS la_b,
    CASE WHEN right(la_s, 1) = 'S' THEN -1.0 ELSE 1.0 END AS la_sign,
    CASE WHEN right(lo_s, 1) IN ('E', 'W') THEN left(lo_s, length(lo_s) - 1) ELSE lo_s END AS lo_b,
    CASE WHEN right(lo_s, 1) = 'W' THEN -1.0 ELSE 1.0 END AS lo_sign
  FROM coord_parts
),
coords AS (
  SELECT * EXCLUDE (la_s, lo_s, la_b, lo_b, la_sign, lo_sign) REPLACE (
    la_sign * CASE
      WHEN regexp_full_match(la_b, '[0-9]{6}') THEN CAST(substr(la_b, 1, 2) AS DOUBLE)
           + CAST(substr(la_b, 3, 2) AS DOUBLE) / 60.0 + CAST(substr(la_b, 5, 2) AS DOUBLE) / 3600.0
      WHEN regexp_full_match(la_b, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(la_b AS DOUBLE)
    END AS latitude,
    lo_sign * CASE
      WHEN regexp_full_match(lo_b, '[0-9]{7}') THEN CAST(substr(lo_b, 1, 3) AS DOUBLE)
           + CAST(substr(lo_b, 4, 2) AS DOUBLE) / 60.0 + CAST(substr(lo_b, 6, 2) AS DOUBLE) / 3600.0
      WHEN regexp_full_match(lo_b, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(lo_b AS DOUBLE)
    END AS longitude)
  FROM coord_bodies
),
located_events AS (
  SELECT * FROM coords
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
weather_stats AS (
  SELECT quantile_cont(vis_sm, 0.5) AS vis_med, quantile_cont(wind_vel_kts, 0.5) AS wind_med,
         avg(wx_temp) AS temp_mean
  FROM located_events
),
filled_events AS (
  SELECT * EXCLUDE (vis_med, wind_med, temp_mean, fm) REPLACE (
    coalesce(light_cond, CASE WHEN fm IS NULL THEN NULL
                              WHEN fm >= 360 AND fm < 1080 THEN 'DAYL'
                              WHEN (fm >= 240 AND fm < 360) OR (fm >= 1080 AND fm < 1200) THEN 'DUSK'
                              ELSE 'NITE' END) AS light_cond,
    coalesce(vis_sm, vis_med) AS vis_sm,
    coalesce(wind_vel_kts, wind_med) AS wind_vel_kts,
    coalesce(wx_temp, temp_mean) AS wx_temp,
    coalesce(ev_highest_injury, 'NONE') AS ev_highest_injury,
    coalesce(inj_tot_t, 0.0) AS inj_tot_t)
  FROM (SELECT *, CAST(substr(ev_time, 1, 2) AS INTEGER) * 60 + CAST(substr(ev_time, 4, 2) AS INTEGER) AS fm
        FROM located_events), weather_stats
),
aircraft_first_values AS (
  SELECT ev_id,
    arg_min(acft_make, row_id) FILTER (WHERE acft_make IS NOT NULL) AS acft_make,
    arg_min(acft_model, row_id) FILTER (WHERE acft_model IS NOT NULL) AS acft_model,
    arg_min(damage, row_id) FILTER (WHERE damage IS NOT NULL) AS damage,
    arg_min(num_eng, row_id) FILTER (WHERE num_eng IS NOT NULL) AS num_eng,
    arg_min(acft_year, row_id) FILTER (WHERE acft_year IS NOT NULL) AS acft_year,
    arg_min(total_seats, row_id) FILTER (WHERE total_seats IS NOT NULL) AS total_seats
  FROM aircraft GROUP BY ev_id
),
injury_totals AS (
  SELECT ev_id, CAST(sum(coalesce(
    CASE WHEN regexp_full_match(trim(inj_person_count), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_extract(trim(inj_person_count), '^([+-]?[0-9]+)', 1) AS BIGINT) END,
    0)) AS BIGINT) AS inj_total
  FROM injury GROUP BY ev_id
),
joined_events AS (
  SELECT f.ev_id, f.ev_date, f.ev_time, f.ev_city, f.ev_state, f.ev_country, f.latitude,
         f.longitude, f.ev_type, f.light_cond, f.vis_sm, f.wind_vel_kts, f.wx_temp,
         f.ev_highest_injury, f.inj_tot_t, a.acft_make, a.acft_model, a.damage, a.num_eng,
         a.acft_year, a.total_seats, coalesce(i.inj_total, 0) AS inj_total,
         coalesce(n.narr_cause, 'missing') AS narr_cause, n.row_id AS narr_row_id
  FROM filled_events f
  LEFT JOIN aircraft_first_values a ON a.ev_id = f.ev_id
  LEFT JOIN injury_totals i ON i.ev_id = f.ev_id
  LEFT JOIN narratives n ON n.ev_id = f.ev_id
),
master_prefill AS (
  SELECT * REPLACE (upper(acft_make) AS acft_make, upper(acft_model) AS acft_model)
  FROM joined_events WHERE acft_make IS NOT NULL AND acft_model IS NOT NULL
),
impute_damage AS (
  SELECT * REPLACE (coalesce(damage, CASE WHEN inj_total = 0 THEN 'MINR' ELSE 'SUBS' END) AS damage)
  FROM master_prefill
),
engine_modes AS (
  SELECT acft_model, num_eng AS mode_eng FROM (
    SELECT acft_model, num_eng,
           row_number() OVER (PARTITION BY acft_model ORDER BY count(*) DESC, num_eng ASC) AS rn
    FROM impute_damage WHERE num_eng IS NOT NULL GROUP BY acft_model, num_eng) WHERE rn = 1
),
impute_engines_mode AS (
  SELECT d.* REPLACE (coalesce(d.num_eng, m.mode_eng, 1.0) AS num_eng)
  FROM impute_damage d LEFT JOIN engine_modes m ON m.acft_model = d.acft_model
),
seat_medians AS (
  SELECT acft_model, quantile_cont(total_seats, 0.5) AS med FROM impute_engines_mode GROUP BY acft_model
),
seat_overall AS (
  SELECT quantile_cont(total_seats, 0.5) AS overall FROM impute_engines_mode
),
impute_seats_median AS (
  SELECT e.* REPLACE (coalesce(e.total_seats, s.med, o.overall) AS total_seats)
  FROM impute_engines_mode e LEFT JOIN seat_medians s ON s.acft_model = e.acft_model, seat_overall o
),
year_overall AS (
  SELECT quantile_cont(acft_year, 0.5) AS overall FROM impute_seats_median
),
impute_build_year AS (
  SELECT s.* REPLACE (
    CASE WHEN s.acft_year IS NOT NULL AND s.acft_year <= year(s.ev_date) THEN s.acft_year
         ELSE coalesce(
           (SELECT quantile_cont(d.acft_year, 0.5) FROM impute_seats_median d
            WHERE d.acft_model = s.acft_model AND d.acft_year IS NOT NULL
              AND d.acft_year <= year(s.ev_date)),
           least(CAST(year(s.ev_date) AS DOUBLE), y.overall))
    END AS acft_year)
  FROM impute_seats_median s, year_overall y
),
master AS (
  SELECT ev_id, ev_date, ev_time, ev_type, ev_city, ev_country, latitude, longitude, light_cond,
         vis_sm, wind_vel_kts, wx_temp, ev_highest_injury, inj_tot_t, acft_make, acft_model,
         damage, num_eng, acft_year, total_seats, inj_total, narr_cause, narr_row_id
  FROM impute_build_year
  WHERE vis_sm <= 100 AND total_seats <= 600 AND wind_vel_kts <= 120 AND wx_temp <= 100
)
