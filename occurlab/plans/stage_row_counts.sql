-- stage_row_counts: DuckDB statement of the same result over the raw-table views; it follows the master build's CTEs.
SELECT * FROM (VALUES
  ('current_occurrences', 1, (SELECT count(*) FROM occurrences), (SELECT count(*) FROM current_occurrences)),
  ('dated_events', 2, (SELECT count(*) FROM current_occurrences), (SELECT count(*) FROM dated_events)),
  ('timed_events', 3, (SELECT count(*) FROM dated_events), (SELECT count(*) FROM timed_events)),
  ('located_events', 4, (SELECT count(*) FROM timed_events), (SELECT count(*) FROM located_events)),
  ('filled_events', 5, (SELECT count(*) FROM located_events), (SELECT count(*) FROM filled_events)),
  ('joined_events', 6, (SELECT count(*) FROM filled_events), (SELECT count(*) FROM joined_events)),
  ('master_prefill', 7, (SELECT count(*) FROM joined_events), (SELECT count(*) FROM master_prefill)),
  ('impute_damage', 8, (SELECT count(*) FROM master_prefill), (SELECT count(*) FROM impute_damage)),
  ('impute_engines_mode', 9, (SELECT count(*) FROM impute_damage), (SELECT count(*) FROM impute_engines_mode)),
  ('impute_seats_median', 10, (SELECT count(*) FROM impute_engines_mode), (SELECT count(*) FROM impute_seats_median)),
  ('impute_build_year', 11, (SELECT count(*) FROM impute_seats_median), (SELECT count(*) FROM impute_build_year)),
  ('caps', 12, (SELECT count(*) FROM impute_build_year), (SELECT count(*) FROM master))
) AS t(stage, step, rows_in, rows_out)
