"""Library jobs by query name, for the tests that compare them with reference statements."""

from occurlab.plans import analysis, incremental, master, models, quality_jobs

JOBS = {
    "current_occurrences": master.current_occurrences_table_job,
    "dated_events": master.dated_events_job,
    "timed_events": master.timed_events_job,
    "located_events": master.located_events_job,
    "filled_events": master.filled_events_job,
    "aircraft_first_values": master.aircraft_first_values_job,
    "injury_totals": master.injury_totals_job,
    "joined_events": master.joined_events_job,
    "master_prefill": master.master_prefill_job,
    "impute_damage": master.impute_damage_job,
    "impute_engines_mode": master.impute_engines_mode_job,
    "impute_seats_median": master.impute_seats_median_job,
    "impute_build_year": master.impute_build_year_job,
    "build_master": master.build_master_job,
    "stage_row_counts": master.stage_row_counts_job,
    "events_per_year": analysis.events_per_year,
    "position_density": analysis.position_density,
    "weather_density": analysis.weather_density,
    "top_makes": analysis.top_makes,
    "event_type_shares": analysis.event_type_shares,
    "top_country_rows": analysis.top_country_rows,
    "bubble_sizes": analysis.bubble_sizes,
    "monthly_series": analysis.monthly_series,
    "summary_by_event_type": analysis.summary_by_event_type,
    "summary_by_country": analysis.summary_by_country,
    "summary_by_make_model": analysis.summary_by_make_model,
    "valid_counts_by_type": analysis.valid_counts_by_type,
    "aircraft_age": analysis.aircraft_age,
    "clustering_completeness": analysis.clustering_completeness,
    "histogram_bins": analysis.histogram_bins,
    "box_stats_by_type": analysis.box_stats_by_type,
    "describe_numeric": analysis.describe_numeric,
    "detect_numeric_columns": analysis.detect_numeric_columns,
    "assign_nearest_centre": models.assign_nearest_centre,
    "factorize_categories": models.factorize_categories,
    "duplicate_lines": quality_jobs.duplicate_lines,
    "orphan_child_lines": quality_jobs.orphan_child_lines,
    "validate_occurrences": quality_jobs.validate_occurrences,
    "export_tables": quality_jobs.export_raw_tables,
    "narratives_csv_round_trip": quality_jobs.narratives_csv_round_trip,
    "incremental_master_refresh": incremental.incremental_master_refresh,
    "severity_by_year": analysis.severity_by_year,
    "injury_by_category": analysis.injury_by_category,
    "damage_by_light_condition": analysis.damage_by_light_condition,
    "fatal_share_by_make": analysis.fatal_share_by_make,
}
