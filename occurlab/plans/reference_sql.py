"""Reference statements in DuckDB SQL, used by the test-suite to check the Spark jobs.

Each statement runs over views named after the raw tables (occurrences, aircraft, injury,
narratives, stop_terms). The master build is one CTE chain (``master_table.sql``); each
analysis has its own ``<job name>.sql`` beside it, which either continues that chain (when it
starts with a comma) or is the final SELECT after it. Statements over the raw lines alone are
built here.
"""

from __future__ import annotations

from pathlib import Path

from occurlab.sources.raw import SCHEMAS

_HERE = Path(__file__).parent
MASTER_CTES = (_HERE / "master_table.sql").read_text()


def over_master(select: str) -> str:
    """A full statement: the master build's CTEs followed by ``select``."""
    return MASTER_CTES + "\n" + select


def _analysis_statements() -> dict[str, str]:
    """``<job name>.sql`` files beside this module, without their leading comment line."""
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.name == "master_table.sql":
            continue
        body = "\n".join(line for line in path.read_text().splitlines()
                         if not line.startswith("-- "))
        out[path.stem] = body.strip()
    return out


STAGE_SQL = {
    name: over_master(f"SELECT * FROM {name}")
    for name in ("current_occurrences", "dated_events", "timed_events", "located_events",
                 "filled_events", "aircraft_first_values", "injury_totals", "joined_events",
                 "master_prefill", "impute_damage", "impute_engines_mode", "impute_seats_median",
                 "impute_build_year")
}
STAGE_SQL["build_master"] = over_master("SELECT * FROM master")

ANALYSIS_SQL = {name: over_master(sql) for name, sql in _analysis_statements().items()}

_DECIMAL_EXP = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _detect_numeric_sql() -> str:
    parts = []
    for f in SCHEMAS["occurrences"].fields:
        kind = f.dataType.typeName()
        if kind in ("long", "integer", "double"):
            share = (f"count(*) FILTER (WHERE {f.name} IS NOT NULL AND NOT isnan(CAST({f.name} AS DOUBLE)))"
                     f" / count(*)")
            flag = "true"
        elif kind == "string":
            share = (f"count(*) FILTER (WHERE regexp_full_match(regexp_replace({f.name}, "
                     f"'^\\s+|\\s+$', '', 'g'), '{_DECIMAL_EXP}')) / count(*)")
            flag = f"coalesce(({share}) > 0.9, false)"
        else:
            share, flag = "CAST(NULL AS DOUBLE)", "false"
        source = "FROM occurrences" if kind in ("long", "integer", "double", "string") else ""
        parts.append(f"SELECT '{f.name}' AS column_name, CAST({share} AS DOUBLE) AS numeric_share, "
                     f"{flag} AS is_numeric {source}")
    return "\nUNION ALL\n".join(parts)


def _duplicate_lines_sql() -> str:
    parts = []
    for table in ("occurrences", "aircraft", "injury", "narratives"):
        cols = ", ".join(f.name for f in SCHEMAS[table].fields if f.name != "row_id")
        parts.append(
            f"SELECT '{table}' AS table_name, row_id, first_row_id FROM ("
            f"SELECT row_id, min(row_id) OVER (PARTITION BY {cols}) AS first_row_id FROM {table}) "
            f"WHERE row_id <> first_row_id")
    return "\nUNION ALL\n".join(parts)


ORPHAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, row_id, ev_id FROM {t} c "
    f"WHERE NOT EXISTS (SELECT 1 FROM occurrences o WHERE o.ev_id = c.ev_id)"
    for t in ("aircraft", "injury", "narratives"))

VALIDATION_SQL = r"""
WITH p AS (
  SELECT row_id, ev_id, ev_time, ev_city, ev_country, vis_sm, wind_vel_kts, wx_temp,
    CASE WHEN regexp_full_match(trim(ev_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(trim(ev_date), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(ev_date), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN CAST(try_strptime(trim(ev_date), '%m/%d/%Y %H:%M:%S') AS DATE) END AS d,
    CASE WHEN regexp_full_match(trim(ev_time), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_extract(trim(ev_time), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS tv,
    upper(regexp_replace(latitude, '^\s+|\s+$', '', 'g')) AS la_s,
    upper(regexp_replace(longitude, '^\s+|\s+$', '', 'g')) AS lo_s
  FROM occurrences),
b AS (
  SELECT *,
    CASE WHEN right(la_s, 1) IN ('N', 'S') THEN left(la_s, length(la_s) - 1) ELSE la_s END AS la_b,
    CASE WHEN right(la_s, 1) = 'S' THEN -1.0 ELSE 1.0 END AS la_sign,
    CASE WHEN right(lo_s, 1) IN ('E', 'W') THEN left(lo_s, length(lo_s) - 1) ELSE lo_s END AS lo_b,
    CASE WHEN right(lo_s, 1) = 'W' THEN -1.0 ELSE 1.0 END AS lo_sign
  FROM p),
c AS (
  SELECT *,
    la_sign * CASE
      WHEN regexp_full_match(la_b, '[0-9]{6}') THEN CAST(substr(la_b, 1, 2) AS DOUBLE)
           + CAST(substr(la_b, 3, 2) AS DOUBLE) / 60.0 + CAST(substr(la_b, 5, 2) AS DOUBLE) / 3600.0
      WHEN regexp_full_match(la_b, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(la_b AS DOUBLE)
    END AS lat,
    lo_sign * CASE
      WHEN regexp_full_match(lo_b, '[0-9]{7}') THEN CAST(substr(lo_b, 1, 3) AS DOUBLE)
           + CAST(substr(lo_b, 4, 2) AS DOUBLE) / 60.0 + CAST(substr(lo_b, 6, 2) AS DOUBLE) / 3600.0
      WHEN regexp_full_match(lo_b, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(lo_b AS DOUBLE)
    END AS lon
  FROM b)
SELECT row_id, ev_id, 'date_invalid' AS rule FROM c WHERE d IS NULL
UNION ALL SELECT row_id, ev_id, 'date_before_1980' FROM c WHERE d < DATE '1980-01-01'
UNION ALL SELECT row_id, ev_id, 'time_invalid' FROM c
  WHERE ev_time IS NOT NULL AND trim(ev_time) <> ''
    AND NOT coalesce(tv = 2400 OR (tv BETWEEN 0 AND 2359 AND tv % 100 <= 59), false)
UNION ALL SELECT row_id, ev_id, 'place_missing' FROM c
  WHERE ev_city IS NULL OR regexp_full_match(ev_city, '\s*') OR lower(ev_city) IN ('nan', 'none', 'na')
     OR ev_country IS NULL OR regexp_full_match(ev_country, '\s*') OR lower(ev_country) IN ('nan', 'none', 'na')
UNION ALL SELECT row_id, ev_id, 'position_invalid' FROM c
  WHERE lat IS NULL OR lon IS NULL OR lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180
UNION ALL SELECT row_id, ev_id, 'over_cap' FROM c
  WHERE coalesce(NOT isnan(vis_sm) AND vis_sm > 100, false)
     OR coalesce(NOT isnan(wind_vel_kts) AND wind_vel_kts > 120, false)
     OR coalesce(NOT isnan(wx_temp) AND wx_temp > 100, false)
"""

EXPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, 'ok' AS status FROM {t}"
    for t in ("occurrences", "aircraft", "injury", "narratives", "stop_terms"))

RAW_SQL = {
    "detect_numeric_columns": _detect_numeric_sql(),
    "duplicate_lines": _duplicate_lines_sql(),
    "orphan_child_lines": ORPHAN_SQL,
    "validate_occurrences": VALIDATION_SQL,
    "export_tables": EXPORT_SQL,
    "narratives_csv_round_trip": "SELECT * FROM narratives",
    "injury_by_category": r"""
SELECT coalesce(inj_person_category, '<NA>') AS inj_person_category, injury_level,
       count(*) AS lines,
       sum(coalesce(CASE WHEN regexp_full_match(trim(inj_person_count), '[+-]?[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(regexp_extract(trim(inj_person_count), '^([+-]?[0-9]+)', 1) AS BIGINT) END, 0)) AS persons
FROM injury WHERE coalesce(inj_person_category, '') <> 'TOTL' AND injury_level <> 'TOTL'
GROUP BY 1, 2""",
}

ORACLE_SQL: dict[str, str] = {
    **STAGE_SQL,
    **ANALYSIS_SQL,
    **RAW_SQL,
    "current_occurrences": STAGE_SQL["current_occurrences"],
    "incremental_master_refresh": STAGE_SQL["build_master"],
}
