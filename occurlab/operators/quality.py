"""Data-quality checks on the raw exports: repeated lines, orphan child lines, and per-line
validation against the cleaning rules (with a quarantine of failures).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurlab.functions import parsing as P

VALIDATION_RULES = ("date_invalid", "date_before_1980", "time_invalid", "place_missing",
                    "position_invalid", "over_cap")


def repeated_lines(df: DataFrame, table_name: str, id_col: str = "row_id") -> DataFrame:
    """Lines equal to an earlier line in every column but ``id_col`` (null equals null, NaN
    equals NaN, text compared exactly): ``(table_name, row_id, first_row_id)``.

    Groups of equal lines are found with a partially aggregated ``groupBy`` over all columns,
    so a group holding many copies is combined before the shuffle; only groups with copies are
    joined back (null-safe), and adaptive execution splits a hot group in that join.
    """
    cols = [c for c in df.columns if c != id_col]
    groups = (df.groupBy(*cols).agg(F.min(id_col).alias("first_row_id"),
                                    F.count(F.lit(1)).alias("_copies"))
              .where(F.col("_copies") > 1).drop("_copies"))
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in cols], "first_row_id")
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_g_{c}"))
        cond = term if cond is None else cond & term
    joined = df.join(g, cond)
    return joined.where(F.col(id_col) != F.col("first_row_id")).select(
        F.lit(table_name).alias("table_name"), F.col(id_col).alias("row_id"), "first_row_id")


def orphan_lines(child: DataFrame, parent_keys: DataFrame, table_name: str,
                 key: str = "ev_id") -> DataFrame:
    """Child lines whose key matches no parent line (exact match), repeats included."""
    # Repeated parent keys don't matter here, and a plain side lets Spark split a hot key's lines.
    return child.join(parent_keys.select(key), key, "left_anti").select(
        F.lit(table_name).alias("table_name"), "row_id", key)


def validation_failures(occurrences: DataFrame) -> DataFrame:
    """One row per occurrence line and failed rule: ``(row_id, ev_id, rule)``.

    Rules: unparseable date, date before 1980, present but invalid time, missing place,
    coordinates missing or outside the globe, and a weather value over its cap."""
    d = P.event_date("ev_date")
    t = F.col("ev_time")
    time_present = t.isNotNull() & (F.trim(t) != "")
    lat, lon = P.latitude("latitude"), P.longitude("longitude")
    caps = {"vis_sm": 100.0, "wind_vel_kts": 120.0, "wx_temp": 100.0}
    over = None
    for c, limit in caps.items():
        v = F.col(c)
        term = F.coalesce(~F.isnan(v) & (v > limit), F.lit(False))
        over = term if over is None else over | term
    checks = {
        "date_invalid": d.isNull(),
        "date_before_1980": d.isNotNull() & (d < F.lit("1980-01-01").cast("date")),
        "time_invalid": time_present & P.hhmm_minutes("ev_time").isNull(),
        "place_missing": P.place_missing("ev_city") | P.place_missing("ev_country"),
        "position_invalid": (lat.isNull() | lon.isNull() | ~lat.between(-90.0, 90.0)
                             | ~lon.between(-180.0, 180.0)),
        "over_cap": over,
    }
    failed = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                for name, cond in checks.items()]),
                      lambda r: r.isNotNull())
    return occurrences.select("row_id", "ev_id", F.explode(failed).alias("rule"))


def split_valid(occurrences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(validated_lines, quarantine)``: lines passing every rule, and the failures."""
    failures = validation_failures(occurrences)
    passed = occurrences.join(failures.select("row_id").distinct(), "row_id", "left_anti")
    return passed, failures


# Injury levels of injured persons, from light to grave.
INJURY_LEVELS = ("MINR", "SERS", "FATL")


def reconciled_injuries(current: DataFrame, injury: DataFrame) -> DataFrame:
    """Per event, the injured total and gravest level it reports beside those of its own injury
    lines, and whether they agree (null where the event reports nothing).

    Lines that total others are left out; repeated lines count, so that they show up."""
    persons = P.count_text("inj_person_count")
    gravity = F.array_position(F.array(*map(F.lit, INJURY_LEVELS)), F.col("injury_level"))
    items = injury.where(F.col("injury_level").isin(*INJURY_LEVELS)
                         & ~F.col("inj_person_category").eqNullSafe(F.lit("TOTL"))).groupBy("ev_id").agg(
        F.sum(persons).alias("_persons"), F.max(F.when(persons > 0, gravity)).alias("_gravity"))
    levels = F.array(*map(F.lit, ("NONE", *INJURY_LEVELS)))
    both = current.join(items, "ev_id", "left").select(
        "ev_id", F.col("inj_tot_t").alias("reported_total"),
        F.coalesce(F.col("_persons"), F.lit(0)).cast("bigint").alias("itemised_total"),
        F.col("ev_highest_injury").alias("reported_level"),
        F.get(levels, F.coalesce(F.col("_gravity"), F.lit(0)).cast("int")).alias("itemised_level"))
    return both.select(
        "ev_id", "reported_total", "itemised_total",
        (F.col("reported_total") == F.col("itemised_total")).alias("total_agrees"),
        "reported_level", "itemised_level",
        (F.col("reported_level") == F.col("itemised_level")).alias("level_agrees"))
