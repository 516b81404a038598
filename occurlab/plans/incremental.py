"""Incremental refresh of the master table as new export lines arrive.

The expensive work over raw lines is kept as state tables that absorb only new lines:

* occurrences -> current state per event (latest line; merging is idempotent)
* aircraft    -> per event and field, the (row_id, value) of the first non-null line (min)
* injury      -> injured total per event (sums of new lines added to the stored totals)
* narratives  -> the lines themselves, appended in row_id ranges

Each state table is versioned (``v=<high-water row_id + 1>``): a new version holds the merged
state and, by its name, the last line it includes, and it appears only when its write commits.
So progress and state are recorded together: a stop at any point leaves either the old or the
new version, and the next run continues from the newest committed one. Medians, means and
modes are global, so the master table is then rebuilt from the states (which are sized by
events, not lines) and published as master version ``v=<sum of the state versions>``; a run
finding that version already published has nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurlab.plans.master import (AIRCRAFT_FIELDS, RawTables, build_master_from,
                                   current_occurrences, injury_totals)
from occurlab.session import state_folder
from occurlab.sources import versioned as V


def _high_water(spark: SparkSession, root: str) -> int:
    found = V.versions(spark, root)
    return (found[-1] - 1) if found else -1


def _advance(lines: DataFrame, root: str, merge) -> bool:
    """Merge lines beyond the table's high-water mark into a new state version; returns
    whether there were any."""
    spark = lines.sparkSession
    mark = _high_water(spark, root)
    fresh = lines.where(F.col("row_id") > mark)
    top = fresh.agg(F.max("row_id")).first()[0]
    if top is None:
        return False
    current = V.read_latest(spark, root)
    V.write_next(merge(current, fresh), root, version=int(top) + 1)
    return True


def _merge_occurrences(current, fresh):
    return current_occurrences(fresh if current is None else current.unionByName(fresh))


def _aircraft_slots(lines: DataFrame) -> DataFrame:
    return lines.select("ev_id", *[F.when(F.col(c).isNotNull(),
                                          F.struct(F.col("row_id").alias("row_id"),
                                                   F.col(c).alias("value"))).alias(c)
                                   for c in AIRCRAFT_FIELDS])


def _merge_aircraft(current, fresh):
    slots = _aircraft_slots(fresh)
    both = slots if current is None else current.unionByName(slots)
    return both.groupBy("ev_id").agg(*[F.min(c).alias(c) for c in AIRCRAFT_FIELDS])


def _merge_injury(current, fresh):
    totals = injury_totals(fresh)
    both = totals if current is None else current.unionByName(totals)
    return both.groupBy("ev_id").agg(F.sum("inj_total").cast("bigint").alias("inj_total"))


def _merge_narratives(current, fresh):
    return fresh if current is None else current.unionByName(fresh)


def refresh_states(raw: RawTables, root: str) -> bool:
    """Bring every state table up to date with the raw lines; returns whether any changed."""
    changed = [_advance(raw.occurrences, f"{root}/state/occurrences", _merge_occurrences),
               _advance(raw.aircraft, f"{root}/state/aircraft", _merge_aircraft),
               _advance(raw.injury, f"{root}/state/injury", _merge_injury),
               _advance(raw.narratives, f"{root}/state/narratives", _merge_narratives)]
    return any(changed)


def refresh_master(raw: RawTables, root: str) -> DataFrame:
    """Absorb new lines into the states, rebuild the master table from them and publish it as
    a new version. Returns the published master table."""
    spark = raw.occurrences.sparkSession
    refresh_states(raw, root)
    # The master's version number is the sum of the state versions it was built from; every
    # state version only grows, so a stop between writing states and publishing is detected.
    built_from = sum((V.versions(spark, f"{root}/state/{t}") or [0])[-1]
                     for t in ("occurrences", "aircraft", "injury", "narratives"))
    published = V.versions(spark, f"{root}/master")
    if published and published[-1] == built_from:
        return spark.read.parquet(f"{root}/master/v={built_from}")
    current = V.read_latest(spark, f"{root}/state/occurrences")
    if current is None:
        current = current_occurrences(raw.occurrences.limit(0))
    slots = V.read_latest(spark, f"{root}/state/aircraft")
    if slots is None:
        slots = _merge_aircraft(None, raw.aircraft.limit(0))
    aircraft_first = slots.select("ev_id", *[F.col(f"{c}.value").alias(c)
                                             for c in AIRCRAFT_FIELDS])
    injuries = V.read_latest(spark, f"{root}/state/injury")
    if injuries is None:
        injuries = injury_totals(raw.injury.limit(0))
    narratives = V.read_latest(spark, f"{root}/state/narratives")
    if narratives is None:
        narratives = raw.narratives.limit(0)
    master = build_master_from(current, aircraft_first, injuries, narratives, checkpoint=True)
    return V.write_next(master, f"{root}/master", version=built_from)


def incremental_master_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the master table kept for the raw exports in ``data_dir``: a later call absorbs only
    the lines that came since, and without any returns the published master unchanged."""
    return refresh_master(RawTables.load(spark, data_dir),
                          state_folder(spark, "incremental_master", data_dir))
