"""Data-quality and export jobs over the raw exports, as ``(spark, data_dir)`` functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from occurlab.functions.parsing import nan_to_null
from occurlab.operators.quality import (orphan_lines, reconciled_injuries, repeated_lines,
                                        validation_failures)
from occurlab.operators.reduce import version_history
from occurlab.plans.master import current_occurrences
from occurlab.session import new_run_folder
from occurlab.sources.csv_io import export_tables, read_csv, write_csv
from occurlab.sources.raw import NARRATIVES, OCCURRENCE_MEASURES, SCHEMAS, read_table

RAW_EXPORTS = ("occurrences", "aircraft", "injury", "narratives")


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines repeating an earlier line of the same raw table in every column but row_id."""
    parts = [repeated_lines(read_table(spark, data_dir, t), t) for t in RAW_EXPORTS]
    return reduce(DataFrame.unionByName, parts)


def orphan_child_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child lines whose event key has no occurrence line."""
    parents = read_table(spark, data_dir, "occurrences").select("ev_id")
    parts = [orphan_lines(read_table(spark, data_dir, t), parents, t)
             for t in ("aircraft", "injury", "narratives")]
    return reduce(DataFrame.unionByName, parts)


def validate_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed cleaning rules per occurrence line; writes the validated lines and the
    quarantine and returns the quarantine."""
    lines = read_table(spark, data_dir, "occurrences")
    out = new_run_folder(spark, "validation")
    validation_failures(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    passed = lines.join(quarantine.select("row_id").distinct(), "row_id", "left_anti")
    passed.write.mode("overwrite").parquet(f"{out}/validated")
    return quarantine


def reconcile_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The injured total and highest injury level of each current event against its injury lines."""
    return reconciled_injuries(current_occurrences(read_table(spark, data_dir, "occurrences")),
                               read_table(spark, data_dir, "injury"))


def occurrence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was on record about each event, from when until when, and what changed."""
    lines = read_table(spark, data_dir, "occurrences")
    return version_history(lines.withColumns({c: nan_to_null(c) for c in OCCURRENCE_MEASURES}),
                           "ev_id", "exported_at", "row_id")


def export_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five raw tables to CSV folders; return the manifest."""
    tables = {name: read_table(spark, data_dir, name) for name in SCHEMAS}
    return export_tables(spark, tables, new_run_folder(spark, "export"))


def narratives_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the narratives as CSV and read them back with the declared schema."""
    path = f"{new_run_folder(spark, 'narratives_csv')}/narratives"
    write_csv(read_table(spark, data_dir, "narratives"), path)
    return read_csv(spark, path, NARRATIVES)
