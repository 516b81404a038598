"""Streaming jobs and the incremental refresh: batches, stops and restarts give the batch result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from occurlab.plans.incremental import refresh_master
from occurlab.plans.master import RawTables, build_master
from occurlab.plans.reference_sql import  STAGE_SQL
from tests.compare import assert_same_rows


def _split_into_files(spark, sf_dir, name, parts, out_root):
    """Write a raw table as ``parts`` files in row_id order under ``out_root/<name>.parquet/``."""
    df = spark.read.parquet(f"{sf_dir}/{name}.parquet")
    lo, hi = df.agg(F.min("row_id"), F.max("row_id")).first()
    step = (hi - lo) // parts + 1
    folder = f"{out_root}/{name}.parquet"
    for i in range(parts):
        part = df.where((F.col("row_id") >= lo + i * step) & (F.col("row_id") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(f"{out_root}/staging/{name}/{i}")
    return folder


def _deliver(out_root, name, i):
    """Move the i-th prepared file into the table folder, as a new export file arriving."""
    src_dir = f"{out_root}/staging/{name}/{i}"
    os.makedirs(f"{out_root}/{name}.parquet", exist_ok=True)
    for f in os.listdir(src_dir):
        if f.endswith(".parquet"):
            os.replace(f"{src_dir}/{f}", f"{out_root}/{name}.parquet/part-{i:04d}.parquet")


def test_incremental_refresh_matches_full_build(spark, sf_dir, duck):
    raw = RawTables.load(spark, sf_dir)
    root = tempfile.mkdtemp(prefix="refresh-")
    for cut in (1500, 3000, None):  # lines arrive in row_id order, in three batches
        def upto(df):
            return df if cut is None else df.where(F.col("row_id") < cut)
        part = RawTables(upto(raw.occurrences), upto(raw.aircraft), upto(raw.injury),
                         upto(raw.narratives))
        master = refresh_master(part, root)
    assert_same_rows(master, duck, STAGE_SQL["build_master"])


def test_refresh_resumes_after_a_stop_before_publishing(spark, sf_dir, duck):
    from occurlab.plans.incremental import refresh_states

    raw = RawTables.load(spark, sf_dir)
    root = tempfile.mkdtemp(prefix="refresh-")
    first = RawTables(*(df.where(F.col("row_id") < 2000) for df in
                        (raw.occurrences, raw.aircraft, raw.injury, raw.narratives)))
    refresh_master(first, root)
    refresh_states(raw, root)          # a run that absorbed new lines, then stopped
    master = refresh_master(raw, root)  # the next run publishes from the recorded states
    assert_same_rows(master, duck, STAGE_SQL["build_master"])
