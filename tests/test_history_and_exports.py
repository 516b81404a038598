"""Event history, injury reconciliation, the master build from CSV exports, and publishing."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from occurlab.operators.quality import reconciled_injuries
from occurlab.operators.reduce import version_history
from occurlab.plans import analysis, master, quality_jobs
from occurlab.plans.publish import publish_analyses
from occurlab.session import new_run_folder
from occurlab.sources.csv_io import write_csv
from occurlab.sources.raw import CSV_EXPORTS, read_csv_exports, read_table
from tests.compare import assert_same_frames


def test_history_numbers_every_change(spark):
    day = [datetime(2020, 1, d) for d in range(1, 8)]
    lines = [(1, "a", day[0], "x", None), (2, "a", day[1], "x", None),   # nothing new
             (3, "a", day[2], "y", None), (4, "a", day[2], "x", 1.0),    # the later line counts
             (5, "a", day[4], "x", None),                               # back to the start
             (6, "b", day[3], None, None)]
    df = spark.createDataFrame(lines, "row_id int, k string, at timestamp_ntz, p string, q double")
    got = version_history(df.repartition(3), "k", "at", "row_id").orderBy("k", "version").collect()
    assert [tuple(r) for r in got] == [
        ("a", 1, day[0], day[2], [], "x", None), ("a", 2, day[2], day[4], ["q"], "x", 1.0),
        ("a", 3, day[4], None, ["q"], "x", None), ("b", 1, day[3], None, [], None, None)]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_open_versions_are_the_current_events(spark, folder, request):
    folder = request.getfixturevalue(folder)
    history = quality_jobs.occurrence_history(spark, folder).where("valid_to IS NULL")
    columns = [c for c in history.columns if c not in ("version", "valid_from", "valid_to", "changed")]
    current = master.current_occurrences(read_table(spark, folder, "occurrences"))
    assert_same_frames(history.select(columns).toPandas(), current.select(columns).toPandas(), columns)


def test_injuries_reported_and_itemised(spark):
    events = spark.createDataFrame(
        [("a", 3.0, "SERS"), ("b", None, None), ("c", 1.0, "FATL"), ("d", 0.0, "NONE")],
        "ev_id string, inj_tot_t double, ev_highest_injury string")
    lines = spark.createDataFrame(
        [("a", "PILT", "SERS", "1"), ("a", None, "MINR", " 2.0"), ("a", "TOTL", "SERS", "3"),
         ("a", "PASS", "FATL", "0"), ("a", "PASS", "NONE", "9"), ("c", "CREW", "MINR", "UNK"),
         ("z", "CREW", "MINR", "1")],
        "ev_id string, inj_person_category string, injury_level string, inj_person_count string")
    got = {r[0]: tuple(r[1:]) for r in reconciled_injuries(events, lines).collect()}
    assert got == {"a": (3.0, 3, True, "SERS", "SERS", True), "b": (None, 0, None, None, "NONE", None),
                   "c": (1.0, 0, False, "FATL", "NONE", False), "d": (0.0, 0, True, "NONE", "NONE", True)}


def _export(spark, source, change=lambda name, df: df):
    folder = new_run_folder(spark, "exports")
    for name, export in CSV_EXPORTS.items():
        write_csv(change(name, read_table(spark, source, name)), f"{folder}/{export}")
    return folder


def test_master_from_csv_ignores_column_order_further_columns_and_files(spark, odd_dir):
    folder = _export(spark, odd_dir, lambda name, df: df.select(
        F.lit("a,\"b\"\nc").alias("remark"), *reversed(df.columns)).repartition(3))
    got, want = master.master_from_csv(spark, folder), master.master_table(spark, odd_dir)
    assert got.dtypes == want.dtypes
    assert_same_frames(got.toPandas(), want.toPandas(), want.columns)


def test_export_without_event_key_is_an_error(spark, odd_dir):
    folder = _export(spark, odd_dir, lambda name, df: df.drop("ev_id") if name == "injury" else df)
    with pytest.raises(ValueError, match="ev_id"):
        read_csv_exports(spark, folder)


def test_publishing_continues_past_a_failure(spark, sf_dir):
    def broken(spark, data_dir):
        raise RuntimeError("no such analysis")

    got = publish_analyses(spark, sf_dir, {
        "broken": broken, "types": analysis.summary_by_event_type,
        "none": lambda s, d: master.master_table(s, d).where("false"),
        "master": master.master_table})
    assert dict(got.collect()) == {
        "broken": None, "none": 0, "types": analysis.summary_by_event_type(spark, sf_dir).count(),
        "master": master.master_table(spark, sf_dir).count()}
