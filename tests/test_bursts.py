"""Burst alerts: against a plain loop over all reports, in batches with stops and late lines."""

import os
import tempfile
from datetime import timedelta

import pandas as pd
from pyspark.sql import functions as F

from occurlab.functions.parsing import place_missing
from occurlab.streaming.bursts import REPORTS, burst_alerts, run_burst_alerts
from tests.test_streaming_and_refresh import _deliver, _split_into_files


def plain_alerts(reports, first, latest):
    """``reports``: pairs of country and time."""
    month, found = timedelta(days=30), set()
    for country in {c for c, _ in reports}:
        times = pd.Series(sorted(t for c, t in reports if c == country))
        alerts = []
        for x in times.unique():
            x = pd.Timestamp(x)
            recent = int(((times > x - month) & (times <= x)).sum())
            past = int(((times > x - 13 * month) & (times <= x - month)).sum())
            if recent >= 5 and recent > 3 * past / 12 and x >= first + 13 * month:
                if alerts and x - alerts[-1][1] <= month:
                    alerts[-1][1:] = [x, max(recent, alerts[-1][2])]
                else:
                    alerts.append([x, x, recent])
        found |= {(country, a, b, peak, latest > b + month) for a, b, peak in alerts}
    return found


def test_alerts_equal_a_plain_loop(spark):
    start = pd.Timestamp("2001-01-01")
    days = [0, 390, 390, 391, 392, 393.5, 423.5, 424, 425, 455, 455, 455, 455, 455, 600, 601, 602, 603, 604]
    reports = [(c, start + timedelta(days=d)) for c, shift in (("A", 0), ("B", 0.25)) for d in (x + shift for x in days)]
    rows = [(f"e{i}", c, t.to_pydatetime(), t.to_pydatetime()) for i, (c, t) in enumerate(reports)]
    rows += [("none", None, start.to_pydatetime(), (start + timedelta(days=634)).to_pydatetime())]
    found = {(r.ev_country, *map(pd.Timestamp, (r.raised_at, r.last_at)), r.peak, r.closed)
             for r in burst_alerts(spark.createDataFrame(rows, REPORTS)).collect()}
    assert found == plain_alerts(reports, start, start + timedelta(days=634))
    assert {closed for *_, closed in found} == {True, False}
    assert burst_alerts(spark.createDataFrame([], REPORTS)).count() == 0


def test_stream_with_stops_and_late_lines_equals_all_lines(spark, sf_dir):
    lines = spark.read.parquet(f"{sf_dir}/occurrences.parquet")
    first, latest = lines.agg(F.min("exported_at"), F.max("exported_at")).first()
    events = lines.withColumn("missing", place_missing("ev_country")).toPandas().sort_values(["exported_at", "row_id"])
    events = events.drop_duplicates("ev_id")
    events = events[~events.missing]
    expected = plain_alerts(list(zip(events.ev_country, events.exported_at)), pd.Timestamp(first), pd.Timestamp(latest))
    root = tempfile.mkdtemp(prefix="stream-")
    _split_into_files(spark, sf_dir, "occurrences", 3, root)
    for part in (2, 0, 1):  # the latest lines come first
        _deliver(root, "occurrences", part)
        alerts = run_burst_alerts(spark, root, f"{root}/job", max_files_per_trigger=1)
    found = {(r.ev_country, *map(pd.Timestamp, (r.raised_at, r.last_at)), r.peak, r.closed) for r in alerts.collect()}
    assert found == expected and expected
    assert run_burst_alerts(spark, root, f"{root}/job").count() == len(expected)
