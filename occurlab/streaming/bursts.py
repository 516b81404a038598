"""Alerts while occurrence lines stream in: a country reports far more accidents than usual.

The stream keeps one row per event: its first report and its latest line. Every batch updates that
table and then derives all alerts anew from it, so an alert appears with the batch that brings its first
alarming report, ends once the exports have moved on by thirty days, and is corrected when late lines
change the reports behind it. The result depends on the lines read, not on their order or batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occurlab.functions.parsing import place_missing
from occurlab.operators.ranking import running_total_below
from occurlab.session import materialize
from occurlab.streaming.common import (batch_writer, compact_upserts, job_state, read_latest_batch,
                                       read_upserts, run_until_caught_up, stream_table)

REPORTS = T.StructType([T.StructField("ev_id", T.StringType()), T.StructField("ev_country", T.StringType()),
                        T.StructField("reported_at", T.TimestampNTZType()),
                        T.StructField("last_at", T.TimestampNTZType())])
ALERTS = T.StructType([T.StructField("ev_country", T.StringType()),
                       T.StructField("raised_at", T.TimestampNTZType()),
                       T.StructField("last_at", T.TimestampNTZType()), T.StructField("peak", T.LongType()),
                       T.StructField("closed", T.BooleanType())])


def first_reports(lines: DataFrame) -> DataFrame:
    """One row per event (stateful on a stream): when and where it was first reported, and its latest
    export. The country is null where the line doesn't name one."""
    country = F.when(~place_missing("ev_country"), F.col("ev_country"))
    return lines.groupBy("ev_id").agg(
        F.min(F.struct("exported_at", "row_id", country.alias("ev_country"))).alias("first"),
        F.max("exported_at").alias("last_at")).select(
        "ev_id", "first.ev_country", F.col("first.exported_at").alias("reported_at"), "last_at")


def _days(n: int) -> Column:
    return F.expr(f"INTERVAL {n} DAYS")


def burst_alerts(reports: DataFrame, recent_days: int = 30, months: int = 12, factor: int = 3,
                 least: int = 5) -> DataFrame:
    """All alerts that the ``reports`` so far give, see ``ALERTS``.

    A report is alarming if its country had at least ``least`` reports in the last ``recent_days`` and
    over ``factor`` times the mean of the ``months`` stretches of that length before. Alarming reports
    at most ``recent_days`` apart form one alert. Reports are counted with running totals over a range
    partitioning, so a country may hold any share of them."""
    first, latest = reports.agg(F.min("reported_at"), F.max("last_at")).first()
    if first is None:
        return reports.sparkSession.createDataFrame([], ALERTS)
    history = recent_days * (months + 1)
    times = materialize(reports.where(F.col("ev_country").isNotNull()).groupBy(
        "ev_country", F.col("reported_at").alias("x")).agg(F.count(F.lit(1)).alias("n")))
    # Besides the reports themselves, three moments are counted up to: x and both ends of the past.
    none = F.lit(0).cast("long")
    marks = times.select("ev_country", "x", F.inline(F.array(
        F.struct(F.col("x").alias("at"), F.lit(0).alias("mark"), F.col("n").alias("weight")),
        F.struct(F.col("x").alias("at"), F.lit(1).alias("mark"), none.alias("weight")),
        F.struct((F.col("x") - _days(recent_days)).alias("at"), F.lit(2).alias("mark"), none.alias("weight")),
        F.struct((F.col("x") - _days(history)).alias("at"), F.lit(3).alias("mark"), none.alias("weight")))))
    counted = running_total_below(marks, ["ev_country"], ["at", "mark", "x"], weight="weight", out="before")
    upto = [F.max(F.when(F.col("mark") == mark, F.col("before"))) for mark in (1, 2, 3)]
    levels = counted.groupBy("ev_country", "x").agg((upto[0] - upto[1]).alias("recent"),
                                                    (upto[1] - upto[2]).alias("past"))
    alarming = levels.where((F.col("recent") >= least) & (F.col("recent") * months > factor * F.col("past"))
                            & (F.col("x") >= F.lit(first) + _days(history)))
    # Reports of one day always belong together, so the windows below have at most a row a day.
    daily = alarming.groupBy("ev_country", F.to_date("x").alias("day")).agg(
        F.min("x").alias("from"), F.max("x").alias("to"), F.max("recent").alias("peak"))
    by_day = Window.partitionBy("ev_country").orderBy("day")
    apart = F.col("from") > F.lag("to").over(by_day) + _days(recent_days)
    alerts = (daily.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("alert", F.sum("new").over(by_day))
              .groupBy("ev_country", "alert").agg(F.min("from").alias("raised_at"), F.max("to").alias("last_at"),
                                                  F.max("peak").cast("long").alias("peak")))
    return alerts.select("ev_country", "raised_at", "last_at", "peak",
                         (F.lit(latest) > F.col("last_at") + _days(recent_days)).alias("closed"))


def run_burst_alerts(spark: SparkSession, data_dir: str, root: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read what has arrived since the last run, and return the alerts as of the last batch. Each batch
    leaves its own table of alerts under ``root``."""
    write_reports = batch_writer(f"{root}/table")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_reports(batch, batch_id)
        alerts = burst_alerts(read_upserts(spark, root, ["ev_id"], REPORTS))
        alerts.write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}")

    lines = stream_table(spark, data_dir, "occurrences", max_files_per_trigger)
    run_until_caught_up(first_reports(lines), sink, f"{root}/checkpoint")
    compact_upserts(spark, root, ["ev_id"], REPORTS)
    return read_latest_batch(spark, f"{root}/alerts", ALERTS)


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for countries that report far more accidents than usual, from the occurrence stream."""
    return run_burst_alerts(spark, data_dir, job_state(spark, "stream_bursts", data_dir, "occurrences"))
