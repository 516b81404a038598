"""Imputation operators: constants, global statistics, rules, and per-group statistics.

Global statistics are scalar subqueries (computed once, broadcast as a constant); per-group
statistics are aggregated to one row per group and joined back, which adaptive execution turns
into a broadcast join when the group table is small and splits when a group is hot. Written first
(``keep``), a small group table is known to be small before the join is planned, so that the rows
are not shuffled at all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occurlab.functions.parsing import hhmm_text_minutes


Keep = Callable[[DataFrame], DataFrame]


def lazily(df: DataFrame) -> DataFrame:
    """Keep nothing: the statistics are worked out together with the rows."""
    return df


def fill_constants(df: DataFrame, values: dict) -> DataFrame:
    """Null becomes a per-column constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items()})


def global_median(df: DataFrame, col: str) -> Column:
    """Exact, interpolated median of a column as a scalar subquery (nulls ignored)."""
    return df.select(F.percentile(F.col(col), 0.5)).scalar()


def impute_global(df: DataFrame, stats: dict[str, str]) -> DataFrame:
    """Null becomes the column's global ``'median'`` or ``'mean'``, taken over ``df`` before filling."""
    return impute_global_from(df, df, stats)


def impute_global_from(df: DataFrame, source: DataFrame, stats: dict[str, str]) -> DataFrame:
    """Fill nulls of ``df`` with global statistics of ``source``, all from one aggregation."""
    aggs = []
    for c, how in stats.items():
        if how == "median":
            aggs.append(F.percentile(F.col(c), 0.5).alias(c))
        elif how == "mean":
            aggs.append(F.avg(F.col(c)).alias(c))
        else:
            raise ValueError(f"unknown statistic {how!r}")
    summary = source.agg(*aggs)
    return df.withColumns({c: F.coalesce(F.col(c), summary.select(c).scalar()) for c in stats})


def light_from_time(time_col: str) -> Column:
    """Light condition implied by an ``HH:MM`` time: day 06:00-17:59, dusk 04:00-05:59 and
    18:00-19:59, otherwise night; null when there is no time."""
    m = hhmm_text_minutes(time_col)
    return (F.when(m.isNull(), F.lit(None).cast("string"))
             .when((m >= 360) & (m < 1080), "DAYL")
             .when(((m >= 240) & (m < 360)) | ((m >= 1080) & (m < 1200)), "DUSK")
             .otherwise("NITE"))


def impute_by_time_band(df: DataFrame, col: str, time_col: str) -> DataFrame:
    """Fill a null light condition from the time of day."""
    return df.withColumn(col, F.coalesce(F.col(col), light_from_time(time_col)))


def impute_group_mode(df: DataFrame, col: str, by: str, default, keep: Keep = lazily) -> DataFrame:
    """Null becomes the most frequent non-null value of the row's group (smallest on ties);
    a group without values gets ``default``.

    The counts per (group, value) are partially aggregated, so a hot group costs no more than
    its number of distinct values.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(by, col).count()
    modes = counts.groupBy(by).agg(
        F.max_by(F.col(col), F.struct(F.col("count"), -F.col(col))).alias("_mode"))
    out = df.join(keep(modes), on=by, how="left")
    return out.withColumn(col, F.coalesce(F.col(col), F.col("_mode"),
                                          F.lit(default).cast(df.schema[col].dataType))
                          ).select(*df.columns)


def impute_group_median(df: DataFrame, col: str, by: str, keep: Keep = lazily) -> DataFrame:
    """Null becomes the exact median of the row's group, else the global median (before filling)."""
    medians = df.groupBy(by).agg(F.percentile(F.col(col), 0.5).alias("_median"))
    overall = global_median(df, col)
    out = df.join(keep(medians), on=by, how="left")
    return out.withColumn(col, F.coalesce(F.col(col), F.col("_median"), overall)
                          ).select(*df.columns)


def impute_bounded_median(df: DataFrame, col: str, by: str, bound: Column,
                          keep: Keep = lazily) -> DataFrame:
    """Replace a value that is null or above the row's ``bound``.

    The replacement is the exact median of the original values of the same group that are at or
    under that bound (each row counting once); with no such value, the smaller of the bound and
    the global median. Written as a range join of the distinct (group, bound) pairs that need a
    value to the (group, value, count) table, so its size follows distinct values, not rows.
    """
    work = df.withColumn("_bound", bound)
    needs = F.col(col).isNull() | (F.col(col) > F.col("_bound"))
    donors = (work.where(F.col(col).isNotNull()).groupBy(by, col).count()
              .withColumnRenamed(by, "_d_by").withColumnRenamed(col, "_d_val"))
    wanted = work.where(needs).select(by, "_bound").distinct()
    pairs = wanted.join(donors, (F.col(by) == F.col("_d_by")) & (F.col("_d_val") <= F.col("_bound")))
    medians = pairs.groupBy(by, "_bound").agg(
        F.percentile(F.col("_d_val"), 0.5, F.col("count")).alias("_median"))
    overall = global_median(df, col)
    fallback = F.when(overall.isNotNull(), F.least(F.col("_bound").cast("double"), overall))
    out = work.join(keep(medians), on=[by, "_bound"], how="left")
    return out.withColumn(col, F.when(needs, F.coalesce(F.col("_median"), fallback))
                          .otherwise(F.col(col))).select(*df.columns)
