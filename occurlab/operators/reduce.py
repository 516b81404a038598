"""Per-key reductions of export lines: latest revision, first non-null values, totals, history.

The reductions aggregate partially before the shuffle, so a key that holds a large share of the
lines is combined inside each input partition. Those that keep whole rows sort by key to do so.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the whole row with the greatest ``order_cols`` (compared in order).

    Ties must be broken by the caller's order columns (for example a unique line number).
    """
    cols = df.columns
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]),
                      F.struct(*[F.col(c) for c in order_cols]))
    return df.groupBy(key).agg(picked.alias("_row")).select("_row.*")


def first_non_null(df: DataFrame, key: str, cols: Sequence[str], order_by: str) -> DataFrame:
    """One row per ``key``; each column independently takes its first non-null value by ``order_by``.

    A result row can therefore combine values from different lines.
    """
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_by))).alias(c)
            for c in cols]
    return df.groupBy(key).agg(*aggs)


def total_by_key(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
    """Sum of ``value`` per key (nulls count as 0), as BIGINT column ``name``."""
    return df.groupBy(key).agg(
        F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name))


def version_history(df: DataFrame, key: str, at: str, tie: str) -> DataFrame:
    """Every state that each key's lines put on record: ``version`` from 1, ``valid_from``,
    ``valid_to`` (null for the current one), the names of the ``changed`` columns, and the values.

    Of lines with equal ``at`` the one with the greatest ``tie`` counts. Lines that change nothing
    extend the version before them; a return to earlier values is a new version."""
    values = [c for c in df.columns if c not in (key, at, tie)]
    lines = df.groupBy(key, at).agg(F.max_by(F.struct(*values), F.col(tie)).alias("_now"))
    order = Window.partitionBy(key).orderBy(at)
    differs = F.array(*[F.when(~F.col(f"_now.{c}").eqNullSafe(F.col(f"_before.{c}")), F.lit(c))
                        for c in values])
    first = F.col("_before").isNull()
    changes = (lines.withColumn("_before", F.lag("_now").over(order))
               .withColumn("changed", F.when(first, F.array().cast("array<string>"))
                           .otherwise(F.array_compact(differs)))
               .where(first | (F.size("changed") > 0)))
    return changes.select(
        key, F.row_number().over(order).alias("version"), F.col(at).alias("valid_from"),
        F.lead(at).over(order).alias("valid_to"), "changed", "_now.*")
