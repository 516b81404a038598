"""Global ranks without a single-partition window.

A running total over a whole group (all values of a variable, all rows of a class) would put
the group in one task. Instead rows are range-partitioned on ``(group, order)``, each range
partition becomes a bucket, bucket totals give each bucket's offset, and the running total
inside a bucket is a window over that bucket only. Hot groups are split across buckets by the
range partitioner, so no task holds more than about one bucket's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from occurlab.session import materialize


def running_total_below(df: DataFrame, groups: Sequence[str], order: Sequence[str],
                        weight: str | None = None, buckets: int | None = None,
                        out: str = "below") -> DataFrame:
    """Add ``out``: the sum of ``weight`` (or the row count) over rows of the same group that
    come strictly before this row in ``order``. ``order`` must be unique within a group."""
    w_col = F.col(weight) if weight else F.lit(1)
    # Without an explicit count, adaptive execution may merge small range partitions; merged
    # partitions are adjacent ranges, so partition ids stay in (group, order) order.
    by_range = (df.repartitionByRange(buckets, *groups, *order) if buckets
                else df.repartitionByRange(*groups, *order))
    # The bucket id must be the same in both uses below, so the ranged table is written once.
    ranged = materialize(by_range.withColumn("_bucket", F.spark_partition_id())
                         .withColumn("_w", w_col.cast("bigint")))
    totals = ranged.groupBy(*groups, "_bucket").agg(F.sum("_w").alias("_bw"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_bw").over(before), F.lit(0)))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    # Offsets have one row per (group, bucket); adaptive execution broadcasts them when small.
    joined = ranged.join(offsets.select(*groups, "_bucket", "_offset"), [*groups, "_bucket"])
    result = joined.withColumn(
        out, (F.col("_offset") + F.coalesce(F.sum("_w").over(inside), F.lit(0))).cast("bigint"))
    return result.drop("_bucket", "_w", "_offset")


def factorize(df: DataFrame, cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Codes 0, 1, 2 ... per column in order of first appearance under ``order``.

    Returns ``(column_name, level, code)``. Only the distinct levels are ranked, so the window
    holds one row per level.
    """
    first = F.min(F.struct(*[F.col(o) for o in order]))
    parts = [df.where(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("level"))
             .agg(first.alias("_first")).withColumn("column_name", F.lit(c)) for c in cols]
    levels = parts[0]
    for p in parts[1:]:
        levels = levels.unionByName(p)
    w = Window.partitionBy("column_name").orderBy("_first")
    return levels.select("column_name", "level",
                         (F.row_number().over(w) - 1).cast("int").alias("code"))


def encode(df: DataFrame, dictionary: DataFrame, cols: Sequence[str],
           suffix: str = "_code") -> DataFrame:
    """Attach the code of each column's value from a ``(column_name, level, code)`` dictionary."""
    out = df
    for c in cols:
        d = dictionary.where(F.col("column_name") == c).select(
            F.col("level").alias(f"_lvl_{c}"), F.col("code").alias(f"{c}{suffix}"))
        # One row per level; adaptive execution broadcasts it when its measured size is small.
        out = out.join(d, F.col(c).cast("string") == F.col(f"_lvl_{c}"), "left"
                       ).drop(f"_lvl_{c}")
    return out


def stratified_split(df: DataFrame, label: str, key: Sequence[str], test: float = 0.25,
                     seed: int = 42) -> DataFrame:
    """Assign ``split`` = 'test' or 'train' keeping each class's share.

    Exactly ceil(test * n) rows are test: each class gets floor(test * n_c), and the remaining
    ones go to the classes with the largest fractional parts (ties by class). Within a class
    the rows with the smallest seeded key hashes are taken, so the choice does not depend on
    partitioning. Ranks inside a class come from :func:`running_total_below`, not from one
    window over the class.
    """
    per_class = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    total = per_class.select(F.sum("_n")).scalar()
    exact = F.col("_n") * F.lit(test)
    per_class = per_class.withColumns({"_base": F.floor(exact).cast("bigint"),
                                       "_frac": exact - F.floor(exact)})
    extra_total = F.ceil(total * F.lit(test)).cast("bigint") - per_class.select(
        F.sum("_base")).scalar()
    w = Window.orderBy(F.col("_frac").desc(), F.col(label).asc())
    quotas = per_class.withColumn(
        "_quota", F.col("_base") + F.when(F.row_number().over(w) <= extra_total, 1).otherwise(0))
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(k) for k in key]))
    ranked = running_total_below(hashed, [label], ["_h", *key], out="_pos")
    out = ranked.join(F.broadcast(quotas.select(label, "_quota")), label)  # a row per class
    return out.withColumn("split", F.when(F.col("_pos") < F.col("_quota"), "test")
                          .otherwise("train")).drop("_h", "_pos", "_quota")


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    probs: Sequence[float]) -> DataFrame:
    """Exact quantiles per group with linear interpolation at position p (n - 1), like
    ``percentile``, without holding a group's values in one task.

    Values are counted per (group, value), ranked with :func:`running_total_below`, and the
    two order statistics around each position are picked by one aggregation. Meant for few groups of
    any size (variables, classes): one row per group is broadcast. Returns
    ``(groups..., n, q0, q1, ...)`` for groups with at least one non-null value.
    """
    keys = list(groups) or ["_all"]
    src = df.where(F.col(value).isNotNull())
    if not groups:
        src = src.withColumn("_all", F.lit(0))
    counts = src.groupBy(*keys, F.col(value).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"))
    ranked = running_total_below(counts, keys, ["_v"], weight="_c", out="_below")
    totals = ranked.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    ranked = ranked.join(F.broadcast(totals), keys)  # a row per group
    aggs = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        for tag, k in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("_below") <= k) & (k < F.col("_below") + F.col("_c"))
            aggs.append(F.min(F.when(hit, F.col("_v"))).alias(f"_{tag}{i}"))
        aggs.append(F.max(pos - F.floor(pos)).alias(f"_f{i}"))
    picked = ranked.groupBy(*keys).agg(F.max("_n").alias("n"), *aggs)
    out = picked.select(*keys, F.col("n").cast("bigint"), *[
        (F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
        for i in range(len(probs))])
    return out.drop("_all") if not groups else out
