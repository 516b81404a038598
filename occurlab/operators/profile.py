"""Profiles of a table: type detection, moments and quantiles, histograms, box statistics,
group summaries, top values, densities and monthly series.

Wide statistics are computed in one aggregation pass (one partial + final aggregate) and then
reshaped to one row per column, instead of one pass per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occurlab.functions.parsing import DECIMAL_EXP, strip_ws

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def unpivot(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (),
            name: str = "variable", value: str = "value") -> DataFrame:
    """Long form ``(keep..., name, value)`` of numeric columns, values cast to DOUBLE, nulls kept."""
    prepared = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
    return prepared.unpivot(list(keep) if keep else [], list(cols), name, value)


# ---- type detection and moments --------------------------------------------------------------

def detect_numeric_columns(df: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Which columns are numeric: numeric-typed ones, and text columns where strictly more than
    ``threshold`` of all rows (nulls included) trim to a decimal number."""
    aggs, kinds = [], []
    for f in df.schema.fields:
        if isinstance(f.dataType, NUMERIC_TYPES):
            c = F.col(f.name)
            ok = c.isNotNull() & ~F.isnan(c.cast("double"))
            aggs.append(F.count_if(ok).alias(f.name))
            kinds.append((f.name, "numeric"))
        elif isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(strip_ws(f.name).rlike(DECIMAL_EXP)).alias(f.name))
            kinds.append((f.name, "text"))
        else:
            kinds.append((f.name, "other"))
    counted = df.agg(F.count(F.lit(1)).alias("_n"), *aggs)
    rows = []
    for name, kind in kinds:
        share = (F.try_divide(F.col(name), F.col("_n")) if kind != "other"
                 else F.lit(None).cast("double"))
        is_num = (F.lit(True) if kind == "numeric"
                  else (share > F.lit(threshold)) if kind == "text" else F.lit(False))
        rows.append(F.struct(F.lit(name).alias("column_name"),
                             share.cast("double").alias("numeric_share"),
                             F.coalesce(is_num, F.lit(False)).alias("is_numeric")))
    return counted.select(F.inline(F.array(*rows)))


def describe_numeric(df: DataFrame, cols: Sequence[str], exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """Per column: count, min, quartiles, mean, max, population std and variance, and the
    sample-adjusted skewness G1 and excess kurtosis G2. Columns without values are omitted.

    ``exact`` quartiles interpolate between order statistics and are found by bucketed ranks
    (no column's values are gathered in one task); otherwise they come from Spark's quantile
    sketch with the given ``accuracy`` (rank error about 1/accuracy). Moments come from one
    aggregation pass over all columns.
    """
    from occurlab.operators.ranking import exact_quantiles

    probs = [0.25, 0.5, 0.75]
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_pop(x).alias(f"{c}__std"), F.var_pop(x).alias(f"{c}__var"),
                 F.skewness(x).alias(f"{c}__g1"), F.kurtosis(x).alias(f"{c}__g2")]
        if not exact:
            aggs.append(F.percentile_approx(x, probs, accuracy).alias(f"{c}__q"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     *[F.col(f"{c}__{s}").alias(s)
                       for s in ("n", "min", "max", "mean", "std", "var", "g1", "g2")],
                     *([] if exact else [F.col(f"{c}__q").cast("array<double>").alias("q")]))
            for c in cols]
    long = wide.select(F.inline(F.array(*rows))).where(F.col("n") > 0)
    if exact:
        values = unpivot(df, cols, name="column_name")
        quart = exact_quantiles(values, ["column_name"], "value", probs)
        # One row per column: bounded by the number of columns.
        long = long.join(F.broadcast(quart.select("column_name", F.array("q0", "q1", "q2")
                                                  .alias("q"))), "column_name")
    n = F.col("n").cast("double")
    skew = (F.when(n < 3, F.lit(None)).when(F.col("var") == 0, F.lit(0.0))
             .otherwise(F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)))
    kurt = (F.when(n < 4, F.lit(None)).when(F.col("var") == 0, F.lit(0.0))
             .otherwise(((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))))
    return long.select(
        "column_name", F.col("n").cast("bigint").alias("count"), "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), "mean",
        F.col("q")[2].alias("q75"), "max", "std", "var",
        skew.cast("double").alias("skewness"), kurt.cast("double").alias("kurtosis"))


# ---- histograms and box statistics -----------------------------------------------------------

def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bins over [min, max] per column (max falls in the last bin; a constant column
    spans min +/- 0.5). Empty bins are listed with 0."""
    long = unpivot(df, cols, name="column_name").where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.select(
        "column_name",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("lo") + 0.5).otherwise(F.col("hi")).alias("hi"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # One row of bounds per column: bounded by the number of columns, so broadcast.
    binned = long.join(F.broadcast(stats), "column_name").select(
        "column_name",
        F.least(F.lit(bins - 1),
                F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int")).alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("rows"))
    spine = stats.select("column_name", "lo", "w",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = spine.join(counts, ["column_name", "bin"], "left")
    return out.select(
        "column_name", "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_hi"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def box_stats(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Per variable and group: n, exact quartiles (bucketed ranks), whiskers at the furthest
    values within 1.5 IQR of the box, and the count of values beyond the whiskers."""
    from occurlab.operators.ranking import exact_quantiles

    long = (unpivot(df.where(F.col(by).isNotNull()), cols, keep=[by])
            .where(F.col("value").isNotNull()))
    quart = exact_quantiles(long, ["variable", by], "value", [0.25, 0.5, 0.75]).select(
        "variable", by, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
        F.col("q2").alias("q3"))
    fences = quart.withColumns({
        "lo_fence": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
        "hi_fence": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    # One row per variable and group: broadcast, so that the rows of a large group stay spread.
    tagged = long.join(F.broadcast(fences.select("variable", by, "lo_fence", "hi_fence")),
                       ["variable", by])
    whisk = tagged.groupBy("variable", by).agg(
        F.min(F.when(F.col("value") >= F.col("lo_fence"), F.col("value"))).alias("whisker_lo"),
        F.max(F.when(F.col("value") <= F.col("hi_fence"), F.col("value"))).alias("whisker_hi"),
        F.count_if(F.col("value") < F.col("lo_fence")).alias("_below_fence"),
        F.count_if(F.col("value") > F.col("hi_fence")).alias("_above_fence"))
    out = quart.join(whisk, ["variable", by])
    return out.select("variable", by, F.col("n").cast("bigint"), "q1", "median", "q3",
                      "whisker_lo", "whisker_hi",
                      (F.col("_below_fence") + F.col("_above_fence")).cast("bigint")
                      .alias("outliers"))


# ---- group summaries -------------------------------------------------------------------------

def group_summary(df: DataFrame, by: Sequence[str] | str, value: str, drop_null_keys=True,
                  count_col: str | None = None, prefix: str = "inj") -> DataFrame:
    """Per group: count of non-null values (or of non-null ``count_col``), sum and mean."""
    keys = [by] if isinstance(by, str) else list(by)
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    counter = F.count(F.col(count_col or value))
    return src.groupBy(*keys).agg(
        counter.cast("bigint").alias(f"{prefix}_count"),
        F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(f"{prefix}_sum"),
        F.avg(value).alias(f"{prefix}_mean"))


def group_valid_counts(df: DataFrame, label: str, cols: Sequence[str]) -> DataFrame:
    """Non-null count of each variable per label present (zero counts included)."""
    wide = df.where(F.col(label).isNotNull()).groupBy(label).agg(
        *[F.count(F.col(c)).alias(c) for c in cols])
    return wide.unpivot([label], list(cols), "variable", "valid_count").select(
        "variable", label, F.col("valid_count").cast("bigint"))


# ---- top values, shares, densities -----------------------------------------------------------

def _rank_small(df: DataFrame, order: list[Column]) -> DataFrame:
    """Attach rank 1..n to an already-limited (small) result."""
    from pyspark.sql import Window
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_values(df: DataFrame, col: str, n: int = 10, null_label: str = "<NA>",
               name: str = "rows") -> DataFrame:
    """The ``n`` most frequent values (null as its own label), ties by value ascending."""
    labelled = df.select(F.coalesce(F.col(col), F.lit(null_label)).alias(col))
    counts = labelled.groupBy(col).agg(F.count(F.lit(1)).alias(name))
    order = [F.col(name).desc(), F.col(col).asc()]
    top = counts.orderBy(*order).limit(n)
    return _rank_small(top, order).select("rank", col, name)


def top_with_other(df: DataFrame, col: str, n: int = 8, other: str = "Otros") -> DataFrame:
    """Top ``n`` values by count plus one remainder row when anything remains, with percentage
    shares of the non-null total."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col(col).asc()).limit(n)
    rest = (counts.join(F.broadcast(top.select(col)), col, "left_anti")
            .agg(F.sum("rows").alias("rows")).where(F.col("rows") > 0)
            .select(F.lit(other).alias("label"), "rows"))
    total = counts.select(F.sum("rows")).scalar()
    out = top.select(F.col(col).alias("label"), "rows").unionByName(rest)
    return out.select("label", F.col("rows").cast("bigint"),
                      (F.lit(100.0) * F.col("rows") / total).alias("pct"))


def keep_top_groups(df: DataFrame, by: str, value: str, n: int = 8) -> DataFrame:
    """Rows of the ``n`` most frequent groups (ties by key), after dropping null keys and values."""
    src = df.where(F.col(by).isNotNull() & F.col(value).isNotNull())
    top = (src.groupBy(by).count().orderBy(F.col("count").desc(), F.col(by).asc())
           .limit(n).select(by))
    return src.join(F.broadcast(top), by, "left_semi")


def counts_by_year(df: DataFrame, date_col: str) -> DataFrame:
    """Rows per calendar year of a date; null dates and empty years do not appear."""
    y = F.year(date_col).alias("year")
    return (df.where(F.col(date_col).isNotNull()).groupBy(y)
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def grid_density(df: DataFrame, x: str, y: str, cell: float = 1.0,
                 names=("cell_lat", "cell_lon")) -> DataFrame:
    """Count of rows per grid cell of size ``cell`` (complete pairs only)."""
    src = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return src.groupBy(F.floor(F.col(x) / cell).cast("int").alias(names[0]),
                       F.floor(F.col(y) / cell).cast("int").alias(names[1])).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))


def pair_counts(df: DataFrame, x: str, y: str) -> DataFrame:
    """Count of rows per distinct complete (x, y) pair."""
    src = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return src.groupBy(x, y).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def scale_minmax(df: DataFrame, col: str, lo: float = 10.0, span: float = 100.0,
                 name: str = "bubble") -> DataFrame:
    """Null as 0, then ``(x - min) / (max - min) * span + lo``; a constant column gives ``lo``."""
    x = F.coalesce(F.col(col).cast("double"), F.lit(0.0))
    bounds = df.select(F.min(x).alias("lo"), F.max(x).alias("hi"))
    mn, mx = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    scaled = F.when(mx == mn, F.lit(lo)).otherwise((x - mn) / (mx - mn) * span + lo)
    return df.withColumn(name, scaled)


# ---- monthly series --------------------------------------------------------------------------

def monthly_series(df: DataFrame, date_col: str, id_col: str, value: str,
                   by: Sequence[str] = ()) -> DataFrame:
    """Count of non-null ids and sum of ``value`` per calendar month (labelled by month end),
    with empty months between each group's first and last month present as 0, and ``t`` the
    0-based month position within the group's range."""
    keys = list(by)
    src = df.where(F.col(date_col).isNotNull())
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    per_month = src.groupBy(*keys, F.last_day(date_col).alias("month_end")).agg(
        F.count(F.col(id_col)).cast("bigint").alias("events"),
        F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias("injured"))
    bounds = per_month.groupBy(*keys).agg(F.min("month_end").alias("_first"),
                                          F.max("month_end").alias("_last"))
    start = F.trunc("_first", "month")
    spine = bounds.select(*keys, start.alias("_start"), F.explode(
        F.sequence(start, F.trunc("_last", "month"), F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    spine = spine.select(
        *keys, F.last_day("_m").alias("month_end"),
        ((F.year("_m") - F.year("_start")) * 12 + F.month("_m") - F.month("_start"))
        .cast("int").alias("t"))
    out = spine.join(per_month, [*keys, "month_end"], "left")
    return out.select(*keys, "month_end", "t",
                      F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
                      F.coalesce(F.col("injured"), F.lit(0)).cast("bigint").alias("injured"))
