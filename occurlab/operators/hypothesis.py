"""Kruskal-Wallis screening of many variables across groups, with effect size and Holm correction.

All variables are tested in one job: the table is unpivoted to ``(variable, label, value)``,
counted per distinct value, mid-ranked with bucketed running totals (see ``ranking``), and the
rank sums are aggregated per group and then per variable. Only one row per variable reaches the
p-value function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from occurlab.functions.distributions import chi2_upper_tail
from occurlab.operators.profile import unpivot
from occurlab.operators.ranking import running_total_below
from occurlab.session import materialize


def holm_adjust(tests: DataFrame, p: str = "p_raw", alpha: float = 0.05,
                where=None, out: str = "p_holm") -> DataFrame:
    """Holm step-down adjusted p-values and reject flags over the rows selected by ``where``.

    With m p-values ascending, adj_i = min(1, max over j <= i of (m - j + 1) p_j). The input
    has one row per test, so a single ordered window is small.
    """
    sel = F.lit(True) if where is None else where
    ok = tests.where(sel)
    m = ok.select(F.count(F.lit(1))).scalar()
    w = Window.orderBy(F.col(p).asc(), F.col("variable").asc())
    ranked = ok.withColumn("_i", F.row_number().over(w))
    ranked = ranked.withColumn("_scaled", (m - F.col("_i") + 1) * F.col(p))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    adjusted = ranked.withColumn(out, F.least(F.lit(1.0), F.max("_scaled").over(running)))
    adjusted = adjusted.withColumn("reject", F.col(out) <= F.lit(alpha)).drop("_i", "_scaled")
    rest = tests.where(~sel).withColumn(out, F.lit(None).cast("double")).withColumn(
        "reject", F.lit(None).cast("boolean"))
    return adjusted.unionByName(rest)


def kruskal_wallis(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Per variable: groups, n, status, tie-corrected H, chi-square p-value and eta squared.

    status is 'too_few' when a label present in the input has fewer than 2 values of the
    variable, 'error' when fewer than 2 groups have values or all values are equal, else 'ok'.
    """
    src = df.where(F.col(label).isNotNull())
    long = unpivot(src, cols, keep=[label]).where(F.col("value").isNotNull())
    per_value_label = long.groupBy("variable", "value", label).agg(
        F.count(F.lit(1)).alias("c"))
    per_value = per_value_label.groupBy("variable", "value").agg(F.sum("c").alias("t"))
    ranked = running_total_below(per_value, ["variable"], ["value"], weight="t")
    ranked = ranked.withColumn("midrank", F.col("below") + (F.col("t") + 1) / 2.0)
    rank_sums = per_value_label.join(ranked.select("variable", "value", "midrank"),
                                     ["variable", "value"]).groupBy("variable", label).agg(
        F.sum("c").alias("n_g"), F.sum(F.col("c") * F.col("midrank")).alias("r_g"))
    per_var = rank_sums.groupBy("variable").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("n_g").alias("n"),
        F.sum(F.col("r_g") * F.col("r_g") / F.col("n_g")).alias("_rsq"),
        F.min("n_g").alias("_min_present"))
    ties = ranked.groupBy("variable").agg(
        F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("_ties"),
        F.count(F.lit(1)).alias("_distinct"))

    labels_present = src.select(F.countDistinct(label)).scalar()
    variables = src.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                                 "variable string, _pos int")
    out = variables.join(per_var, "variable", "left").join(ties, "variable", "left")
    n = F.col("n").cast("double")
    # try_divide: a single value (n = 1) or all-equal values (no spread) give null, not an error
    h = F.try_divide((12.0 / (n * (n + 1))) * F.col("_rsq") - 3 * (n + 1),
                     1 - F.try_divide(F.col("_ties"), n * n * n - n))
    groups = F.coalesce(F.col("groups"), F.lit(0))
    too_few = (groups < labels_present) | (F.coalesce(F.col("_min_present"), F.lit(0)) < 2)
    error = (groups < 2) | (F.coalesce(F.col("_distinct"), F.lit(0)) < 2)
    status = F.when(too_few, "too_few").when(error, "error").otherwise("ok")
    out = out.select("variable", "_pos", groups.cast("int").alias("groups"),
                     F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                     status.alias("status"), h.alias("_h"))
    ok = F.col("status") == "ok"
    out = out.withColumn("h", F.when(ok, F.col("_h")))
    out = out.withColumn("p_raw", F.when(ok, chi2_upper_tail(F.col("h"), F.col("groups") - 1)))
    eta = F.greatest(F.lit(0.0), (F.col("h") - F.col("groups") + 1) / (F.col("n") - F.col("groups")))
    out = out.withColumn("eta2", F.when(ok & (F.col("n") > F.col("groups")), eta))
    return out.drop("_h")


def screen_variables(df: DataFrame, cols: Sequence[str], label: str,
                     alpha: float = 0.05) -> DataFrame:
    """Kruskal-Wallis per variable plus Holm correction across the successful tests."""
    # One row per variable, written once: the adjustment reads it twice (count and ranks).
    tests = materialize(kruskal_wallis(df, cols, label))
    adjusted = holm_adjust(tests, "p_raw", alpha, where=F.col("status") == "ok")
    return adjusted.orderBy("_pos").select("variable", "groups", "n", "status", "h", "p_raw",
                                           "eta2", "p_holm", "reject")
