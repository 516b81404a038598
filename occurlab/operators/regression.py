"""Least squares: multiple regression, in-sample predictions and fit quality, and the linear
trend of a monthly series with inference, forecasts and intervals.

Multiple regression needs only the means and the covariance matrix of the features, which one
aggregation pass computes with partial aggregation; the p x p system is then solved on the
driver (p is the number of features, not rows). Trend statistics are SQL regression aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occurlab.functions.distributions import t_critical, t_two_sided
from occurlab.operators.hypothesis import holm_adjust
from occurlab.session import materialize


def _filled(df: DataFrame, xs: Sequence[str], y: str) -> DataFrame:
    """Features and target as DOUBLE with nulls as 0."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                           for c in [*xs, y]})


def ols_fit(df: DataFrame, xs: Sequence[str], y: str, fill_zero: bool = True) -> DataFrame:
    """Ordinary least squares with an intercept: ``(term, coef)`` with 'const' first.

    With collinear features the minimum-norm solution of the centred system is returned.
    """
    src = _filled(df, xs, y) if fill_zero else df.na.drop(subset=[*xs, y])
    cols = [*xs, y]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}__{b}"))
    row = src.agg(*aggs).first()  # one row of p*(p+1)/2 moments: bounded by p, not by rows
    p = len(xs)
    cov = np.zeros((p + 1, p + 1))
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            v = row[f"c_{a}__{cols[j]}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else v
    means = np.array([row[f"m_{c}"] or 0.0 for c in cols])
    beta = np.linalg.pinv(cov[:p, :p]) @ cov[:p, p] if p else np.zeros(0)
    const = means[p] - float(beta @ means[:p]) if p else means[p]
    if p:
        # Collinear features leave directions that don't change the fit; the step along them that
        # makes intercept and coefficients together as small as possible.
        sizes, axes = np.linalg.eigh(cov[:p, :p])
        free = axes[:, sizes <= 1e-13 * max(sizes.max(), 1e-300)]
        pull = free.T @ means[:p]
        beta = beta + free @ (const * pull / (1 + pull @ pull))
        const = means[p] - float(beta @ means[:p])
    terms = [("const", float(const))] + [(c, float(b)) for c, b in zip(xs, beta)]
    spark = df.sparkSession
    return spark.createDataFrame([(t, c, i) for i, (t, c) in enumerate(terms)],
                                 "term string, coef double, _pos int").orderBy("_pos").drop("_pos")


def _coefs(model: DataFrame) -> dict[str, float]:
    return {r["term"]: r["coef"] for r in model.collect()}  # one row per term


def ols_predict_expr(coefs: dict[str, float], xs: Sequence[str]) -> Column:
    expr = F.lit(coefs["const"])
    for c in xs:
        expr = expr + F.lit(coefs[c]) * F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return expr


def ols_predict(df: DataFrame, model: DataFrame, xs: Sequence[str], y: str) -> DataFrame:
    """Append ``pred_<y>``: intercept plus coefficients times features (nulls as 0)."""
    return df.withColumn(f"pred_{y}", ols_predict_expr(_coefs(model), xs))


def ols_metrics(predicted: DataFrame, y: str, p: int, fill_zero: bool = True) -> DataFrame:
    """R squared, adjusted R squared and the number of observations."""
    target = F.coalesce(F.col(y).cast("double"), F.lit(0.0)) if fill_zero else F.col(y)
    pred = F.col(f"pred_{y}")
    stats = predicted.agg(F.count(F.lit(1)).alias("n"),
                          F.sum((target - pred) * (target - pred)).alias("ss_res"),
                          (F.var_pop(target) * F.count(F.lit(1))).alias("ss_tot"))
    r2 = 1 - F.try_divide(F.col("ss_res"), F.col("ss_tot"))  # null for a constant target
    n = F.col("n").cast("double")
    adj = 1 - F.try_divide((1 - F.col("r2")) * (n - 1), n - p - 1)
    return stats.select(r2.alias("r2"), "n").select("r2", adj.alias("adj_r2"),
                                                    F.col("n").cast("bigint"))


# ---- linear trend of a series ----------------------------------------------------------------

def _moments(x: str, y: str, over=lambda aggregate: aggregate) -> list[Column]:
    """Size, means and centred sums of two columns; ``over`` can turn each aggregate into a window."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    n = over(F.count(F.lit(1)))
    return [n.alias("n"), over(F.avg(xs)).alias("mean_x"), over(F.avg(ys)).alias("mean_y"),
            (over(F.var_pop(xs)) * n).alias("sxx"), (over(F.var_pop(ys)) * n).alias("syy"),
            (over(F.covar_pop(xs, ys)) * n).alias("sxy")]


def _trend_moments(series: DataFrame, x: str, y: str, by: Sequence[str] = (),
                   extra: Sequence[Column] = ()) -> DataFrame:
    return series.groupBy(*by).agg(*extra, *_moments(x, y))


def _with_fit(m: DataFrame) -> DataFrame:
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    m = m.withColumn("slope", slope)
    m = m.withColumn("intercept", F.col("mean_y") - F.col("slope") * F.col("mean_x"))
    rest = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    # What rounding leaves of a perfect fit counts as none.
    s2 = F.when(rest > 1e-12 * F.col("syy"), rest).otherwise(0.0) / (F.col("n") - 2)
    return m.withColumn("s", F.when(F.col("n") >= 3, F.sqrt(s2)))


def _with_critical(fit: DataFrame, alpha: float) -> DataFrame:
    return fit.withColumn("tcrit", F.when(F.col("n") >= 3,
                                          t_critical(1 - alpha / 2, F.col("n") - 2)))


def _prediction(t: Column) -> list[Column]:
    """The trend's value at ``t`` with the intervals of the mean and of single observations."""
    pred = F.col("slope") * t + F.col("intercept")
    h = 1.0 / F.col("n") + F.try_divide((t - F.col("mean_x")) * (t - F.col("mean_x")),
                                        F.col("sxx"))
    half_mean = F.col("tcrit") * F.col("s") * F.sqrt(h)
    half_obs = F.col("tcrit") * F.col("s") * F.sqrt(1 + h)
    return [pred.alias("pred_events"),
            (pred - half_mean).alias("mean_lo"), (pred + half_mean).alias("mean_hi"),
            (pred - half_obs).alias("obs_lo"), (pred + half_obs).alias("obs_hi")]


def trend_fit(series: DataFrame, x: str = "t", y: str = "events", alpha: float = 0.05
              ) -> DataFrame:
    """Simple regression ``y = m x + b`` with standard errors, t values, two-sided p-values and
    (1 - alpha) intervals; rows 'const' then the slope's term named after ``x``."""
    fit = _with_fit(_trend_moments(series, x, y))
    n = F.col("n").cast("double")
    se_m = F.try_divide(F.col("s"), F.sqrt(F.col("sxx")))
    se_b = F.col("s") * F.sqrt(1.0 / n + F.try_divide(F.col("mean_x") * F.col("mean_x"),
                                                      F.col("sxx")))
    fit = _with_critical(fit, alpha)
    rows = F.array(
        F.struct(F.lit("const").alias("term"), F.lit(0).alias("_pos"),
                 F.col("intercept").alias("coef"), se_b.alias("std_err")),
        F.struct(F.lit(x).alias("term"), F.lit(1).alias("_pos"),
                 F.col("slope").alias("coef"), se_m.alias("std_err")))
    long = fit.select("n", "tcrit", F.inline(rows))
    tv = F.try_divide(F.col("coef"), F.col("std_err"))  # null for a perfect fit
    long = long.withColumn("t_value", tv).withColumn(
        "p_value", F.when(F.col("n") >= 3, t_two_sided(F.col("t_value"), F.col("n") - 2)))
    return long.orderBy("_pos").select(
        "term", "coef", "std_err", "t_value", "p_value",
        (F.col("coef") - F.col("tcrit") * F.col("std_err")).alias("ci_lo"),
        (F.col("coef") + F.col("tcrit") * F.col("std_err")).alias("ci_hi"))


def trend_by_group(series: DataFrame, by: Sequence[str], x: str = "t", y: str = "events"
                   ) -> DataFrame:
    """One least-squares line per group: months, slope, intercept and R squared."""
    fit = _with_fit(_trend_moments(series, x, y, by))
    r2 = F.when((F.col("sxx") > 0) & (F.col("syy") > 0),
                F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return fit.select(*by, F.col("n").cast("bigint").alias("months"), "slope", "intercept",
                      r2.alias("r2"))


def trend_tests(series: DataFrame, by: str, x: str = "t", y: str = "events", alpha: float = 0.05) -> DataFrame:
    """Whether each group's trend differs from none: slope with standard error, t value, two-sided
    p-value and interval, and Holm's correction over all groups. ``changed`` says if the corrected
    p-value is at most ``alpha``. Groups with fewer than three values have no row; a line without any
    residual has no test, a standard error of 0 and its slope as interval."""
    fit = _with_critical(_with_fit(_trend_moments(series, x, y, [by])).where(F.col("n") >= 3), alpha)
    perfect = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx") < 1e-9
    error = F.when(perfect, 0.0).otherwise(F.col("s") / F.sqrt("sxx"))
    tests = fit.withColumn("std_err", error).withColumn("t_value", F.when(~perfect, F.col("slope") / error))
    tests = materialize(tests.select(
        F.col(by).alias("variable"), F.col("n").cast("bigint").alias("months"), "slope", "std_err", "t_value",
        F.when(F.col("t_value").isNotNull(), t_two_sided(F.col("t_value"), F.col("n") - 2)).alias("p_value"),
        (F.col("slope") - F.col("tcrit") * F.col("std_err")).alias("ci_lo"),
        (F.col("slope") + F.col("tcrit") * F.col("std_err")).alias("ci_hi")))
    return (holm_adjust(tests, "p_value", alpha, where=F.col("p_value").isNotNull())
            .withColumnsRenamed({"variable": by, "reject": "changed"}))


def forecast(series: DataFrame, x: str = "t", y: str = "events", horizon: int = 20,
             alpha: float = 0.05, by: Sequence[str] = ()) -> DataFrame:
    """The next ``horizon`` month ends after the series, ``t = n .. n + horizon - 1``, the
    prediction ``m t + b`` (not clamped) and the mean and observation intervals, null for fewer
    than three months. With ``by``, every group has its own line and its own last month."""
    fit = _with_fit(_trend_moments(series, x, y, by, extra=[F.max("month_end").alias("_last")]))
    steps = _with_critical(fit, alpha).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("_k"))
    t = (F.col("n") + F.col("_k")).cast("int")
    return steps.select(
        *by, F.last_day(F.add_months(F.col("_last"), F.col("_k") + 1)).alias("month_end"),
        t.alias("t"), *_prediction(t))


def backtest(series: DataFrame, x: str = "t", y: str = "events", least: int = 24,
             horizon: int = 20, alpha: float = 0.05, tolerance: float = 1e-6) -> DataFrame:
    """Errors of the forecasts that each past month would have made, by months ahead.

    A line is fitted to the first ``o`` months for every ``o`` from ``least`` on, and its forecasts
    of the next ``horizon`` months are held against what the series has there. ``inside`` is the
    share of actual values within the observation interval, give or take ``tolerance``. The running
    window takes the whole series in one task: it has one row a month, whatever the data's size."""
    earlier = Window.orderBy(x).rowsBetween(Window.unboundedPreceding, -1)
    fits = _with_fit(series.select(F.col(x).alias("_origin"),
                                   *_moments(x, y, lambda aggregate: aggregate.over(earlier)))
                     .where(F.col("n") >= least))
    steps = _with_critical(fits, alpha).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"))
    t = F.col("_origin") + F.col("months_ahead") - 1
    actual = series.select(F.col(x).alias("_t"), F.col(y).cast("double").alias("_actual"))
    made = steps.select("months_ahead", t.alias("_t"), *_prediction(t)).join(actual, "_t")
    error = F.col("pred_events") - F.col("_actual")
    inside = F.col("_actual").between(F.col("obs_lo") - tolerance, F.col("obs_hi") + tolerance)
    return made.groupBy("months_ahead").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(inside.cast("double")).alias("inside"))


def history_with_forecast(series: DataFrame, intervals: DataFrame, x: str = "t",
                          y: str = "events") -> DataFrame:
    """History rows with fitted values (zero-width band) followed by forecast rows with the
    mean interval as band."""
    fit = _with_fit(_trend_moments(series, x, y))
    slope, intercept = fit.select("slope").scalar(), fit.select("intercept").scalar()
    hist = series.select(
        "month_end", F.col(x).cast("int").alias("t"), F.col(y).cast("bigint").alias("events"),
        (slope * F.col(x) + intercept).alias("fitted"))
    hist = hist.withColumns({"band_lo": F.col("fitted"), "band_hi": F.col("fitted"),
                             "is_forecast": F.lit(False)})
    fut = intervals.select("month_end", "t", F.lit(None).cast("bigint").alias("events"),
                           F.col("pred_events").alias("fitted"),
                           F.col("mean_lo").alias("band_lo"), F.col("mean_hi").alias("band_hi"),
                           F.lit(True).alias("is_forecast"))
    return hist.unionByName(fut)
