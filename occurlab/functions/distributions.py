"""Tail probabilities and quantiles of the chi-square and Student t distributions.

Spark SQL has neither, so these run as small vectorised pandas UDFs over already-aggregated rows
(one row per tested variable or fitted term), never over fact rows. Degrees of freedom are whole
numbers here, for which both tails are sums of elementary terms.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Ship these helpers to the Python workers with the UDFs, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chi2_sf(x: float, df: float) -> float:
    """Upper tail P(X > x) of a chi-square variable with a whole number ``df`` of degrees of freedom:
    the tail for one or two degrees, plus one term for every two more."""
    if x is None or df is None or math.isnan(x) or df <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    half, odd = x / 2.0, int(df) % 2
    tail = math.erfc(math.sqrt(half)) if odd else 0.0
    powers = [k + 0.5 if odd else float(k) for k in range(int(df) // 2)]
    return min(1.0, tail + sum(math.exp(k * math.log(half) - half - math.lgamma(k + 1.0)) for k in powers))


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value P(|T| > |t|) of Student's t with a whole number ``df`` of degrees of freedom.

    With the angle a = atan(|t| / sqrt(df)), both the p-value and its complement are parts of one
    series in cos(a)^2: the complement is the first df // 2 terms, the p-value all later ones. The
    later ones keep small p-values exact; near t = 0, where they fade slowly, the first ones serve.
    """
    if t is None or df is None or math.isnan(t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    n, odd = int(df), int(df) % 2
    angle = math.atan2(abs(t), math.sqrt(n))
    square = n / (n + t * t)
    scale = math.sin(angle) * (2.0 / math.pi * math.cos(angle) if odd else 1.0)
    term, first = 1.0, 0.0
    for k in range(1, n // 2 + 1):
        first += term
        term *= square * (2 * k - 1 + odd) / (2 * k + odd)
    if abs(t) < 1.0:
        return 1.0 - scale * first - (2.0 * angle / math.pi if odd else 0.0)
    later, k = 0.0, n // 2
    while term > later * 1e-17:
        later += term
        k += 1
        term *= square * (2 * k - 1 + odd) / (2 * k + odd)
    return scale * later


def t_quantile(p: float, df: float) -> float:
    """Quantile of Student's t (``0 < p < 1``) by bisection on the distribution function."""
    if df is None or df <= 0 or not 0.0 < p < 1.0:
        return float("nan")
    if p == 0.5:
        return 0.0
    upper = p > 0.5
    target = 2.0 * (1.0 - p if upper else p)  # two-sided tail mass of |T| > q
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided_p(mid, df) > target:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, hi):
            break
    q = (lo + hi) / 2.0
    return q if upper else -q


def _nullable(values):
    return pd.Series([None if (v is None or (isinstance(v, float) and math.isnan(v))) else v
                      for v in values], dtype="float64")


@pandas_udf(DoubleType())
def _chi2_sf_udf(x: pd.Series, df: pd.Series) -> pd.Series:
    return _nullable([chi2_sf(a, b) if pd.notna(a) and pd.notna(b) else None
                      for a, b in zip(x, df)])


@pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _nullable([t_two_sided_p(a, b) if pd.notna(a) and pd.notna(b) else None
                      for a, b in zip(t, df)])


@pandas_udf(DoubleType())
def _t_q_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return _nullable([t_quantile(a, b) if pd.notna(a) and pd.notna(b) else None
                      for a, b in zip(p, df)])


def chi2_upper_tail(x: Column, df: Column) -> Column:
    """Column: chi-square upper tail probability (for aggregated rows)."""
    return _chi2_sf_udf(x.cast("double"), df.cast("double"))


def t_two_sided(t: Column, df: Column) -> Column:
    """Column: two-sided Student t p-value (for aggregated rows)."""
    return _t_p_udf(t.cast("double"), df.cast("double"))


def t_critical(p: float, df: Column) -> Column:
    """Column: the ``p`` quantile of Student's t with ``df`` degrees of freedom."""
    from pyspark.sql import functions as F
    return _t_q_udf(F.lit(float(p)), df.cast("double"))
