"""Properties of the rank and quantile building blocks on generated data: results equal a plain
computation and do not depend on partitioning."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from occurlab.operators.hypothesis import holm_adjust
from occurlab.operators.profile import histogram
from occurlab.operators.ranking import exact_quantiles, running_total_below

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
GROUPED_VALUES = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                                    st.integers(-5, 5).map(float)), min_size=1, max_size=60)


@SETTINGS
@given(rows=GROUPED_VALUES, parts=st.integers(1, 5))
def test_exact_quantiles_match_numpy(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v double").repartition(parts)
    got = {r["g"]: (r["n"], r["q0"], r["q1"], r["q2"])
           for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    for g in {g for g, _ in rows}:
        vals = np.array([v for h, v in rows if h == g])
        want = np.percentile(vals, [25, 50, 75])  # linear interpolation at p (n - 1)
        assert got[g][0] == len(vals)
        assert got[g][1:] == pytest.approx(tuple(want))


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 10_000)),
                     min_size=1, max_size=80, unique_by=lambda r: r),
       parts=st.integers(1, 4), buckets=st.integers(1, 6))
def test_running_total_below_counts_smaller_rows(spark, rows, parts, buckets):
    df = spark.createDataFrame(rows, "g string, o long").repartition(parts)
    got = {(r["g"], r["o"]): r["below"]
           for r in running_total_below(df, ["g"], ["o"], buckets=buckets).collect()}
    for g, o in rows:
        assert got[(g, o)] == sum(1 for h, p in rows if h == g and p < o)


@SETTINGS
@given(ps=st.lists(st.floats(0, 1), min_size=1, max_size=12))
def test_holm_is_monotone_and_not_below_raw(spark, ps):
    df = spark.createDataFrame([(f"v{i}", p) for i, p in enumerate(ps)],
                               "variable string, p_raw double")
    rows = sorted(holm_adjust(df).collect(), key=lambda r: (r["p_raw"], r["variable"]))
    adj = [r["p_holm"] for r in rows]
    assert all(a <= b + 1e-15 for a, b in zip(adj, adj[1:]))
    assert all(r["p_holm"] >= r["p_raw"] - 1e-15 and r["p_holm"] <= 1.0 for r in rows)


@SETTINGS
@given(vals=st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=50))
def test_histogram_counts_sum_to_n(spark, vals):
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = histogram(df, ["x"], 30).collect()
    assert len(rows) == 30 and sum(r["rows"] for r in rows) == len(vals)
