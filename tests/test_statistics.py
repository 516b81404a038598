"""Moments, group-difference tests, regression and trend, against hand values and NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from occurlab.functions.distributions import chi2_sf, t_quantile, t_two_sided_p
from occurlab.operators.hypothesis import holm_adjust, kruskal_wallis, screen_variables
from occurlab.operators.profile import describe_numeric, histogram, monthly_series
from occurlab.operators.regression import ols_fit, ols_metrics, ols_predict, trend_fit
from occurlab.plans.analysis import REGRESSION_FEATURES, SCREENING_VARIABLES, regression_rows
from occurlab.plans.master import master_table


def test_describe_example(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 2, 4, 9, 30)], "x double")
    r = describe_numeric(df, ["x"]).first()
    assert (r["q25"], r["median"], r["q75"]) == (2.0, 3.0, 7.75)
    assert r["std"] == pytest.approx(10.181683, abs=1e-6)
    assert r["skewness"] == pytest.approx(2.121093, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(4.583622, abs=1e-6)


def test_describe_constant_short_and_empty_columns(spark):
    df = spark.createDataFrame([(5.0, 1.0, None), (5.0, 2.0, None), (5.0, None, None),
                                (5.0, None, None)], "c double, s double, e double")
    got = {r["column_name"]: r for r in describe_numeric(df, ["c", "s", "e"]).collect()}
    assert set(got) == {"c", "s"}
    assert got["c"]["skewness"] == 0.0 and got["c"]["kurtosis"] == 0.0
    assert got["s"]["skewness"] is None and got["s"]["kurtosis"] is None


def test_histogram_counts_sum_and_last_bin_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3, 30)] + [(None,)], "x double")
    rows = histogram(df, ["x"], 30).orderBy("bin").collect()
    assert len(rows) == 30 and sum(r["rows"] for r in rows) == 5 and rows[-1]["rows"] == 1


def test_distribution_values():
    assert chi2_sf(6.2263751835783605, 1) == pytest.approx(0.0125861120450064, rel=1e-9)
    assert t_two_sided_p(-4.425434807716738, 209) == pytest.approx(1.549152e-05, rel=1e-6)
    assert t_quantile(0.975, 209) == pytest.approx(1.971379, abs=1e-6)
    assert chi2_sf(3.0, 2) == pytest.approx(math.exp(-1.5), rel=1e-12)


def test_kruskal_hand_example(spark):
    rows = [("a", float(v)) for v in (1, 2, 3)] + [("b", float(v)) for v in (4, 5, 6)]
    df = spark.createDataFrame(rows, "g string, x double")
    r = kruskal_wallis(df, ["x"], "g").first()
    assert r["status"] == "ok" and r["h"] == pytest.approx(27 / 7)


def test_kruskal_too_few_and_error(spark):
    rows = [("a", 1.0, 7.0), ("a", 2.0, 7.0), ("b", 3.0, 7.0), ("b", None, 7.0), ("c", 4.0, None),
            ("c", 5.0, None)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r["variable"]: r["status"] for r in kruskal_wallis(df, ["x", "y"], "g").collect()}
    assert got == {"x": "too_few", "y": "too_few"}
    df2 = spark.createDataFrame([("a", 7.0), ("a", 7.0), ("b", 7.0), ("b", 7.0)], "g string, y double")
    assert kruskal_wallis(df2, ["y"], "g").first()["status"] == "error"


def test_holm_example(spark):
    df = spark.createDataFrame([("v1", 0.01), ("v2", 0.04), ("v3", 0.03)], "variable string, p_raw double")
    got = dict(holm_adjust(df).select("variable", "p_holm").collect())
    assert got == pytest.approx({"v1": 0.03, "v2": 0.06, "v3": 0.06})


def _brute_kruskal(values_by_group):
    allv = np.concatenate(values_by_group)
    order = np.argsort(allv, kind="mergesort")
    ranks = np.empty(len(allv))
    sorted_v = allv[order]
    i = 0
    while i < len(sorted_v):
        j = i
        while j + 1 < len(sorted_v) and sorted_v[j + 1] == sorted_v[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    n = len(allv)
    h, start = 0.0, 0
    for g in values_by_group:
        r = ranks[start:start + len(g)]
        h += r.sum() ** 2 / len(g)
        start += len(g)
    h = 12 / (n * (n + 1)) * h - 3 * (n + 1)
    _, counts = np.unique(allv, return_counts=True)
    return h / (1 - (counts ** 3 - counts).sum() / (n ** 3 - n))


def test_kruskal_matches_brute_force_on_master(spark, sf_dir):
    master = master_table(spark, sf_dir)
    result = {r["variable"]: r for r in screen_variables(master, SCREENING_VARIABLES, "ev_type").collect()}
    pdf = master.select("ev_type", *SCREENING_VARIABLES).toPandas()
    pdf = pdf[pdf["ev_type"].notna()]
    for var in SCREENING_VARIABLES:
        groups = [g[var].dropna().to_numpy(float) for _, g in pdf.groupby("ev_type")]
        if result[var]["status"] == "ok":
            assert result[var]["h"] == pytest.approx(_brute_kruskal(groups), rel=1e-9)
            assert result[var]["p_raw"] == pytest.approx(chi2_sf(result[var]["h"], len(groups) - 1))
    oks = sorted((r["p_raw"], v) for v, r in result.items() if r["status"] == "ok")
    assert all(result[v]["p_holm"] >= p for p, v in oks)


def test_regression_matches_numpy(spark, sf_dir):
    rows = regression_rows(master_table(spark, sf_dir))
    model = ols_fit(rows, REGRESSION_FEATURES, "inj_total")
    coefs = [r["coef"] for r in model.collect()]
    pdf = rows.select(*REGRESSION_FEATURES, "inj_total").toPandas().fillna(0.0)
    x = np.column_stack([np.ones(len(pdf)), pdf[list(REGRESSION_FEATURES)].to_numpy(float)])
    beta, *_ = np.linalg.lstsq(x, pdf["inj_total"].to_numpy(float), rcond=None)
    assert coefs == pytest.approx(list(beta), rel=1e-6, abs=1e-8)
    m = ols_metrics(ols_predict(rows, model, REGRESSION_FEATURES, "inj_total"), "inj_total", 6).first()
    resid = pdf["inj_total"].to_numpy(float) - x @ beta
    y = pdf["inj_total"].to_numpy(float)
    r2 = 1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert m["r2"] == pytest.approx(r2, rel=1e-9) and m["n"] == len(pdf)


def test_adjusted_r2_formula(spark):
    r2, n, p = 0.534778, 26109, 6
    assert 1 - (1 - r2) * (n - 1) / (n - p - 1) == pytest.approx(0.534671, abs=1e-6)


def test_monthly_gap_filled_and_trend(spark):
    import datetime as dt
    rows = [("e1", dt.date(2024, 1, 5), 1), ("e2", dt.date(2024, 3, 9), 2), ("e3", dt.date(2024, 3, 10), None)]
    df = spark.createDataFrame(rows, "ev_id string, ev_date date, inj_total bigint")
    s = monthly_series(df, "ev_date", "ev_id", "inj_total").orderBy("t").collect()
    assert [(str(r["month_end"]), r["t"], r["events"], r["injured"]) for r in s] == [
        ("2024-01-31", 0, 1, 1), ("2024-02-29", 1, 0, 0), ("2024-03-31", 2, 2, 2)]
    fit = {r["term"]: r for r in trend_fit(monthly_series(df, "ev_date", "ev_id", "inj_total")).collect()}
    assert fit["t"]["coef"] == pytest.approx(0.5) and fit["const"]["coef"] == pytest.approx(0.5)


def test_degenerate_inputs_give_nulls_not_errors(spark):
    import datetime as dt

    from occurlab.operators.profile import detect_numeric_columns
    from occurlab.operators.regression import forecast

    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    fit = ols_fit(const, ["x"], "y")
    m = ols_metrics(ols_predict(const, fit, ["x"], "y"), "y", 1).first()
    assert m["r2"] is None and m["n"] == 3
    for months in (1, 2, 3):
        rows = [(f"e{i}", dt.date(2024, 1 + i, 1), 1) for i in range(months)]
        series = monthly_series(spark.createDataFrame(rows, "ev_id string, ev_date date, inj_total bigint"),
                                "ev_date", "ev_id", "inj_total")
        got = {r["term"]: r for r in trend_fit(series).collect()}
        assert got["const"]["std_err"] is None or months == 3
        assert len(forecast(series, horizon=2).collect()) == 2
    empty = spark.createDataFrame([], "a string, b double")
    assert {r["column_name"]: r["numeric_share"] for r in detect_numeric_columns(empty).collect()} == {
        "a": None, "b": None}
    one = spark.createDataFrame([("a", 1.0)], "g string, x double")
    assert kruskal_wallis(one, ["x"], "g").first()["h"] is None


def test_trend_and_forecast_match_numpy_on_master(spark, sf_dir):
    import datetime as dt

    from occurlab.operators.regression import forecast

    series = monthly_series(master_table(spark, sf_dir), "ev_date", "ev_id", "inj_total")
    pdf = series.orderBy("t").toPandas()
    x, y = pdf["t"].to_numpy(float), pdf["events"].to_numpy(float)
    m, b = np.polyfit(x, y, 1)
    n = len(x)
    resid = y - (m * x + b)
    s = math.sqrt((resid ** 2).sum() / (n - 2))
    sxx = ((x - x.mean()) ** 2).sum()
    fit = {r["term"]: r for r in trend_fit(series).collect()}
    assert fit["t"]["coef"] == pytest.approx(m, rel=1e-9)
    assert fit["const"]["coef"] == pytest.approx(b, rel=1e-9)
    assert fit["t"]["std_err"] == pytest.approx(s / math.sqrt(sxx), rel=1e-9)
    assert fit["t"]["p_value"] == pytest.approx(t_two_sided_p(m / (s / math.sqrt(sxx)), n - 2), rel=1e-9)
    fc = forecast(series, horizon=20).orderBy("t").collect()
    last = pdf["month_end"].iloc[-1]
    assert [r["t"] for r in fc] == list(range(n, n + 20))
    first = fc[0]["month_end"]
    assert first > last and (first + dt.timedelta(days=1)).day == 1 and (first - last).days <= 31
    assert all(r["pred_events"] == pytest.approx(m * r["t"] + b, rel=1e-9) for r in fc)
    assert all(r["obs_lo"] < r["mean_lo"] < r["pred_events"] < r["mean_hi"] < r["obs_hi"] for r in fc)


def _rank_ok(sorted_vals, value, target_rank, slack):
    """Some occurrence of ``value`` has a 1-based rank within ``slack`` of ``target_rank``."""
    import bisect

    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    return lo <= hi and lo - slack <= target_rank <= hi + slack


def test_approximate_quartiles_within_rank_tolerance(spark, sf_dir):
    from occurlab.plans import analysis

    pdf = master_table(spark, sf_dir).select(*analysis.NUMERIC_COLUMNS).toPandas()
    for r in analysis.approx_describe_numeric(spark, sf_dir).collect():
        vals = sorted(pdf[r["column_name"]].dropna().astype(float))
        n = len(vals)
        for p, q in ((0.25, r["q25"]), (0.5, r["median"]), (0.75, r["q75"])):
            assert _rank_ok(vals, q, p * n, 0.01 * n), (r["column_name"], p, q)


def test_approximate_model_seat_medians_within_tolerance(spark, sf_dir):
    from occurlab.plans import analysis

    rows = analysis.seats_before_fill(spark, sf_dir).select("acft_model", "total_seats").toPandas()
    groups = {m: sorted(g["total_seats"].dropna().astype(float)) for m, g in rows.groupby("acft_model")}
    for r in analysis.approx_model_seat_medians(spark, sf_dir).collect():
        vals = groups[r["acft_model"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["median_seats"], len(vals) / 2, 0.01 * len(vals) + 1)


def test_split_quotas_on_master(spark, sf_dir):
    from occurlab.plans import models

    split = models.stratified_split_rows(spark, sf_dir).toPandas()
    n = len(split)
    per = split.groupby("ev_type")["split"].agg(lambda s: (len(s), int((s == "test").sum())))
    assert sum(t for _, t in per) == math.ceil(0.25 * n)
    for total, test in per:
        assert math.floor(0.25 * total) <= test <= math.floor(0.25 * total) + 1


def test_kruskal_by_light_matches_brute_force(spark, sf_dir):
    master = master_table(spark, sf_dir)
    result = {r["variable"]: r for r in screen_variables(master, SCREENING_VARIABLES, "light_cond").collect()}
    pdf = master.select("light_cond", *SCREENING_VARIABLES).toPandas()
    pdf = pdf[pdf["light_cond"].notna()]
    for var in SCREENING_VARIABLES:
        groups = [g[var].dropna().to_numpy(float) for _, g in pdf.groupby("light_cond")]
        if result[var]["status"] == "ok":
            assert result[var]["h"] == pytest.approx(_brute_kruskal(groups), rel=1e-9)
            assert result[var]["groups"] == len(groups)
