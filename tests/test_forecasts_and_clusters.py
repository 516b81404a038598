"""Backtests, forecasts per country, prediction densities and position clusters."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from occurlab.operators.cluster import batch_sums, within_cluster_squares
from occurlab.operators.regression import backtest, forecast
from occurlab.plans import analysis, models
from occurlab.plans.master import master_table


def _series(spark, events):
    return spark.range(len(events)).select(
        F.col("id").cast("int").alias("t"),
        F.last_day(F.add_months(F.lit("2000-01-01").cast("date"), F.col("id").cast("int"))).alias("month_end"),
        F.get(F.array(*map(F.lit, events)), F.col("id").cast("int")).cast("bigint").alias("events"))


def test_backtest_equals_refitting_every_past_month(spark):
    events = [int(x) for x in np.random.default_rng(5).integers(0, 60, 31)]
    errors = {}
    for origin in range(24, len(events)):
        slope, intercept = np.polyfit(range(origin), events[:origin], 1)
        for t in range(origin, min(len(events), origin + 20)):
            errors.setdefault(t - origin + 1, []).append(slope * t + intercept - events[t])
    got = {r["months_ahead"]: r for r in backtest(_series(spark, events)).collect()}
    assert got.keys() == errors.keys()
    for ahead, wanted in errors.items():
        wanted = np.array(wanted)
        assert got[ahead]["forecasts"] == len(wanted) == len(events) - 23 - ahead
        assert got[ahead]["bias"] == pytest.approx(wanted.mean())
        assert got[ahead]["mae"] == pytest.approx(np.abs(wanted).mean())
        assert got[ahead]["rmse"] == pytest.approx(np.sqrt((wanted ** 2).mean()))
        assert 0 <= got[ahead]["inside"] <= 1


def test_backtest_of_a_straight_line_and_of_a_short_series(spark):
    rows = backtest(_series(spark, [3 * t + 7 for t in range(30)])).collect()
    assert len(rows) == 6 and all(r["inside"] == 1 and r["mae"] < 1e-6 for r in rows)
    assert backtest(_series(spark, [1] * 24)).count() == 0


def test_forecast_by_country_equals_each_country_alone(spark, sf_dir):
    every = analysis.forecast_by_country(spark, sf_dir).toPandas()
    months = {r["ev_country"]: r["months"] for r in
              analysis.monthly_trend_by_country(spark, sf_dir).collect()}
    assert set(every["ev_country"]) == {c for c, n in months.items() if n >= 3}
    assert (every.groupby("ev_country").size() == 20).all()
    series = analysis._country_series(spark, sf_dir)
    for country in sorted(set(every["ev_country"]))[:2]:
        alone = forecast(series.where(F.col("ev_country") == country)).toPandas().sort_values("t")
        same = every[every["ev_country"] == country].sort_values("t")
        columns = ["t", "pred_events", "mean_lo", "mean_hi", "obs_lo", "obs_hi"]
        np.testing.assert_allclose(same[columns].to_numpy(float), alone[columns].to_numpy(float), atol=1e-6)


def test_prediction_panels_hold_every_row(spark, sf_dir):
    cells = analysis.prediction_density(spark, sf_dir).toPandas()
    rows = analysis.injury_regression_predictions(spark, sf_dir).count()
    assert set(cells["panel"]) == {"inj_total", "vis_sm", "wind_vel_kts", "total_seats"}
    assert (cells.groupby("panel")["rows"].sum() == rows).all()
    heights = cells.pivot_table(index="pred_cell", columns="panel", values="rows", aggfunc="sum")
    assert heights.eq(heights["vis_sm"], axis=0).all().all()


def test_elbow_and_map_follow_the_position_clusters(spark, sf_dir):
    points = master_table(spark, sf_dir).select("latitude", "longitude").toPandas().to_numpy()
    wcss = {r["k"]: r["wcss"] for r in models.kmeans_elbow(spark, sf_dir).collect()}
    assert sorted(wcss) == list(range(1, 9))
    assert wcss[1] == pytest.approx(((points - points.mean(axis=0)) ** 2).sum())
    assert all(0 <= w <= wcss[1] * (1 + 1e-9) for w in wcss.values())
    clusters = models.kmeans_position(spark, sf_dir).toPandas().sort_values("cluster")
    centres = clusters[["latitude", "longitude"]].to_numpy()
    squares = ((points[:, None] - centres[None]) ** 2).sum(axis=2).min(axis=1).sum()
    assert wcss[4] == pytest.approx(squares)

    cells = models.cluster_map(spark, sf_dir).toPandas()
    sizes = cells.groupby("cluster")["rows"].sum()
    assert {c: int(n) for c, n in sizes.items()} == {
        int(c): int(n) for c, n in zip(clusters["cluster"], clusters["size"]) if n}
    density = analysis.position_density(spark, sf_dir).toPandas()
    assert cells.groupby(["cell_lat", "cell_lon"])["rows"].sum().to_dict() == {
        (a, b): n for a, b, n in density.itertuples(index=False)}


def test_elbow_needs_rows(spark):
    with pytest.raises(ValueError):
        within_cluster_squares(spark.createDataFrame([], "id int, x double"), ["x"], ["id"], [1])


def test_a_batch_of_rows_becomes_one_row_per_cluster():
    batch = pd.DataFrame({"x": [0.0, 1.0, 5.0, 9.0], "_chance": [-1, 2, 3, 4]})
    first = batch_sums(batch, ["x"], {2: None, 1: None})
    assert first.values.tolist() == [[2, 0, 2, 10.0], [2, 1, 2, 5.0], [1, 0, 4, 15.0]]
    # 5 lies halfway between the centres 0 and 10 and goes to the first; the last centre has no rows.
    later = batch_sums(batch, ["x"], {3: [[0.0], [10.0], [99.0]]})
    assert later.values.tolist() == [[3, 0, 3, 6.0], [3, 1, 1, 9.0]]
