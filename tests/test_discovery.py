"""Repeated filings, frequent sets, decision trees, change points, trend tests and nowcasts, each
against a plain computation of its definition on small random tables."""

from itertools import combinations
from math import log, log2

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from occurlab.operators import itemsets
from occurlab.operators.change_points import rate_changes, stretches
from occurlab.operators.itemsets import frequent_sets
from occurlab.operators.linkage import likely_copies
from occurlab.operators.nowcast import expected_counts
from occurlab.operators.regression import trend_tests
from occurlab.operators.tree import grow_tree


# ---- records filed twice ---------------------------------------------------------------------

FACTS = {"time": ["time"], "place": ["city", "country"]}


def plain_copies(rows):
    def value(row, cols):
        found = [row[c] for c in cols]
        return None if None in found else tuple(" ".join(str(v).upper().split()) for v in found)

    values = [{f: value(r, cols) for f, cols in FACTS.items()} for r in rows]
    pairs = [(a, b) for a, b in combinations(range(len(rows)), 2) if rows[a]["date"] and rows[a]["date"] == rows[b]["date"]]
    candidates = []
    for a, b in pairs:
        shared = [f for f in FACTS if values[a][f] is not None and values[a][f] == values[b][f]]
        score = sum(log2(len(rows) / sum(v[f] == values[a][f] for v in values)) for f in shared)
        if shared and score > log2(len(pairs)):
            candidates.append((-round(score, 9), *sorted([rows[a]["id"], rows[b]["id"]])))
    taken, found = set(), set()
    for score, a, b in sorted(candidates):
        if not {a, b} & taken:
            taken |= {a, b}
            found.add((a, b, round(-score, 6)))
    return found


@pytest.mark.parametrize("seed", [0, 1])
def test_copies_equal_a_plain_search(spark, seed):
    rng = np.random.default_rng(seed)
    rows = [{"id": f"e{i:03d}", "date": [None, *(f"d{k}" for k in range(30))][rng.integers(0, 31)],
             "time": [None, *"abcdefghijkl"][rng.integers(0, 13)],
             "city": ["Ulm", " ulm ", "Bad  Ems", "bad ems", "X", None, *(f"c{k}" for k in range(40))][rng.integers(0, 46)],
             "country": "AB"[rng.integers(0, 2)]} for i in range(120)]
    # Copies of copies, so that pairs compete for their members.
    rows += [rows[rng.integers(0, len(rows))] | {"id": f"x{i:02d}"} for i in range(40)]
    rows += [rows[-1 - i] | {"id": f"y{i:02d}", "time": "z"} for i in range(20)]
    found = likely_copies(spark.createDataFrame(pd.DataFrame(rows)[["id", "date", "time", "city", "country"]],
                                                "id string, date string, time string, city string, country string"),
                          "id", "date", FACTS)
    assert found.columns == ["id", "other_id", "score"]
    expected = plain_copies(rows)
    assert {(r.id, r.other_id, round(r.score, 6)) for r in found.collect()} == expected and expected


def test_no_pairs_give_no_rows(spark):
    lone = spark.createDataFrame([("a", "d", "t", "c", "x")], "id string, date string, time string, city string, country string")
    assert likely_copies(lone, "id", "date", FACTS).count() == 0


# ---- frequent sets ---------------------------------------------------------------------------

def test_frequent_sets_equal_a_plain_count(spark):
    rng = np.random.default_rng(4)
    items = ["a", "b", "B", "ö", "cause=x", "e", "f"]
    baskets = [[i for i, p in zip(items, (.9, .5, .5, .3, .3, .1, .02)) if rng.random() < p] for _ in range(200)] + [[]] * 20
    single = {i: sum(i in b for b in baskets) / len(baskets) for i in items}
    expected = {}
    for size in range(2, len(items) + 1):
        for chosen in combinations(sorted(items), size):
            count = sum(set(chosen) <= set(b) for b in baskets)
            if count * 20 >= len(baskets):
                expected[chosen] = (count, count / len(baskets) / np.prod([single[i] for i in chosen]))
    rows = frequent_sets(spark.createDataFrame([(b,) for b in baskets], "items array<string>")).collect()
    assert {tuple(r["items"]): (r.events, round(r.lift, 9)) for r in rows} == {
        k: (c, round(lift, 9)) for k, (c, lift) in expected.items()}
    assert len(rows) == len(expected)
    assert frequent_sets(spark.createDataFrame([], "items array<string>")).count() == 0


def test_frequent_sets_counted_in_several_chunks_and_batches(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "CHUNK", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    baskets = spark.range(100).select(F.array_compact(F.array(*[
        F.when(F.col("id") % d == 0, F.lit(f"by {d}")) for d in (1, 2, 3, 5, 7)])).alias("items"))
    try:
        found = {tuple(r["items"]): r.events for r in frequent_sets(baskets).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = {chosen: sum(all(i % d == 0 for d in chosen) for i in range(100))
                for size in (2, 3, 4, 5) for chosen in combinations((1, 2, 3, 5, 7), size)}
    assert found == {tuple(f"by {d}" for d in k): n for k, n in expected.items() if n >= 5}


# ---- decision tree ---------------------------------------------------------------------------

def plain_tree(rows, features, depth=5):
    """Recursive version of the same rules on a pandas table."""
    train = rows[rows.split == "train"]
    weight = 1 / train.groupby("label").size()
    nodes = {}

    def impurity(part):
        w = part.label.map(weight).groupby(part.label).sum()
        return w.sum() - (w ** 2).sum() / w.sum() if len(part) else 0.0

    def grow(node, part, held):
        w = part.label.map(weight).groupby(part.label).sum()
        predicted = min(w.index[w >= w.max() - 1e-9])
        best = None
        if node < 2 ** depth:
            gains = [(impurity(part) - impurity(part[part[f] == v]) - impurity(part[part[f] != v]), i, v)
                     for i, f in enumerate(features) for v in part[f].unique()]
            most = max(g for g, _, _ in gains)
            if most > 1e-9:
                best = min((i, v) for g, i, v in gains if g >= most - 1e-9)
        f, v = (features[best[0]], best[1]) if best else (None, None)
        nodes[node] = (f, v, len(part), predicted, len(held), int((held.label == predicted).sum()))
        if best:
            grow(2 * node, part[part[f] == v], held[held[f] == v])
            grow(2 * node + 1, part[part[f] != v], held[held[f] != v])

    grow(1, train, rows[rows.split == "test"])
    return nodes


def test_tree_equals_a_recursive_one(spark):
    rng = np.random.default_rng(8)
    rows = pd.DataFrame({"x": rng.choice(list("abcd"), 500), "y": rng.choice(list("uvw"), 500),
                         "split": rng.choice(["train", "test"], 500, p=[.7, .3])})
    rare = ((rows.x == "a") & (rows.y != "u")) | (rng.random(500) < .1)
    rows["label"] = np.where(rare, "INC", np.where(rng.random(500) < .05, "ZZZ", "ACC"))
    nodes, leaf = grow_tree(spark.createDataFrame(rows), ["x", "y"], "label")
    found = {r.node: tuple(r)[1:] for r in nodes.collect()}
    assert found == plain_tree(rows, ["x", "y"])
    leaves = spark.createDataFrame(rows[rows.split == "test"]).groupBy(leaf.alias("node")).count().collect()
    assert {r.node: r["count"] for r in leaves} == {n: v[4] for n, v in found.items() if v[0] is None and v[4]}


def test_tree_of_one_label_is_one_node(spark):
    rows = spark.createDataFrame([("a", "t", "train")] * 3 + [("b", "t", "test"), ("b", "u", "test")],
                                 "x string, label string, split string")
    assert [tuple(r) for r in grow_tree(rows, ["x"], "label")[0].collect()] == [(1, None, None, 3, "t", 2, 1)]


# ---- change points ---------------------------------------------------------------------------

def plain_stretches(counts, least):
    n, found = len(counts), []
    for cuts in range(max(1, n // least)):
        for inner in combinations(range(least, n - least + 1), cuts):
            edges = [0, *inner, n]
            if all(b - a >= least for a, b in zip(edges, edges[1:])) or not cuts:
                sums = [(sum(counts[a:b]), b - a) for a, b in zip(edges, edges[1:])]
                found.append((sum(-s * log(s / m) for s, m in sums if s) + cuts * log(n), cuts, edges[:-1]))
    low = min(cost for cost, *_ in found)
    return min((cuts, edges) for cost, cuts, edges in found if cost <= low + 1e-9)[1]


def test_stretches_equal_a_search_of_all_divisions():
    rng = np.random.default_rng(6)
    for n in (1, 2, 3, 5, 6, 7, 12, 14):
        for rate in (0.0, 0.5, 4.0):
            counts = rng.poisson(np.where(np.arange(n) < n // 2, rate, 3 * rate))
            assert stretches(counts, 3) == plain_stretches(counts.tolist(), 3), counts
    assert stretches(np.array([5] * 12 + [50] * 12)) == [0, 12]
    assert stretches(np.array([5] * 11 + [50] * 12)) == [0]


def test_rate_changes_cover_each_series(spark):
    months = pd.date_range("2000-01-31", periods=40, freq="ME").date
    rows = [(c, m, t, int(e)) for c, early, late in (("A", 1, 9), ("B", 2, 2))
            for t, (m, e) in enumerate(zip(months, [early] * 25 + [late] * 15))]
    found = rate_changes(spark.createDataFrame(rows, "c string, month_end date, t int, events bigint"), "c")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("A", 1, months[0], months[24], 25, 25, 1.0), ("A", 2, months[25], months[39], 15, 135, 9.0),
        ("B", 1, months[0], months[39], 40, 80, 2.0)]


# ---- trend tests -----------------------------------------------------------------------------

def test_trends_and_their_correction(spark):
    rng = np.random.default_rng(1)
    series = {"rise": np.arange(30) // 3 + rng.integers(0, 3, 30), "noise": rng.integers(0, 9, 40), "line": 2 * np.arange(6),
              "flat": np.ones(5), "short": np.array([1, 2])}
    rows = [(c, t, int(e)) for c, values in series.items() for t, e in enumerate(values)]
    found = {r.c: r for r in trend_tests(spark.createDataFrame(rows, "c string, t int, events bigint"), "c").collect()}
    assert set(found) == {"rise", "noise", "line", "flat"}
    for name in ("line", "flat"):
        row = found[name]
        assert row.std_err == 0 and row.ci_lo == row.ci_hi == row.slope
        assert (row.t_value, row.p_value, row.p_holm, row.changed) == (None,) * 4
    for name in ("rise", "noise"):
        t, y = np.arange(len(series[name])), series[name]
        slope, intercept = np.polyfit(t, y, 1)
        error = np.sqrt(((y - slope * t - intercept) ** 2).sum() / (len(t) - 2) / ((t - t.mean()) ** 2).sum())
        assert np.allclose([found[name].slope, found[name].std_err, found[name].t_value], [slope, error, slope / error])
    low, high = sorted((found["rise"].p_value, found["noise"].p_value))
    assert np.isclose(found["rise"].p_holm, min(1, 2 * low)) and np.isclose(found["noise"].p_holm, max(min(1, 2 * low), high))
    assert found["rise"].changed and not found["noise"].changed


# ---- nowcast ---------------------------------------------------------------------------------

def test_expected_counts_follow_their_definition(spark):
    rng = np.random.default_rng(9)
    age = rng.integers(0, 90, 300)
    delay = np.minimum(rng.geometric(0.05, 300) - 1, age)
    cutoff = pd.Timestamp("2020-06-15")
    dates = [(cutoff - pd.Timedelta(days=int(a))).date() for a in age]

    def share(d):
        value = 1.0
        for u in sorted(set(delay[delay > d])):
            value *= 1 - (delay == u).sum() / ((delay <= u) & (age >= u)).sum()
        return value

    expected = {}
    for date, a in zip(dates, age):
        count, total = expected.get(date.month, (0, 0.0))
        s = share(a)
        expected[date.month] = (count + 1, None if s <= 0 or total is None else total + 1 / s)
    rows = spark.createDataFrame([(d, int(a), int(u)) for d, a, u in zip(dates, age, delay)], "date date, age int, delay int")
    found = {r.month_end.month: (r.reported, r.expected) for r in expected_counts(rows).collect()}
    assert found.keys() == expected.keys()
    for month, (count, total) in expected.items():
        assert found[month][0] == count
        assert found[month][1] is None if total is None else np.isclose(found[month][1], total)
    assert any(total and total > count + 1e-9 for count, total in expected.values())
