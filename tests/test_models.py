"""Encoding, splitting, nearest neighbours, evaluation and clustering."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from occurlab.operators import classify as C
from occurlab.operators.cluster import kmeans, nearest_centre
from occurlab.operators.ranking import factorize, stratified_split


def test_factorize_first_appearance(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, "c")], "k int, v string")
    got = {r["level"]: r["code"] for r in factorize(df, ["v"], ["k"]).collect()}
    assert got == {"b": 0, "a": 1, "c": 2}


def test_stratified_split_quotas(spark):
    rows = [(i, "ACC") for i in range(25225)] + [(100000 + i, "INC") for i in range(898)]
    df = spark.createDataFrame(rows, "k long, c string")
    out = stratified_split(df, "c", ["k"], 0.25, 42)
    counts = {(r["c"], r["split"]): r["count"] for r in out.groupBy("c", "split").count().collect()}
    assert counts[("ACC", "test")] == 6306 and counts[("INC", "test")] == 225
    assert sum(counts.values()) == 26123
    # the same rows are chosen whatever the partitioning
    a = {r["k"] for r in out.where("split = 'test'").collect()}
    b = {r["k"] for r in stratified_split(df.repartition(3), "c", ["k"], 0.25, 42)
         .where("split = 'test'").collect()}
    assert a == b


def _brute_knn(train, query, k):
    out = {}
    for q in query:
        ranked = sorted(train, key=lambda t: (sum((a - b) ** 2 for a, b in zip(q, t[1:])), t[0]))
        out[q] = [t[0] for t in ranked[:k]]
    return out


def test_knn_matches_brute_force_with_ties(spark):
    rnd = random.Random(7)
    train = [(f"t{i:04d}", rnd.randint(0, 3), rnd.randint(0, 40), rnd.randint(0, 2)) for i in range(400)]
    train += [(f"u{i:04d}", 0, 0, 0) for i in range(30)]  # one hot vector
    query = sorted({(rnd.randint(0, 3), rnd.randint(0, 60), rnd.randint(0, 2)) for _ in range(60)})
    tdf = spark.createDataFrame(train, "id string, a int, b int, c int")
    qdf = spark.createDataFrame(query, "a int, b int, c int")
    res = C.knn_search(tdf, qdf, ["a", "b", "c"], ["id"], 5).collect()
    got = {}
    for r in res:
        got.setdefault((r["q_a"], r["q_b"], r["q_c"]), []).append((r["rank"], r["train_id"]))
    want = _brute_knn(train, query, 5)
    assert {q: [i for _, i in sorted(v)] for q, v in got.items()} == want


def test_majority_vote_tie_goes_to_lowest(spark):
    df = spark.createDataFrame([("q", c) for c in (1, 1, 0, 0, 2)], "q string, c int")
    assert C.majority_vote(df, ["q"], "c").first()["predicted_code"] == 0


def test_report_example(spark):
    m = spark.createDataFrame([("ACC", "ACC", 6267), ("ACC", "INC", 39), ("INC", "ACC", 125),
                               ("INC", "INC", 100)], "actual string, predicted string, rows long")
    got = {r["label"]: r for r in C.classification_report(m).collect()}
    assert got["accuracy"]["precision"] == pytest.approx(0.9749, abs=5e-5)
    assert round(got["macro avg"]["f1"], 2) == 0.77
    assert got["INC"]["support"] == 225


def test_nearest_centre_ties_to_lowest(spark):
    df = spark.createDataFrame([(0.0, 0.0), (5.0, 0.0)], "x double, y double")
    got = [r[0] for r in df.select(nearest_centre(["x", "y"], [(10.0, 0.0), (0.0, 0.0), (0.0, 0.0)])).collect()]
    assert got == [1, 0]


def test_kmeans_laws(spark):
    rnd = random.Random(3)
    pts = [(f"k{i}", rnd.gauss(c[0], 1), rnd.gauss(c[1], 1))
           for i, c in zip(range(600), itertools.cycle([(0, 0), (10, 10), (0, 10), (10, 0)]))]
    df = spark.createDataFrame(pts + [("nul", None, 1.0)], "id string, x double, y double")
    labelled, summary = kmeans(df, ["x", "y"], ["id"], k=4)
    rows = summary.collect()
    assert sum(r["size"] for r in rows) == 600
    pdf = labelled.toPandas()
    for r in rows:
        members = pdf[pdf["cluster"] == r["cluster"]]
        assert r["x"] == pytest.approx(members["x"].mean(), abs=1e-6)
    centres = [(r["x"], r["y"]) for r in sorted(rows, key=lambda r: r["cluster"])]
    for _, row in pdf.iterrows():
        d = [math.dist((row["x"], row["y"]), c) for c in centres]
        assert d[row["cluster"]] == pytest.approx(min(d))


def test_kmeans_empty_input_is_an_error(spark):
    df = spark.createDataFrame([("a", None, 1.0)], "id string, x double, y double")
    with pytest.raises(ValueError):
        kmeans(df, ["x", "y"], ["id"], k=4)


def test_gaussian_noise_moments(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    stats = df.select(C.gaussian_noise(["k"], 0, "x").alias("z")).agg(F.avg("z"), F.stddev("z")).first()
    assert abs(stats[0]) < 0.05 and abs(stats[1] - 1) < 0.05


def test_knn_event_type_matches_brute_force_on_master(spark, sf_dir):
    import numpy as np

    from occurlab.plans import models
    from occurlab.plans.master import master_table

    data = models.ClassifierData(master_table(spark, sf_dir))
    cols = list(models.CODE_COLUMNS)
    label = "ev_type_code"
    train = data.train.select(*models.KEY, *cols, label).toPandas()
    test = data.test.select(*models.KEY, *cols, label).toPandas()
    train["narr_sort"] = train["narr_row_id"].fillna(-1)  # nulls first, as in the contract order
    train = train.sort_values(["ev_id", "narr_sort"], kind="mergesort").reset_index(drop=True)
    tx = train[cols].to_numpy(float)
    want = {}
    for row in test.itertuples(index=False):
        q = np.array([getattr(row, c) for c in cols], float)
        d2 = ((tx - q) ** 2).sum(axis=1)
        nearest = np.lexsort((np.arange(len(d2)), d2))[:5]  # distance, then key order
        votes = train.loc[nearest, label].value_counts()
        best = votes[votes == votes.max()].index.min()
        want[(row.ev_id, None if np.isnan(row.narr_row_id) else int(row.narr_row_id))] = best
    pred = data.predictions().select(*models.KEY, "predicted_code").collect()
    got = {(r["ev_id"], r["narr_row_id"]): r["predicted_code"] for r in pred}
    assert got == want


def test_category_jitter_is_fixed_by_key(spark, sf_dir):
    from occurlab.plans import models

    a = {(r["ev_id"], r["narr_row_id"]): (r["x"], r["y"], r["x_code"])
         for r in models.category_jitter(spark, sf_dir).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {(r["ev_id"], r["narr_row_id"]): (r["x"], r["y"], r["x_code"])
             for r in models.category_jitter(spark, sf_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    noise = [x - code for x, _, code in a.values()]
    assert abs(sum(noise) / len(noise)) < 0.02 and max(abs(v) for v in noise) < 1.0


def test_kmeans_on_master_positions_keeps_its_laws(spark, sf_dir):
    from occurlab.plans.master import master_table

    master = master_table(spark, sf_dir)
    labelled, summary = kmeans(master, ["latitude", "longitude"], ["ev_id", "narr_row_id"], k=4)
    rows = {r["cluster"]: r for r in summary.collect()}
    pdf = labelled.toPandas()
    complete = master.na.drop(subset=["latitude", "longitude"]).count()
    assert sum(r["size"] for r in rows.values()) == complete == len(pdf)
    centres = [(rows[i]["latitude"], rows[i]["longitude"]) for i in range(4)]
    d = [((pdf["latitude"] - a) ** 2 + (pdf["longitude"] - b) ** 2) for a, b in centres]
    import numpy as np
    dist = np.column_stack(d)
    assert (dist[np.arange(len(pdf)), pdf["cluster"].to_numpy()] <= dist.min(axis=1) + 1e-9).all()


def test_approximate_knn_mostly_agrees_with_exact(spark, sf_dir):
    from occurlab.plans import models

    exact = {(r["ev_id"], r["narr_row_id"]): r["predicted"]
             for r in models.knn_event_type(spark, sf_dir).collect()}
    approx = {(r["ev_id"], r["narr_row_id"]): r["predicted"]
              for r in models.approx_knn_event_type(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    agree = sum(approx[k] == exact[k] for k in exact) / len(exact)
    assert agree >= 0.9
