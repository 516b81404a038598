"""Nearest-neighbour classification on integer category codes, and its evaluation.

Exact k nearest neighbours without comparing every test row with every training row:

1. Training rows are reduced to the ``k`` smallest keys per distinct feature vector (a row
   further down can never beat ``k`` rows at the same distance with smaller keys). The rank
   filter is pushed below the shuffle by Spark, so a hot vector is cut per partition first.
2. Only distinct test vectors are searched.
3. The search runs in rounds with radius r = 1, 4, 16, ... (``growth``): training vectors are
   put in grid cells of side r and each unresolved query is joined to the 3^d cells around it,
   which cover
   every vector within distance r. A query is resolved when at least ``k`` candidate rows lie
   within r: then its ``k`` nearest (and all ties at the k-th distance) are among them.
   Unresolved queries go to the next round; once r spans the data every query resolves.
4. Results per distinct vector are joined back to the test rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from occurlab.session import materialize


def _dist2(features: Sequence[str], left: str, right: str):
    total = None
    for f in features:
        d = (F.col(f"{left}{f}") - F.col(f"{right}{f}")).cast("double")
        total = d * d if total is None else total + d * d
    return total


def reduce_training(train: DataFrame, features: Sequence[str], key: Sequence[str],
                    carry: Sequence[str], k: int) -> DataFrame:
    """Keep the ``k`` smallest keys of every distinct training vector."""
    w = Window.partitionBy(*features).orderBy(*[F.col(c).asc_nulls_first() for c in key])
    return (train.select(*features, *key, *carry).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= k).drop("_r"))


def knn_search(train: DataFrame, query: DataFrame, features: Sequence[str],
               key: Sequence[str], k: int = 5, carry: Sequence[str] = (), growth: int = 4
               ) -> DataFrame:
    """Exact ``k`` nearest training rows of every distinct query vector.

    Returns one row per (query vector, rank) with the query features prefixed ``q_``, the
    training key and ``carry`` columns prefixed ``train_``, and ``distance``. Equal distances
    are ordered by the training key (nulls first).
    """
    feats = list(features)
    reduced = materialize(reduce_training(train, feats, key, carry, k))
    pending = materialize(query.select(*feats).distinct()
                          .select(*[F.col(f).alias(f"q_{f}") for f in feats]))
    tr = reduced.agg(F.count(F.lit(1)).alias("_n"), *[F.max(f).alias(f"mx_{f}") for f in feats],
                     *[F.min(f).alias(f"mn_{f}") for f in feats]).first()
    qs = pending.agg(F.count(F.lit(1)).alias("_n"),
                     *[F.max(f"q_{f}").alias(f"mx_{f}") for f in feats],
                     *[F.min(f"q_{f}").alias(f"mn_{f}") for f in feats]).first()
    n_train = tr["_n"]
    if n_train == 0 or qs["_n"] == 0:
        schema = ", ".join([f"q_{f} int" for f in feats] + ["rank int"]
                           + [f"train_{c} {dict(train.dtypes)[c]}" for c in [*key, *carry]]
                           + ["distance double"])
        return train.sparkSession.createDataFrame([], schema)
    reach = max(max(qs[f"mx_{f}"], tr[f"mx_{f}"]) - min(qs[f"mn_{f}"], tr[f"mn_{f}"])
                for f in feats)
    need = min(k, n_train)
    offsets = F.array(*[F.array(*[F.lit(o) for o in combo])
                        for combo in itertools.product((-1, 0, 1), repeat=len(feats))])
    order = [F.col("_d2").asc()] + [F.col(f"train_{c}").asc_nulls_first() for c in key]
    results = []
    radius = 1
    while True:
        final = radius >= max(reach, 1)
        cells = reduced.select(
            *[F.col(f).alias(f"t_{f}") for f in feats],
            *[F.col(c).alias(f"train_{c}") for c in [*key, *carry]],
            *[F.floor(F.col(f) / radius).alias(f"_c{i}") for i, f in enumerate(feats)])
        probes = pending.select("*", F.explode(offsets).alias("_off")).select(
            *[F.col(f"q_{f}") for f in feats],
            *[(F.floor(F.col(f"q_{f}") / radius) + F.col("_off")[i]).alias(f"_c{i}")
              for i, f in enumerate(feats)])
        cand = probes.join(cells, [f"_c{i}" for i in range(len(feats))])
        cand = cand.withColumn("_d2", _dist2(feats, "q_", "t_"))
        if not final:
            cand = cand.where(F.col("_d2") <= float(radius * radius))
        qcols = [f"q_{f}" for f in feats]
        w = Window.partitionBy(*qcols).orderBy(*order)
        # Only the rank limits the candidates, so Spark drops the others before the shuffle.
        nearest = materialize(
            cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
                *qcols, F.col("rank").cast("int"), *[F.col(f"train_{c}") for c in [*key, *carry]],
                F.sqrt("_d2").alias("distance")))
        done = nearest.where(F.col("rank") == need).select(*qcols)
        results.append(nearest.join(done, qcols, "left_semi"))
        if final:
            break
        pending = materialize(pending.join(done, qcols, "left_anti"))
        if pending.isEmpty():
            break
        radius *= growth
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def knn_neighbours(train: DataFrame, test: DataFrame, features: Sequence[str],
                   key: Sequence[str], k: int = 5, carry: Sequence[str] = ()) -> DataFrame:
    """One row per test row and rank 1..k with the training row's key and distance."""
    per_vector = knn_search(train, test, features, key, k, carry)
    cond = [F.col(f) == F.col(f"q_{f}") for f in features]
    joined = test.select(*key, *features).join(per_vector, cond)
    return joined.select(*[F.col(c).alias(f"test_{c}") for c in key], "rank",
                         *[F.col(f"train_{c}") for c in [*key, *carry]], "distance")


def majority_vote(neighbours: DataFrame, group: Sequence[str], label: str,
                  out: str = "predicted_code") -> DataFrame:
    """Most frequent label among each group's neighbours; ties go to the lowest label."""
    counts = neighbours.groupBy(*group, label).agg(F.count(F.lit(1)).alias("_c"))
    return counts.groupBy(*group).agg(
        F.max_by(F.col(label), F.struct(F.col("_c"), -F.col(label))).alias(out))


def knn_classify(train: DataFrame, test: DataFrame, features: Sequence[str],
                 key: Sequence[str], label_code: str, k: int = 5) -> DataFrame:
    """Predicted label code per test row by unweighted majority vote of ``k`` neighbours."""
    per_vector = knn_search(train, test, features, key, k, carry=[label_code])
    qcols = [f"q_{f}" for f in features]
    votes = majority_vote(per_vector, qcols, f"train_{label_code}")
    cond = [F.col(f) == F.col(f"q_{f}") for f in features]
    return test.join(votes, cond).drop(*qcols)


def confusion_matrix(pred: DataFrame, actual: str, predicted: str, classes: DataFrame,
                     level: str = "level") -> DataFrame:
    """Counts per (actual, predicted) over every pair of classes, zero cells included."""
    grid = classes.agg(F.collect_set(level).alias("_l")).select(
        F.explode("_l").alias("actual"), F.col("_l")).select(
        "actual", F.explode("_l").alias("predicted"))
    counts = pred.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")
                          ).agg(F.count(F.lit(1)).alias("rows"))
    out = grid.join(counts, ["actual", "predicted"], "left")
    return out.select("actual", "predicted",
                      F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))


def classification_report(matrix: DataFrame, class_order: DataFrame | None = None) -> DataFrame:
    """Per class precision, recall, F1 and support, then 'accuracy', 'macro avg' and
    'weighted avg'. A division by zero gives 0."""
    tp = matrix.where(F.col("actual") == F.col("predicted")).groupBy(
        F.col("actual").alias("label")).agg(F.sum("rows").alias("tp"))
    act = matrix.groupBy(F.col("actual").alias("label")).agg(F.sum("rows").alias("support"))
    prd = matrix.groupBy(F.col("predicted").alias("label")).agg(F.sum("rows").alias("npred"))
    per = act.join(prd, "label", "full").join(tp, "label", "left").fillna(0, ["tp", "support", "npred"])

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    per = per.withColumns({"precision": ratio(F.col("tp"), F.col("npred")),
                           "recall": ratio(F.col("tp"), F.col("support"))})
    per = per.withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall")))
    if class_order is not None:
        per = per.join(class_order, "label", "left")
    else:
        per = per.withColumn("_pos", F.lit(0))
    totals = per.agg(F.sum("support").alias("total"), F.sum("tp").alias("correct"),
                     F.avg("precision").alias("mp"), F.avg("recall").alias("mr"),
                     F.avg("f1").alias("mf"),
                     F.sum(F.col("precision") * F.col("support")).alias("wp"),
                     F.sum(F.col("recall") * F.col("support")).alias("wr"),
                     F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = ratio(F.col("correct"), F.col("total"))
    summary = totals.select(F.inline(F.array(
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), F.col("total").alias("support"), F.lit(1 << 30).alias("_pos")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                 F.col("total").alias("support"), F.lit((1 << 30) + 1).alias("_pos")),
        F.struct(F.lit("weighted avg").alias("label"), ratio(F.col("wp"), F.col("total"))
                 .alias("precision"), ratio(F.col("wr"), F.col("total")).alias("recall"),
                 ratio(F.col("wf"), F.col("total")).alias("f1"),
                 F.col("total").alias("support"), F.lit((1 << 30) + 2).alias("_pos")))))
    cols = ["label", "precision", "recall", "f1", "support", "_pos"]
    out = per.select(*[F.col(c) for c in cols]).unionByName(summary.select(*cols))
    return out.select("label", F.col("precision").cast("double"), F.col("recall").cast("double"),
                      F.col("f1").cast("double"), F.col("support").cast("bigint"), "_pos"
                      ).orderBy("_pos", "label").drop("_pos")


def gaussian_noise(key: Sequence[str], seed: int, salt: str):
    """Standard normal noise that is a fixed function of the row key and seed (Box-Muller on
    two independent key hashes), so it does not depend on partitioning."""
    scale = float(1 << 52)
    h1 = F.pmod(F.xxhash64(F.lit(f"{salt}:u1:{seed}"), *[F.col(c) for c in key]), F.lit(1 << 52))
    h2 = F.pmod(F.xxhash64(F.lit(f"{salt}:u2:{seed}"), *[F.col(c) for c in key]), F.lit(1 << 52))
    u1 = (h1.cast("double") + 1.0) / (scale + 1.0)
    u2 = h2.cast("double") / scale
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
