"""k-means (Lloyd's algorithm) from a seeded random partition, and nearest-centre assignment.

The feature rows are checkpointed once; each round is one aggregation over them whose result
(k centres) is small and is carried to the next round. A round compares whole batches of rows with
the centres and passes on one row of sums per batch and cluster, so its cost a row is a few
floating-point operations. Assignment is a column expression over the centres, so it needs no join
and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occurlab.session import materialize


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre by Euclidean distance; ties go to the lowest index."""
    candidates = []
    for i, c in enumerate(centres):
        d2 = None
        for f, v in zip(features, c):
            term = (F.col(f).cast("double") - F.lit(float(v))) ** 2
            d2 = term if d2 is None else d2 + term
        candidates.append(F.struct(d2.alias("d2"), F.lit(i).alias("idx")))
    return F.array_min(F.array(*candidates))["idx"].cast("int")


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point (row) to every centre (column)."""
    return sum((points[:, [i]] - centres[:, i]) ** 2 for i in range(points.shape[1]))


def batch_sums(batch: pd.DataFrame, features: Sequence[str], centres: dict[int, list | None]) -> pd.DataFrame:
    """Size and feature sums of each cluster in a batch of rows, for every ``k`` in ``centres``. Rows
    belong to the nearest centre (ties: the lowest index), or before there are any to cluster
    ``_chance`` mod ``k``."""
    points, parts = batch[list(features)].to_numpy(float), []
    for k, found in centres.items():
        label = (batch["_chance"].to_numpy() % k if found is None
                 else _squared_distances(points, np.array(found)).argmin(axis=1))
        parts.append(pd.DataFrame({"_k": k, "_cluster": range(k), "_size": np.bincount(label, minlength=k)} | {
            f: np.bincount(label, points[:, i], k) for i, f in enumerate(features)}))
    sums = pd.concat(parts)
    return sums[sums["_size"] > 0]


def _complete_points(df: DataFrame, features: Sequence[str], key: Sequence[str]) -> DataFrame:
    points = materialize(df.select(*key, *features).na.drop(subset=list(features)))
    if points.isEmpty():
        raise ValueError("k-means needs at least one complete row")
    return points


def fitted_centres(points: DataFrame, features: Sequence[str], key: Sequence[str],
                   ks: Sequence[int], max_iter: int = 15, seed: int = 0, digits: int = 9
                   ) -> dict[int, list[list[float]]]:
    """Final centres of Lloyd's algorithm for each number of clusters in ``ks``.

    Rows start in a pseudo-random cluster (a fixed function of the key and seed). A round takes
    each cluster's mean (an empty cluster keeps its previous centre, or the overall mean at the
    start) and moves every row to its nearest centre. It ends when the centres repeat (compared
    after rounding to ``digits`` decimals, so partition-dependent summation order cannot prevent
    convergence) or after ``max_iter`` rounds. One aggregation a round serves every ``k`` still
    moving; only the centres reach the driver.
    """
    feats = list(features)
    overall = points.agg(*[F.avg(f).alias(f) for f in feats]).first()
    chance = F.xxhash64(F.lit(seed), *[F.col(c) for c in key]).alias("_chance")
    doubles = [F.col(f).cast("double").alias(f) for f in feats]
    schema = ", ".join(["_k int", "_cluster int", "_size bigint"] + [f"`{f}` double" for f in feats])
    centres = {k: [[float(overall[f]) for f in feats]] * k for k in ks}
    moving: dict[int, list | None] = dict.fromkeys(ks)
    for turn in range(max_iter):
        def summed(batches: Iterator[pd.DataFrame], now=moving) -> Iterator[pd.DataFrame]:
            return (batch_sums(batch, feats, now) for batch in batches)

        rows = points.select(*doubles, *([] if turn else [chance]))
        means = rows.mapInPandas(summed, schema).groupBy("_k", "_cluster").agg(
            *[(F.sum(f) / F.sum("_size")).alias(f) for f in feats]).collect()  # a row per centre
        found = {(r["_k"], r["_cluster"]): [round(float(r[f]), digits) for f in feats] for r in means}
        updated = {k: [found.get((k, i), centres[k][i]) for i in range(k)] for k in moving}
        moving = {k: c for k, c in updated.items() if c != centres[k]}
        centres |= updated
        if not moving:
            break
    return centres


def kmeans(df: DataFrame, features: Sequence[str], key: Sequence[str], k: int = 4,
           max_iter: int = 15, seed: int = 0, digits: int = 9):
    """Lloyd's algorithm on complete rows (see :func:`fitted_centres`), each row then labelled with
    its nearest final centre.

    Returns ``(labelled_rows, summary)``: rows with ``cluster``, and one row per cluster with
    its centre and size.
    """
    feats = list(features)
    points = _complete_points(df, feats, key)
    centres = fitted_centres(points, feats, key, [k], max_iter, seed, digits)[k]
    labelled = points.withColumn("cluster", nearest_centre(feats, centres))
    spark = df.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, *c) for i, c in enumerate(centres)],
        ", ".join(["cluster int"] + [f"{f} double" for f in feats]))
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    summary = centre_rows.join(sizes, "cluster", "left").select(
        "cluster", *feats, F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size")
    ).orderBy("cluster")
    return labelled, summary


def within_cluster_squares(df: DataFrame, features: Sequence[str], key: Sequence[str],
                           ks: Sequence[int], **fit) -> DataFrame:
    """``(k, wcss)``: for each number of clusters, the sum over complete rows of the squared
    distance to the nearest final centre."""
    points = _complete_points(df, features, key)
    centres = fitted_centres(points, features, key, ks, **fit)
    feats = list(features)

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.to_numpy(float)
            yield pd.DataFrame([(k, _squared_distances(rows, np.array(c)).min(axis=1).sum())
                                for k, c in centres.items()], columns=["k", "wcss"])

    return points.select(*[F.col(f).cast("double").alias(f) for f in feats]).mapInPandas(
        squares, "k int, wcss double").groupBy("k").agg(F.sum("wcss").alias("wcss"))
