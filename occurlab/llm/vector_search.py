"""Exact top-k search by inner product: tiled matrix products and a tree of merges.

Queries are dealt into tiles and all vectors into shards; every tile meets every shard in one task,
which multiplies the two matrices and keeps each query's best few. The lists of neighbouring shards
are then merged, level by level, so no task holds a query's lists from all shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from occurlab.llm.common import read_table
from occurlab.session import materialize

TILE_QUERIES = 1024
SHARD_VECTORS = 8192
FAN_IN = 16
EXACT = 2 ** 53  # whole numbers up to here are exact as doubles


def quantised(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` for each component, or null where the vector is null or has a null or
    non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def best_of_tile(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one shard for each query: highest score, then smallest id.
    Shorter vectors count as padded with zeros."""
    columns = ["query_id", "vec_id", "score"]
    if not len(queries) or not len(vectors):
        return pd.DataFrame({c: np.array([], np.int64) for c in columns})
    vectors = vectors.sort_values("vec_id")
    width = max(map(len, [*queries["vector"], *vectors["vector"]]))
    left, right = (np.stack([np.pad(v, (0, width - len(v))) for v in side["vector"]])
                   if width else np.zeros((len(side), 1)) for side in (queries, vectors))
    n, ids, own = len(vectors), vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    if np.abs(left).max() * np.abs(right).max() * max(1, width) * n * 2 >= EXACT:
        left, right = (np.vectorize(int, otypes=[object])(side) for side in (left, right))
    scores = left @ right.T
    # One number that orders by score, then by id.
    order = scores * n - np.arange(n)
    same = own[:, None] == ids[None, :]
    order[same] = -np.inf
    count = min(k, n)
    best = (np.argpartition(order, n - count, axis=1)[:, n - count:] if order.dtype != object
            else np.argsort(order, axis=1)[:, n - count:])
    row = np.repeat(np.arange(len(own)), count)
    best = best.ravel()
    fair = ~same[row, best]
    row, best = row[fair], best[fair]
    limit = np.iinfo(np.int64)
    found = scores[row, best]
    if found.dtype == object:
        found = np.array([min(max(s, limit.min), limit.max) for s in found], np.int64)
    return pd.DataFrame({"query_id": own[row], "vec_id": ids[best], "score": found.astype(np.int64)})


def top_vectors(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors,
    its own id left out. Both inputs have ``vec_id`` and ``vector`` (whole numbers as doubles)."""
    queries, vectors = materialize(queries), materialize(vectors)
    tiles = max(1, -(-queries.count() // TILE_QUERIES))
    shards = max(1, -(-vectors.count() // SHARD_VECTORS))

    def dealt(side: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return side.select(
            "vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)).groupBy("tile", "shard")

    def search(key: tuple, tile: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        return best_of_tile(tile, shard, k).assign(shard=key[1])

    best = dealt(queries, "tile", tiles, "shard", shards).cogroup(
        dealt(vectors, "shard", shards, "tile", tiles)).applyInPandas(
            search, "query_id long, vec_id long, score long, shard int")
    order = [F.desc("score"), "vec_id"]
    while shards > FAN_IN:
        best = (best.withColumn("shard", F.floor(F.col("shard") / FAN_IN).cast("int"))
                .withColumn("rank", F.row_number().over(
                    Window.partitionBy("query_id", "shard").orderBy(*order)))
                .filter(F.col("rank") <= k).drop("rank"))
        shards = -(-shards // FAN_IN)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` best matches, over all ``embeddings``, of each vector whose id ``every`` divides."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised(F.col("embedding")).alias("vector")).filter("vector is not null")
    return top_vectors(vectors.filter(F.col("vec_id") % every == 0), vectors, k)
