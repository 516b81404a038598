"""Hard negatives: rows of another label that score almost as high as a row of the anchor's own label.

Anchors are dealt into tiles, and each tile gets a minimum spanning tree over its vectors. For a
candidate v, an anchor a and its parent p in the tree, <a, v> lies within |a - p| |v| of <p, v>. So a
range for every score follows from the parent's, and only candidates whose range meets the window that
an anchor searches are scored. The first search looks for the anchor's best rows of its own label,
the second for rows of other labels just below each of those.

The candidates are read where they lie and never shuffled. Tiles reach them in blocks of at most
``BLOCK_BYTES``, one job for each block and search, so neither a task nor the driver holds more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from occurlab.operators.ranking import running_total_below
from occurlab.session import materialize

TILE_ANCHORS = 512
BATCH_VECTORS = 4096
BLOCK_BYTES = 64 * 2 ** 20
FOUND = ["anchor", "slot", "vec_id", "score"]


def whole_components(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component, or null where the vector is null or has a null or
    non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum spanning tree from row 0: each row's parent, distance to it and depth (the root: itself,
    0 and 0). Grown by always adding the row nearest to the tree."""
    n = len(vectors)
    parent, depth = np.zeros(n, int), np.zeros(n, int)
    distance = np.linalg.norm(vectors - vectors[0], axis=1)
    edge, outside = np.zeros(n), np.ones(n, bool)
    outside[0] = False
    for _ in range(n - 1):
        new = int(np.where(outside, distance, np.inf).argmin())
        outside[new], edge[new], depth[new] = False, distance[new], depth[parent[new]] + 1
        gap = np.linalg.norm(vectors - vectors[new], axis=1)
        closer = outside & (gap < distance)
        distance[closer], parent[closer] = gap[closer], new
    return parent, edge, depth


def with_tree(tile: pd.DataFrame) -> pd.DataFrame:
    """The anchors of one tile with their places in its tree."""
    parent, edge, depth = spanning_tree(np.stack(tile["vector"]))
    return tile.assign(parent=tile["anchor"].to_numpy()[parent], edge=edge, depth=depth)


@dataclass
class Tile:
    """One tile's anchors by depth, and for each of them the windows (lowest and highest score wanted)
    that it searches, one for each slot."""

    anchors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray
    depth: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, rows: pd.DataFrame, windows: dict[int, list[tuple[float, float]]], slots: int) -> Tile:
        rows = rows.sort_values(["depth", "anchor"])
        anchors = rows["anchor"].to_numpy()
        place = pd.Series(np.arange(len(rows)), index=anchors)
        # A slot without a window wants nothing.
        limits = np.array([(windows.get(a, []) + [(np.inf, -np.inf)] * slots)[:slots] for a in anchors], float)
        return cls(anchors, rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"]),
                   place[rows["parent"]].to_numpy(), rows["edge"].to_numpy(), rows["depth"].to_numpy(),
                   limits[:, :, 0], limits[:, :, 1])

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool,
               k: int) -> Iterator[pd.DataFrame]:
        """The up to ``k`` best of these candidates in each window. ``low`` rises to the last score of
        a full list, so later batches need to beat it."""
        norms = np.linalg.norm(vectors, axis=1)
        least, most = np.empty((2, len(self.anchors), len(ids)))
        for depth in range(self.depth.max() + 1):
            level = np.flatnonzero(self.depth == depth)
            fair = (self.labels[level][:, None] == labels) == same_label
            if same_label:
                fair &= self.ids[level][:, None] != ids
            if depth:
                # A little more than the edge allows for rounding.
                reach = np.outer(self.edge[level] * (1 + 1e-9), norms) + 1e-3
                least[level] = least[self.parent[level]] - reach
                most[level] = most[self.parent[level]] + reach
                meets = np.zeros(fair.shape, bool)
                for slot in range(self.low.shape[1]):
                    meets |= ((most[level] >= self.low[level, slot, None])
                              & (least[level] <= self.high[level, slot, None]))
                scored = np.flatnonzero((meets & fair).any(axis=0))
            else:
                scored = np.arange(len(ids))
            if not len(scored):
                continue
            scores = self.vectors[level] @ vectors[scored].T
            least[np.ix_(level, scored)] = most[np.ix_(level, scored)] = scores
            for slot in range(self.low.shape[1]):
                inside = (fair[:, scored] & (scores >= self.low[level, slot, None])
                          & (scores <= self.high[level, slot, None]))
                yield self._best(level, slot, np.where(inside, scores, -np.inf), ids[scored], k)

    def _best(self, level: np.ndarray, slot: int, scores: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
        if scores.shape[1] > k:
            last = np.partition(scores, -k, axis=1)[:, -k]
            self.low[level, slot] = np.maximum(self.low[level, slot], last)
            # Among equal last scores, only those with the smallest ids can be among the best.
            rows, columns = np.nonzero((scores >= last[:, None]) & (scores > -np.inf))
        else:
            rows, columns = np.nonzero(scores > -np.inf)
        return best(pd.DataFrame({"anchor": self.anchors[level][rows], "slot": slot, "vec_id": ids[columns],
                                  "score": scores[rows, columns]}), k)


def best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The first ``k`` rows of each anchor and slot: highest score, then smallest id."""
    found = found.sort_values(["anchor", "slot", "score", "vec_id"], ascending=[True, True, False, True])
    return found[found.groupby(["anchor", "slot"]).cumcount() < k]


def best_in_windows(candidates: DataFrame, anchors: pd.DataFrame, windows: dict[int, list[tuple[float, float]]],
                    same_label: bool, k: int) -> DataFrame:
    """The ``k`` best candidates in each window of each anchor, as ``FOUND`` with ``rank`` from 1."""
    slots = max([1, *map(len, windows.values())])
    block = candidates.sparkSession.sparkContext.broadcast((anchors, windows))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, limits = block.value
        tiles = [Tile.of(tile, limits, slots) for _, tile in rows.groupby("tile")]
        kept = pd.DataFrame({c: np.array([], float if c == "score" else np.int64) for c in FOUND})
        for batch in batches:
            for start in range(0, len(batch), BATCH_VECTORS):
                part = batch.iloc[start:start + BATCH_VECTORS]
                vectors = np.stack(part["vector"])
                found = [f for tile in tiles for f in tile.search(
                    part["vec_id"].to_numpy(), part["label"].to_numpy(), vectors, same_label, k)]
                kept = best(pd.concat([kept, *found], ignore_index=True), k)
        yield kept.assign(score=kept["score"].clip(-2.0 ** 62, 2.0 ** 62).astype(np.int64))

    found = candidates.select("vec_id", "label", "vector").mapInPandas(
        search, "anchor long, slot int, vec_id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """Hard negatives for the anchors of ``rows``, those whose ``vec_id`` is divisible by ``every``.

    ``rows`` has ``vec_id``, ``label`` and ``vector`` (whole numbers as doubles, see
    :func:`whole_components`). A score is the inner product with the anchor; higher comes first, then
    the smaller id. For each anchor and each of its ``positives`` best other rows of the same label,
    the result has the first ``negatives`` rows of other labels that score at most as much as the
    positive and at least ``least_percent`` percent of it: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label or vector take no part, and vectors shorter than the longest count as
    filled up with zeros. An anchor without positives, or whose positives have no such negatives, has
    no rows; an empty table gives none. Rows that share an anchor's id are never its positives, and
    an anchor that is repeated has its result repeated. Scores are exact up to 2^53.
    """
    rows = rows.select("vec_id", "label", "vector").dropna()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.greatest(F.lit(max(width, 1)) - F.size("vector"), F.lit(0))))
    # Labels of any type become numbers; equal ones stay equal.
    rows = materialize(rows.select("vec_id", F.xxhash64("label").alias("label"), padded.alias("vector")))
    chosen = rows.filter(F.col("vec_id") % every == 0).withColumn("tie", F.xxhash64("vector"))
    # Anchors of one label lie together, since they may be alike.
    numbered = running_total_below(chosen, [], ["label", "vec_id", "tie"], out="anchor")
    trees = materialize(numbered.select("vec_id", "label", "vector", "anchor",
                                        F.floor(F.col("anchor") / TILE_ANCHORS).alias("tile"))
                        .groupBy("tile").applyInPandas(
                            with_tree, "vec_id long, label long, vector array<double>, anchor long, tile long,"
                                       "parent long, edge double, depth long"))
    tiles = (trees.agg(F.max("tile")).first()[0] or 0) + 1
    together = max(1, BLOCK_BYTES // (TILE_ANCHORS * 8 * max(1, width)))
    results = [_block_negatives(rows, trees.filter(F.col("tile").between(first, first + together - 1)),
                                positives, negatives, least_percent) for first in range(0, tiles, together)]
    whole = results[0]
    for result in results[1:]:
        whole = whole.union(result)
    return whole


def _block_negatives(rows: DataFrame, block: DataFrame, positives: int, negatives: int,
                     least_percent: int) -> DataFrame:
    anchors = block.toPandas()  # at most BLOCK_BYTES of vectors
    everything = {a: [(-np.inf, np.inf)] for a in anchors["anchor"]}
    near = materialize(best_in_windows(rows, anchors, everything, True, positives))
    windows: dict[int, list[tuple[float, float]]] = {}
    # As many rows as the block has anchors, times the positives of each.
    for anchor, score in near.orderBy("anchor", "rank").select("anchor", "score").toPandas().itertuples(index=False):
        windows.setdefault(anchor, []).append((-(-least_percent * score // 100), score))
    below = best_in_windows(rows, anchors, windows, False, negatives)
    ids = block.select("anchor", F.col("vec_id").alias("anchor_id"))
    best_own = near.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"),
                           F.col("score").alias("positive_score"))
    return materialize(below.join(best_own, ["anchor", "slot"]).join(ids, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score")))
