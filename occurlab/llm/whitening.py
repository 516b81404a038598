"""Whitening of vectors: centred, turned onto their principal components and scaled to unit variance.

Equal vectors are grouped first. Each distinct vector enters the covariance once, weighted by how
often it occurs (or by one), and is whitened once; the results are then joined back to the rows.
Covariances are sums of weighted, centred matrix products, one small matrix from each task, so what
reaches the driver depends on the number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occurlab.llm.common import read_table
from occurlab.session import materialize

# Components with a smaller share of the largest variance are rounding errors of none.
LEAST_VARIANCE = 1e-12
LONGEST = 2 ** 63 - 1


def whole_numbers(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """``floor(scale * x) + offset`` of each component as a long; null where the vector is null or
    has a null or non-finite component. Values beyond 2^52 are held there."""
    limit = float(2 ** 52)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(
        F.greatest(F.lit(-limit), F.least(F.lit(limit), x.cast("double") * scale))) + offset))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a column of equally long lists."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def summed(df: DataFrame, width: int, product: Callable[[np.ndarray, np.ndarray], np.ndarray],
           vector: str) -> np.ndarray:
    """The sum over all rows of ``product(vectors, weights)``, a matrix for each batch of rows. Tasks
    send one matrix each; its rows are added up by row number, so that no task gets them all."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [product(matrix(b.column(vector), width), b.column("weight").to_numpy()) for b in batches
                 if len(b)]
        if parts:
            total = reduce(np.add, parts)
            yield pa.record_batch({"line": np.repeat(np.arange(len(total)), total.shape[1]),
                                   "place": np.tile(np.arange(total.shape[1]), len(total)),
                                   "value": total.ravel()})

    cells = df.select(vector, "weight").mapInArrow(partial, "line long, place long, value double")
    rows = cells.groupBy("line", "place").agg(F.sum("value")).toArrow()
    total = np.zeros((max(rows.column(0).to_numpy(), default=-1) + 1,
                      max(rows.column(1).to_numpy(), default=-1) + 1))
    total[rows.column(0).to_numpy(), rows.column(1).to_numpy()] = rows.column(2).to_numpy()
    return total


def covariance(df: DataFrame, width: int, vector: str, centre: Callable[[np.ndarray], np.ndarray],
               count: int) -> np.ndarray:
    """Covariance of ``vector`` (divisor ``count``); ``centre`` takes the mean off a batch."""

    def product(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
        vectors = centre(vectors)
        return (vectors * weights[:, None]).T @ vectors

    return summed(df, width, product, vector) / count


def deviations(x: np.ndarray, count: int, sums: np.ndarray) -> list[int | None]:
    """Exact ``sum((count * x - sums) ** 2)`` of each row, or None beyond the range of a long."""
    spread = count * max(int(np.abs(x).max(initial=0)), 1) + max(map(abs, sums.tolist()), default=0)
    if spread < 2 ** 62:
        gaps = x * count - sums.astype(np.int64)
        if float(np.abs(gaps).max(initial=0)) ** 2 * max(1, x.shape[1]) < 2 ** 62:
            return (gaps * gaps).sum(axis=1).tolist()
    exact = ((x.astype(object) * count - sums) ** 2).sum(axis=1)
    return [int(v) if v <= LONGEST else None for v in exact]


def exact_sums(df: DataFrame, width: int) -> tuple[int, np.ndarray]:
    """The sum of all weights, and the weighted sum of each component of ``x``, as whole numbers."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width + 1, object)
        for batch in batches:
            x, weights = matrix(batch.column("x"), width), batch.column("weight").to_numpy()
            count = int(weights.sum())
            if count * int(np.abs(x).max(initial=0)) >= 2 ** 62:
                x, weights = x.astype(object), weights.astype(object)
            total += np.append(weights @ x, count).astype(object)
        yield pa.record_batch({"place": np.arange(width + 1),
                               "total": pa.array(map(Decimal, map(int, total)), pa.decimal128(38, 0))})

    totals = (df.select("x", "weight").mapInArrow(partial, "place long, total decimal(38,0)")
              .groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect())
    *sums, count = [int(t.total) for t in totals] or [0] * (width + 1)
    return count, np.array(sums, object)


def whiten(rows: DataFrame, components: int = 32, by_count: bool = True, filler: int = 0) -> DataFrame:
    """Whitened form of every row of ``rows`` (``vec_id`` and ``vector``, whole numbers as longs).

    Returns ``vec_id``, ``whitened`` (the ``components`` first principal components, each with mean 0
    and variance 1 over the fitted vectors), ``explained`` (each one's share of the total variance),
    ``deviation`` (squared distance from the mean times ``n`` squared; null beyond a long), ``n``
    (rows fitted) and ``identity_error`` (largest entry by which the covariance of all whitened
    vectors misses the identity).

    With ``by_count`` a vector that occurs ten times weighs ten in the fit, otherwise one. Rows with a
    null vector are left out, and shorter vectors count as filled up with ``filler``. Components without
    variance are left out, which is all of them when all vectors are equal. A table without vectors
    gives no rows. Repeated rows and repeated or null ids are returned each time.
    """
    # Written once, since both passes over the rows need the vectors as they are here.
    rows = materialize(rows.select("vec_id", "vector").filter("vector is not null"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.concat("vector", F.array_repeat(F.lit(filler).cast("long"), F.lit(width) - F.size("vector")))
    # Rows meet their whitened vector by a digest, which is far shorter than the vector.
    rows = rows.select("vec_id", padded.alias("x"))
    digest = F.unhex(F.sha2(F.array_join("x", ",").cast("binary"), 256))
    distinct = materialize(rows.groupBy("x").agg(F.count("*").alias("times"))
                           .select("x", digest.alias("digest"),
                                   F.col("times").alias("weight") if by_count
                                   else F.lit(1).cast("long").alias("weight")))
    count, sums = exact_sums(distinct, width)
    # The mean in two parts, so that centring loses no digits.
    whole = np.array([s // max(1, count) for s in sums], np.int64)
    rest = np.array([s % max(1, count) / max(1, count) for s in sums], float)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest

    fitted = (covariance(distinct, width, "x", centred, count) if count else np.zeros((0, 0)))
    sizes, axes = np.linalg.eigh(fitted) if fitted.size else (np.zeros(0), np.zeros((width, 0)))
    order = [i for i in np.argsort(-sizes, kind="stable") if sizes[i] > LEAST_VARIANCE * sizes.max()]
    order = order[:components]
    turn = axes[:, order] / np.sqrt(sizes[order])
    turn = turn * np.sign(turn[np.abs(turn).argmax(axis=0), np.arange(len(order))]) if order else turn
    explained = (sizes[order] / sizes.sum()).tolist() if order else []

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), width)
            whitened = centred(x) @ turn
            ends = np.arange(len(x) + 1, dtype=np.int32) * len(order)
            yield pa.record_batch({
                "digest": batch.column("digest"), "weight": batch.column("weight"),
                "deviation": pa.array(deviations(x, count, sums), pa.int64()),
                "whitened": pa.ListArray.from_arrays(ends, pa.array(whitened.ravel()))})

    done = materialize(distinct.mapInArrow(
        project, "digest binary, weight long, deviation long, whitened array<double>"))
    error = identity_error(done, len(order), count) if order else 0.0
    return (rows.select("vec_id", digest.alias("digest"))
            .join(done.select("digest", "deviation", "whitened"), "digest")
            .select("vec_id", "whitened", F.lit(explained).cast("array<double>").alias("explained"), "deviation",
                    F.lit(count).cast("long").alias("n"), F.lit(error).alias("identity_error")))


def identity_error(whitened: DataFrame, components: int, count: int) -> float:
    mean = summed(whitened, components, lambda v, w: (w @ v)[None, :], "whitened")[0] / count
    spread = covariance(whitened, components, "whitened", lambda v: v - mean, count)
    return float(np.abs(spread - np.eye(components)).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every usable row of ``embeddings``, a row for each."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return whiten(vectors, 32, filler=1_000_000).select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode("whitened").alias("place", "whitened"),
        "explained").select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.element_at("explained", F.col("place") + 1).alias("explained"), "identity_error")
