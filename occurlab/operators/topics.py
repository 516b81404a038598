"""Topics of a text collection: non-negative factorisation of its word counts.

Every document's counts are approximated by a mixture of topics, and the two are fitted in turns, each
being the exact non-negative least-squares answer to the other. Both steps are joins on (document, word)
counts followed by a grouping, so neither documents nor vocabulary must fit into one task; only matrices
as large as the number of topics squared reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from occurlab.session import materialize

SEED_WORDS = 200
FIRST_ROUNDS = 60


def non_negative_fit(gram: np.ndarray, products: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """For each row b of ``products`` the x >= 0 that minimises x G x / 2 - b x, one coordinate at a time."""
    x = np.maximum(0.0, products / np.maximum(gram.sum(axis=1), 1e-300))
    scale = np.abs(products).max(initial=0) + 1e-300
    for _ in range(rounds):
        largest = 0.0
        for i in np.flatnonzero(np.diag(gram) > 0):
            step = np.maximum(-x[:, i], (products[:, i] - x @ gram[:, i]) / gram[i, i])
            x[:, i] += step
            largest = max(largest, np.abs(step * gram[i, i]).max(initial=0))
        if largest <= 1e-12 * scale:
            break
    x[:, np.diag(gram) <= 0] = 0.0
    return x


def _gram(side: DataFrame, k: int) -> tuple[np.ndarray, float]:
    """Products of all pairs of columns summed over ``side``, and how much of the squared counts its fit
    explains."""
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    row = side.agg(F.sum("explained"), *[F.sum(F.col("parts")[i] * F.col("parts")[j]) for i, j in pairs]).first()
    gram = np.zeros((k, k))
    for (i, j), value in zip(pairs, row[1:]):
        gram[i, j] = gram[j, i] = value or 0.0
    return gram, row[0] or 0.0


def _fitted(cells: DataFrame, known: DataFrame, on: str, by: str, gram: np.ndarray) -> DataFrame:
    """``by``, ``parts`` and ``explained``: the best mixtures for given topics, or the other way round."""
    k = len(gram)
    sums = cells.join(known.select(on, "parts"), on).groupBy(by).agg(
        *[F.sum(F.col("n") * F.col("parts")[i]).alias(f"p{i}") for i in range(k)])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            products = batch[[f"p{i}" for i in range(k)]].to_numpy()
            parts = non_negative_fit(gram, products)
            yield pd.DataFrame({by: batch[by], "parts": list(parts), "explained": (parts * products).sum(axis=1)})

    return materialize(sums.mapInPandas(fit, f"{by} {dict(cells.dtypes)[by]}, parts array<double>, explained double"))


def _first_topics(cells: DataFrame, k: int) -> tuple[list[str], np.ndarray]:
    """Topics over the most frequent words, from how often each two of them share a document. These
    sums are far less noisy than single documents, and no larger than the number of words squared."""
    top = [r.word for r in cells.groupBy("word").agg(F.sum(F.col("n") * F.col("n")).alias("s"))
           .orderBy(F.desc("s"), "word").limit(SEED_WORDS).collect()]
    place = {word: i for i, word in enumerate(top)}
    kept = cells.where(F.col("word").isin(top)).groupBy("doc").agg(
        F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(top), len(top)))
        for batch in batches:
            counts = np.zeros((len(batch), len(top)))
            for row, (words, values) in enumerate(zip(batch["words"], batch["counts"])):
                counts[row, [place[w] for w in words]] = values
            total += counts.T @ counts
        yield pd.DataFrame({"line": range(len(top)), "company": list(total)})

    rows = kept.select("words", "counts").mapInPandas(partial, "line int, company array<double>")
    left = np.zeros((len(top), len(top)))
    for row in rows.groupBy("line").agg(F.array(*[F.sum(F.col("company")[i]) for i in range(len(top))]).alias("c")).collect():
        left[row.line] = row.c
    company, seeds, whole = left.copy(), [], np.diag(left).sum()
    while len(seeds) < min(k, len(top)) and np.diag(left).max() > 1e-9 * whole:
        # The word that explains most of all others, beyond what those chosen before explain.
        gains = (left ** 2).sum(axis=0) / np.maximum(np.diag(left), 1e-9 * whole)
        seeds.append(int(gains.argmax()))
        left = left - np.outer(left[:, seeds[-1]], left[seeds[-1]]) / left[seeds[-1], seeds[-1]]
    topics = company[seeds]
    for _ in range(FIRST_ROUNDS if seeds else 0):
        topics /= np.maximum(topics.sum(axis=1, keepdims=True), 1e-300)
        mixtures = non_negative_fit(topics @ topics.T, company @ topics.T, 20)
        topics = non_negative_fit(mixtures.T @ mixtures, company @ mixtures, 20).T
    return top, topics / np.maximum(topics.sum(axis=1, keepdims=True), 1e-300)


def learn_topics(docs: DataFrame, words: str, key: Sequence[str], topics: int = 10, least_docs: int = 3,
                 settled: float = 0.004, max_rounds: int = 60) -> DataFrame:
    """``(topic, rank, word, weight)``: topics from 0, the words of each by falling weight (ties
    alphabetical), weights above 0 that sum to 1.

    ``docs`` has an array of words and a unique ``key``. Words in fewer than ``least_docs`` documents are
    left out. Fitting ends when new topics for the best mixtures would lower the squared error by less
    than the share ``settled``. Fewer topics come out only where the words don't allow more."""
    numbered = docs.select(F.xxhash64(*key).alias("doc"), F.explode(words).alias("word"))
    counts = numbered.groupBy("doc", "word").agg(F.count(F.lit(1)).cast("double").alias("n"))
    counts = materialize(counts)
    common = counts.groupBy("word").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= least_docs)
    # Dealt out by document once and kept so, as every round joins and groups by document.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = counts.join(common.select("word"), "word", "left_semi").repartition(parts, "doc").persist(
        StorageLevel.DISK_ONLY)
    top, first = _first_topics(cells, topics)
    k, whole = len(first), cells.agg(F.sum(F.col("n") * F.col("n"))).first()[0] or 0.0
    if not k:
        cells.unpersist()
        return docs.sparkSession.createDataFrame([], "topic int, rank int, word string, weight double")
    found = docs.sparkSession.createDataFrame(
        [(word, parts, 0.0) for word, parts in zip(top, first.T.tolist())],
        "word string, parts array<double>, explained double")
    gram, _ = _gram(found, k)
    for _ in range(max_rounds):
        mixtures = _fitted(cells, found, "word", "doc", gram)
        mixed, explained = _gram(mixtures, k)
        newer = _fitted(cells, mixtures, "doc", "word", mixed)
        gram, better = _gram(newer, k)
        if better - explained <= settled * (whole - explained):
            break
        found = newer
    cells.unpersist()
    weights = found.select("word", F.posexplode("parts").alias("topic", "part")).where("part > 0")
    sums = weights.groupBy("topic").agg(F.sum("part").alias("whole"))
    order = Window.partitionBy("topic").orderBy(F.desc("weight"), "word")
    return weights.join(F.broadcast(sums), "topic").select(  # a row per topic
        F.col("topic").cast("int"), "word", (F.col("part") / F.col("whole")).alias("weight")).select(
        "topic", F.row_number().over(order).alias("rank"), "word", "weight")
