"""Quality scores: random-indexing word vectors, pooled per document, into a small neural network.

Random indexing gives every word a fixed sparse random vector; a word's meaning vector is the sum of
the random vectors of the words around it, over the whole corpus. Words share ``ROWS`` table rows by
hash, so the table has a fixed size and is summed over tasks. A document is the mean and spread of its
words' vectors, with how alike neighbouring words are. A network with one hidden layer, fitted to a
bounded sample of labelled documents (``SAMPLE_DOCS``), turns that into a probability; a temperature
fitted on part of the sample calibrates it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurlab.llm.common import fold, map_rows, read_table

ROWS = 1 << 14
WIDTH = 32
WINDOW = 2
SAMPLE_DOCS = 12_000
HIDDEN = 32
BLOCKS = 256  # the table travels in this many parts
MARKS = re.compile(r"\w+")
MEMO_WORDS = 500_000


def random_vectors() -> np.ndarray:
    """The fixed sparse random vector of every table row: two ones and two minus ones."""
    rng = np.random.default_rng(20240229)
    places = rng.random((ROWS, WIDTH)).argpartition(4, axis=1)[:, :4]
    vectors = np.zeros((ROWS, WIDTH), np.float32)
    np.put_along_axis(vectors, places, np.array([[1, 1, -1, -1]], np.float32), axis=1)
    return vectors


def vector_name(word: str) -> str:
    """What a word is known by: itself without the punctuation of prose around it, or, if other
    marks are attached, those marks alone."""
    bare = word.strip(".,;:?!\"'()") if "!!" not in word else word
    return bare if bare.isalnum() else MARKS.sub("", word) or word


class Numberer:
    """Table rows of a text's words."""

    def __init__(self):
        self._known: dict[str, int] = {}

    def rows(self, text: str | None) -> np.ndarray:
        words, known = (text or "").split(), self._known
        try:
            return np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        except KeyError:
            if len(known) > MEMO_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = zlib.crc32(vector_name(word).encode()) % ROWS
            return np.fromiter(map(known.__getitem__, words), np.int64, len(words))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The meaning vectors of all table rows over the texts of ``docs``, scaled to length 1."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random, number = random_vectors(), Numberer()
        total = np.zeros((ROWS, WIDTH), np.float64)
        for batch in batches:
            for begin in range(0, len(batch), 200):
                # Texts stand apart by more than a window, on a row that is not counted.
                gap = np.full(WINDOW, ROWS)
                parts = [p for text in batch["text"].iloc[begin:begin + 200]
                         for p in (number.rows(text), gap)]
                rows = np.concatenate(parts)
                near = np.concatenate([random, np.zeros((1, WIDTH), np.float32)])[rows]
                around = np.zeros_like(near)
                for step in range(1, WINDOW + 1):
                    around[step:] += near[:-step]
                    around[:-step] += near[step:]
                # Summed per table row: sort the words, then add up each stretch.
                order = np.argsort(rows, kind="stable")
                heads = np.flatnonzero(np.diff(rows[order], prepend=-1))
                sums = np.add.reduceat(around[order], heads)
                found = rows[order][heads]
                total[found[found < ROWS]] += sums[found < ROWS]
        size = ROWS // BLOCKS
        yield pd.DataFrame({"block": range(BLOCKS), "vectors": [
            total[k * size:(k + 1) * size].astype(np.float32).tobytes() for k in range(BLOCKS)]})

    def together(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(v, np.float32).astype(np.float64) for v in parts["vectors"])
        return pd.DataFrame({"block": [key[0]], "vectors": [total.astype(np.float32).tobytes()]})

    schema = "block int, vectors binary"
    summed = (docs.select("text").mapInPandas(add, schema).groupBy("block")
              .applyInPandas(together, schema).toArrow().to_pandas().sort_values("block"))
    table = np.zeros((ROWS, WIDTH), np.float32)
    if len(summed):
        table = np.frombuffer(b"".join(map(bytes, summed["vectors"])), np.float32).reshape(ROWS, WIDTH)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pooled(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """What the network sees of a document; zeros if it has no words."""
    if not len(rows):
        return np.zeros(2 * WIDTH + 3, np.float32)
    words = vectors[rows]
    mean = words.mean(axis=0)
    alike = [float(np.einsum("ij,ij->", words[:-k], words[k:])) / max(1, len(rows) - k) for k in (1, 2)]
    spread = np.sqrt(np.maximum(np.einsum("ij,ij->j", words, words) / len(rows) - mean ** 2, 0))
    return np.concatenate([mean, spread, alike, [np.log1p(len(rows)) / 10]]).astype(np.float32)


class Network:
    """One hidden layer of rectified units and a calibrated logistic output."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, steps: int = 1500):
        rng = np.random.default_rng(7)
        self.shift, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
        self.temperature = 1.0
        width = inputs.shape[1]
        self.weights = [rng.normal(0, (2 / width) ** 0.5, (width, HIDDEN)), np.zeros(HIDDEN),
                        rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN), np.zeros(1)]
        apart = rng.random(len(labels)) < 0.2  # fits the temperature, not the weights
        x, y = (inputs[~apart] - self.shift) / self.scale, labels[~apart]
        if not len(y):
            return
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            some = rng.integers(0, len(y), 256)
            first, bias, second, offset = self.weights
            hidden = np.maximum(x[some] @ first + bias, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ second + offset, -30, 30))) - y[some]) / len(some)
            back = np.outer(error, second) * (hidden > 0)
            slopes = [x[some].T @ back + 1e-4 * first, back.sum(axis=0),
                      hidden.T @ error + 1e-4 * second, np.array([error.sum()])]
            for weight, slope, (mean, square) in zip(self.weights, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                weight -= 0.003 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        if apart.any():
            logits = self._logits(inputs[apart])
            choices = np.geomspace(0.25, 8, 60)
            loss = [np.logaddexp(0, np.where(labels[apart] > 0, -1, 1) * logits / t).mean() for t in choices]
            self.temperature = float(choices[int(np.argmin(loss))])

    def _logits(self, inputs: np.ndarray) -> np.ndarray:
        first, bias, second, offset = self.weights
        return np.maximum((inputs - self.shift) / self.scale @ first + bias, 0) @ second + offset

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._logits(inputs) / self.temperature, -500, 500)))


def score_quality(docs: DataFrame, labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``doc_id``, ``score`` (probability of label 1) and ``predicted`` of every row. ``labelled``
    has doc_id and quality (0 or 1; null rows don't count). Null and empty texts are scored as
    documents without words. Without labels every score is 0.5."""
    vectors = word_vectors(docs)
    context = docs.sparkSession.sparkContext
    table = context.broadcast(vectors)
    sample = (labelled.filter("quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))

    def features(rows: pd.DataFrame) -> pd.DataFrame:
        number = Numberer()
        return pd.DataFrame({"quality": rows["quality"], "features": [
            pooled(number.rows(t), table.value) for t in rows["text"]]})

    known = map_rows(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), features,
                     "quality int, features array<float>").toArrow().to_pandas()
    inputs = np.array([*known["features"], np.zeros(2 * WIDTH + 3)][:max(1, len(known))], np.float64)
    network = context.broadcast(Network(inputs, known["quality"].to_numpy(float)) if len(known) else None)
    number = []

    def predict(rows: pd.DataFrame) -> pd.DataFrame:
        if not number:
            number.append(Numberer())
        inputs = np.array([pooled(number[0].rows(t), table.value) for t in rows["text"]])
        model = network.value
        score = (model.probability(inputs.astype(np.float64)) if model and len(rows)
                 else np.full(len(rows), 0.5))
        return pd.DataFrame({"doc_id": rows["doc_id"], "score": score,
                             "predicted": (score >= 0.5).astype(np.int32)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), predict,
                    f"doc_id {id_type}, score double, predicted int")


def document_quality_scores(spark: SparkSession, data_dir: str, folds: int = 3,
                            held_out: int = 1) -> DataFrame:
    """Quality of every document; the labels of one fold take no part in training."""
    labels = read_table(spark, data_dir, "labels").filter(fold("doc_id", folds) != held_out)
    scored = score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score", "predicted")
