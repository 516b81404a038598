"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked when few bits differ.

Fingerprints are compared bit-sliced: 64 of them lie side by side as 64 bit planes, so one machine
operation updates 64 distances, which are kept as vertical counters fed by carry-save adders. A
word of 64 is abandoned once every distance in it exceeds the radius.

Only distinct fingerprints are compared, and only those that agree on two of ``radius + 2`` bit
blocks; any two within the radius agree on at least two. A set that outgrows ``SET_SIZE`` is dealt
out in parts, and every two parts meet, so no link is lost and no task gets the whole set.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurlab.llm.common import free_name, map_rows, read_table, whole_groups
from occurlab.operators.components import connected_components
from occurlab.session import materialize

SET_SIZE = 4096
ENTRIES_AT_ONCE = 1 << 18
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """Bit i is set if it is set in over half of the XXH64 values of the shingles (repeats
    included). Fewer words than ``shingle`` make one shingle; no words make fingerprint zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    windows = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    values = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:windows].tolist(), ends[-windows:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, windows, 1 << 16):
        bits = np.unpackbits(values[part:part + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > windows, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint as a signed long) of every row."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(
        docs.select("doc_id", "text"),
        lambda rows: pd.DataFrame({"doc_id": rows["doc_id"], "print": np.array(
            [fingerprint(t, shingle) for t in rows["text"]], np.int64)}),
        f"doc_id {id_type}, print long")


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple]:
    """Index pairs (i, j), i < j < ends[i], whose fingerprints differ in at most ``radius`` bits.

    ``prints`` holds sets one after another; ``ends[i]`` is where the set of row i ends.
    """
    n = len(prints)
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = prints
    planes = [np.packbits((padded >> np.uint64(bit) & np.uint64(1)).astype(np.uint8),
                          bitorder="little").view(np.uint64) for bit in range(64)]
    rows = np.flatnonzero(ends > np.arange(n) + 1)
    first = (rows + 1) // 64
    spans = (ends[rows] - 1) // 64 - first + 1
    cuts = np.append(0, np.cumsum(spans))
    levels = max(1, radius.bit_length())
    begin = 0
    while begin < len(rows):  # rows in portions of bounded size
        stop = max(begin + 1, int(np.searchsorted(cuts, cuts[begin] + ENTRIES_AT_ONCE)) - 1)
        some, count = rows[begin:stop], spans[begin:stop]
        row = np.repeat(some, count)
        word = np.arange(len(row)) - np.repeat(cuts[begin:stop] - cuts[begin], count) + np.repeat(
            first[begin:stop], count)
        begin = stop
        low = np.clip(row + 1 - word * 64, 0, 63).astype(np.uint64)
        high = np.clip(ends[row] - word * 64, 1, 64).astype(np.uint64)
        live = (ALL << low) & (ALL >> (np.uint64(64) - high))
        own = prints[row]
        # Counters start so that they overflow exactly when a distance exceeds the radius.
        start = (1 << levels) - 1 - radius
        counters = [np.full(len(row), ALL if start >> k & 1 else 0, np.uint64) for k in range(levels)]
        for bit in range(0, 64, 2):
            one, two = (planes[b][word] ^ (np.uint64(0) - (own >> np.uint64(b) & np.uint64(1)))
                        for b in (bit, bit + 1))
            half = counters[0] ^ one
            carry = counters[0] & one | half & two
            counters[0] = half ^ two
            for k in range(1, levels):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            live &= ~carry
            if bit % 8 == 6:
                alive = live != 0
                if not alive.all():
                    row, word, own, live = row[alive], word[alive], own[alive], live[alive]
                    counters = [c[alive] for c in counters]
        hit, place = np.nonzero(np.unpackbits(live.view(np.uint8), bitorder="little").reshape(-1, 64))
        yield row[hit], word[hit] * 64 + place


def spanning_links(prints: np.ndarray, ends: np.ndarray, radius: int) -> tuple:
    """Links that join what ``close_pairs`` joins, at most one per fingerprint."""
    label = np.arange(len(prints))
    for a, b in close_pairs(prints, ends, radius):
        while True:
            low = np.minimum(label[a], label[b])
            if (low == label[a]).all() and (low == label[b]).all():
                break
            for side in (label[a], label[b], a, b):
                np.minimum.at(label, side, low)
            label = label[label]
    while (label[label] != label).any():
        label = label[label]
    moved = np.flatnonzero(label != np.arange(len(prints)))
    return prints[moved], prints[label[moved]]


def _link_sets(rows: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links within each run of equal ``set`` values."""
    sets, prints = rows["set"].to_numpy(), rows["print"].to_numpy().view(np.uint64)
    last = np.append(np.flatnonzero(sets[1:] != sets[:-1]), len(sets) - 1) + 1
    ends = np.repeat(last, np.diff(last, prepend=0))
    a, b = spanning_links(prints, ends, radius)
    return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``-``b`` that connect all fingerprints (column ``print``, distinct) within
    ``radius`` bits of each other, directly or through others."""
    blocks = radius + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in pair)
             for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("print", F.posexplode(F.array(
        *[F.col("print").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "agreed"))
    large = (keyed.groupBy("mask", "agreed").count().filter(F.col("count") > SET_SIZE)
             .select("mask", "agreed", F.ceil(F.col("count") / SET_SIZE).alias("parts")))
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    meets = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit("")))
                      .otherwise(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                                             lambda k: F.concat_ws("-", F.least(k, part),
                                                                   F.greatest(k, part)))))
    sets = (keyed.join(large, ["mask", "agreed"], "left")
            .select("print", "mask", "agreed", meets.alias("meets"))
            .select("print", F.xxhash64("mask", "agreed", "meets").alias("set"))
            .repartition("set").sortWithinPartitions("set"))
    return sets.mapInPandas(lambda batches: map(lambda rows: _link_sets(rows, radius),
                                                whole_groups(batches, "set")), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked; ``component_id`` is
    the smallest ``doc_id`` that links lead to. A null or wordless text has fingerprint zero and is
    linked like any other. Rows that repeat a ``doc_id`` each get a row; a null ``doc_id`` is never
    the smallest unless its component has no other.
    """
    prints = materialize(fingerprints(docs, shingle))
    least = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("least")))
    components = connected_components(link_fingerprints(least.select("print"), radius))
    roots = materialize(least.join(components.withColumnRenamed("node", "print"), "print", "left")
                        .select("print", "least", F.coalesce("component", "print").alias("root")))
    smallest = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = materialize(roots.join(materialize(smallest), "root").select("print", "component_id"))
    return prints.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document, by three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """The documents without those that a document with a smaller ``doc_id`` is linked to. Rows
    with one ``doc_id`` stay or go together; rows without one stay."""
    found = near_duplicates(docs, shingle, radius)
    extra = free_name(docs, "extra_id")
    gone = found.filter("doc_id <> component_id").select(F.col("doc_id").alias(extra)).distinct()
    return docs.join(gone, docs["doc_id"] == gone[extra], "left_anti")
