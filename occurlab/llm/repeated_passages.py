"""Passages that repeat across documents: find every repeat and keep only the earliest one.

Texts fall into lines and, within them, into units: a unit ends with a line, after punctuation, where a
capitalised phrase starts and, if it is still long, at words chosen by their own hash. A pasted passage
is therefore cut alike wherever it lies, even without any punctuation. Units and short whole lines are
normalised and hashed, equal digests are brought together over all documents, and the occurrence with
the smallest document id and offset stays. Of the other occurrences go whole lines of at least
``LINE_WORDS`` words, and runs of units without a gap of at least ``min_words`` words, so phrases that
documents share by chance stay. Removed spans carry original offsets.

Rows that share a ``doc_id`` count as one document; rows without one neither lose text nor make
others lose it. Null and empty texts have no units.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurlab.llm.common import free_name, map_rows, read_table, whole_groups
from occurlab.session import materialize

MIN_WORDS = 25
LINE_WORDS = 6
LONG_UNIT = 20  # words from which on a unit is cut at chosen words, one in eight
# Each run of white space is looked at once, where it begins, so long runs take linear time.
UNIT_END = re.compile(r"(?<!\s)(?:[^\S\n]*+\n\s*+|(?<=[,;:.!?])\s++|\s++(?=[A-ZÀ-ÖØ-Þ][^A-ZÀ-ÖØ-Þ]))")
WORD = re.compile(r"\S+")
SPAN_COLUMNS = "start long, end long, n_words long, kept_doc_id {0}, kept_start long"


def digest(words: list[str]) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(words))


def units(text: str) -> list[tuple[int, int, int, int]]:
    """Units of a text: start and end in code points, words, and digest of the words in lower
    case."""
    found, start = [], 0
    for end, after in [*(m.span() for m in UNIT_END.finditer(text)), (len(text), len(text))]:
        words = text[start:end].lower().split()
        if len(words) > LONG_UNIT:
            found += chosen_cuts(text, start, end, words)
        elif words:
            found.append((start, end, len(words), digest(words)))
        start = after
    return found


def chosen_cuts(text: str, start: int, end: int, words: list[str]) -> list[tuple[int, int, int, int]]:
    """The units of a long stretch: each ends after a word whose hash is divisible by eight."""
    places = [m.span() for m in WORD.finditer(text, start, end)]
    if len(places) != len(words):  # lower case can hold other white space; such rare stretches stay whole
        return [(start, end, len(words), digest(words))]
    cuts = [k for k, word in enumerate(words, 1) if k == len(words) or xxhash.xxh3_64_intdigest(word) % 8 == 0]
    return [(places[a][0], places[b - 1][1], b - a, digest(words[a:b])) for a, b in zip([0, *cuts], cuts)]


def whole_lines(text: str, own: list[tuple[int, int, int, int]], most: int) -> list[tuple[int, int, int, int, int, int]]:
    """Lines of ``LINE_WORDS`` to ``most`` words: first unit, start, end, words, digest and last unit.
    Longer ones are found by their units alone."""
    found, first = [], 0
    for k, (start, end, *_) in enumerate(own):
        if k + 1 == len(own) or text.find("\n", end, own[k + 1][0]) >= 0:
            words = sum(unit[2] for unit in own[first:k + 1])
            if LINE_WORDS <= words < most:
                line = ["\n", *(str(unit[3]) for unit in own[first:k + 1])]
                found.append((first, own[first][0], end, words, digest(line), k))
            first = k + 1
    return found


def document_units(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All units, and all short lines with the number of their ``last`` unit (-1 for units)."""

    def of(rows: pd.DataFrame) -> pd.DataFrame:
        ids, parts = [], []
        for doc_id, text in zip(rows["doc_id"], rows["text"]):
            own = units(text or "")
            lines = whole_lines(text or "", own, min_words)
            parts += [(k, *unit, 0) for k, unit in enumerate(own)]
            parts += [(*line[:5], line[5] + 1) for line in lines]
            ids += [doc_id] * (len(own) + len(lines))
        table = np.array(parts, np.uint64).reshape(-1, 6).view(np.int64)
        return pd.DataFrame({"doc_id": pd.Series(ids, dtype=rows["doc_id"].dtype), "unit": table[:, 0],
                             "start": table[:, 1], "end": table[:, 2],
                             "words": table[:, 3], "digest": table[:, 4], "last": table[:, 5] - 1})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text").filter("doc_id is not null"), of,
                    f"doc_id {id_type}, unit int, start int, end int, words int, digest long, last int")


def _spans(repeats: pd.DataFrame, min_words: int) -> pd.DataFrame:
    """Join neighbouring repeated units, sorted by document and unit, into spans. All units of a
    repeated line are repeated themselves, so lines only mark the units that go in any case."""
    code = repeats["doc_id"].ne(repeats["doc_id"].shift()).cumsum().to_numpy(np.int64) << 32
    is_line = repeats["last"].to_numpy() >= 0
    units, place = repeats[~is_line].reset_index(drop=True), (code + repeats["unit"].to_numpy())[~is_line]
    marks = np.zeros(len(units) + 1, np.int64)
    lines = repeats[is_line]
    np.add.at(marks, np.searchsorted(place, code[is_line] + lines["unit"].to_numpy()), 1)
    np.add.at(marks, np.searchsorted(place, code[is_line] + lines["last"].to_numpy(), side="right"), -1)
    goes = np.cumsum(marks)[:-1] > 0
    if len(units):
        heads, words = _runs(place, units)
        goes |= np.repeat(words >= min_words, np.diff(heads, append=len(units)))
    units, place = units[goes].reset_index(drop=True), place[goes]
    if not len(units):
        return units.assign(n_words=0)[["doc_id", "start", "end", "n_words", "kept_doc_id", "kept_start"]]
    heads, words = _runs(place, units)
    last = np.append(heads[1:], len(units)) - 1
    first = units.iloc[heads].reset_index(drop=True)
    return first[["doc_id", "start"]].assign(end=units["end"].to_numpy()[last], n_words=words,
                                             kept_doc_id=first["kept_doc_id"], kept_start=first["kept_start"])


def _runs(place: np.ndarray, units: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of units without a gap begin, and their words. A unit listed twice (rows that share a
    doc_id) counts once."""
    step = np.diff(place, prepend=place[0] - 2)
    heads = np.flatnonzero(step > 1)
    return heads, np.add.reduceat(np.where(step == 0, 0, units["words"]), heads)


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The spans to remove: doc_id, start, end (code points, end exclusive), n_words, and where
    the kept occurrence of the span's first unit is (kept_doc_id, kept_start)."""
    found = materialize(document_units(docs, min_words))
    kept = materialize(
        found.groupBy("digest", "words").agg(F.min(F.struct("doc_id", "start")).alias("kept"),
                                             F.count("*").alias("times"))
        .filter("times > 1").select("digest", "words", F.col("kept.doc_id").alias("kept_doc_id"),
                                    F.col("kept.start").alias("kept_start")))
    repeats = (found.join(kept, ["digest", "words"])
               .filter("doc_id <> kept_doc_id or start <> kept_start")
               .select("doc_id", "unit", "start", "end", "words", "last", "kept_doc_id", "kept_start")
               .repartition("doc_id").sortWithinPartitions("doc_id", "unit"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return repeats.mapInPandas(lambda batches: map(lambda units: _spans(units, min_words),
                                                   whole_groups(batches, "doc_id")),
                               f"doc_id {id_type}, " + SPAN_COLUMNS.format(id_type))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the repeated spans; ``n_chars`` follows the new text. A document that only
    repeats others keeps its row, with an empty text."""
    spans_name, id_name = free_name(docs, "spans"), free_name(docs, "spans_doc_id")
    spans = (repeated_spans(docs, min_words).groupBy(F.col("doc_id").alias(id_name))
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(spans_name)))
    text = F.col("text")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col(f"{spans_name}.end"))
    starts = F.concat(F.col(f"{spans_name}.start"), F.array(F.length(text).cast("long")))
    left = F.concat_ws("", F.zip_with(ends, starts, lambda end, start: F.substring(
        text, (end + 1).cast("int"), (start - end).cast("int"))))
    changed = {"text": F.when(F.col(spans_name).isNull(), text).otherwise(left)}
    out = docs.join(spans, docs["doc_id"] == spans[id_name], "left").withColumns(changed)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(spans_name).isNull(), F.col("n_chars")).otherwise(
            F.length("text").cast(docs.schema["n_chars"].dataType)))
    return out.select(*docs.columns)


def repeated_document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every removed span of ``documents``, one row each; documents without repeats have none."""
    return repeated_spans(read_table(spark, data_dir, "documents"))
