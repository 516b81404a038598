"""Best-fit packing of documents into fixed-length token sequences, certified by lower bounds.

A document longer than a sequence is cut into full sequences and one shorter first piece; all
other documents stay whole. Pieces are dealt into groups, each group is packed by best-fit
decreasing, and a lower bound on its number of sequences (the largest that a family of
dual-feasible functions gives) certifies the result. Groups that use more than their bound send
the documents of their least filled sequences to each other, and those are packed again in fewer,
mixed groups, until the bounds are met or one group is left.

Where documents have a ``position`` in an intended order, groups are consecutive stretches of it, and
sequence ids rise with the position of the piece that opens each sequence.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurlab.llm.common import map_rows, read_table
from occurlab.session import materialize

LENGTH = 1024
END = 2
GROUP_PIECES = 50_000
MEMO_WORDS = 1_000_000
SPECIAL = {"<|endoftext|>": 50256}
# The tokenizer's own first split of a text, and runs of white space that span our simpler one.
FIRST_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
               r"|\s+(?!\S)|\s+")
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNEVEN_SPACE = re.compile(f"[{_SPACE}][{_SPACE}]|[^\\S \n]")


class WordEncoder:
    """Token ids of texts as little-endian 32-bit bytes, with a bounded memory of words.

    Where single spaces and line ends separate words, the tokenizer treats each word, with the
    space or line end before it, on its own, so its ids can be remembered. Other texts are encoded
    as a whole.
    """

    def __init__(self, ranks: str):
        pairs = (line.split() for line in ranks.splitlines())
        self._encoding = tiktoken.Encoding(
            "byte_bpe_50k", pat_str=FIRST_SPLIT, special_tokens=SPECIAL,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        ids = (self._encoding.encode(text, allowed_special="all") if "<|" in text else
               self._encoding.encode_ordinary(text))
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        begun = "\n" + text  # gives the first word a line end too; its id is cut off again
        if UNEVEN_SPACE.search(begun):
            return self._ids(text)
        words, known = begun.replace("\n", " \n").split(" ")[1:], self._known
        try:
            return b"".join(map(known.__getitem__, words))[4:]
        except KeyError:
            if len(known) > MEMO_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self._ids(word if word.startswith("\n") else " " + word)
            return b"".join(map(known.__getitem__, words))[4:]


@lru_cache(maxsize=1)
def encoder_of(ranks: str) -> WordEncoder:
    """The encoder of a vocabulary. A Python worker that runs several tasks keeps it, and with it the
    words it remembers."""
    return WordEncoder(ranks)


def read_ranks(folder: str | None = None) -> str:
    """The byte-level vocabulary, as ranks, of ``folder`` (default: environment TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
              encoding="ascii") as file:
        return file.read()


def cut(ids: bytes, length: int = LENGTH) -> list[tuple[int, int, int, int]]:
    """Pieces (number, start, length, CRC-32 of the ids) of one document's ids."""
    n = len(ids) // 4
    first = n % length or length
    bounds = [0, *range(first, n + 1, length)]
    return [(k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
            for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]


def token_pieces(docs: DataFrame, ranks: str, length: int = LENGTH) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length, ids_crc32. The end id follows each
    document, so an empty or null text is one piece of length 1. A ``position`` is passed on."""
    keys = ["doc_id", *(["position"] if "position" in docs.columns else [])]
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    end = np.array([END], "<u4").tobytes()

    def pieces(rows: pd.DataFrame) -> pd.DataFrame:
        encoder = encoder_of(shared.value)
        found = [(*key, *piece) for *key, text in zip(*(rows[k] for k in keys), rows["text"])
                 for piece in cut(encoder.encode(text or "") + end, length)]
        return pd.DataFrame(found, columns=[*keys, "piece", "start", "length", "ids_crc32"])

    types = ", ".join(f"{k} {docs.schema[k].dataType.simpleString()}" for k in keys)
    return map_rows(docs.select(*keys, "text"), pieces,
                    f"{types}, piece int, start long, length long, ids_crc32 long")


def lower_bound(sizes: np.ndarray, length: int = LENGTH) -> int:
    """The least number of sequences that pieces of ``sizes`` can need, as far as two families of
    dual-feasible functions show it: one drops small pieces and rounds up large ones, the other
    rounds pieces to k-ths of a sequence."""
    counts = np.bincount(sizes, minlength=length + 1).astype(np.int64)
    x = np.arange(length + 1)
    best = -(-int(counts @ x) // length)
    present = np.flatnonzero(counts)
    for small in present[present <= length // 2]:
        value = np.where(x > length - small, length, np.where(x < small, 0, x))
        best = max(best, -(-int(counts @ value) // length))
    for k in range(1, 33):
        # In units of 1 / (k * length); a piece of exactly j / (k + 1) keeps its size.
        value = np.where((k + 1) * x % length == 0, k * x, (k + 1) * x // length * length)
        best = max(best, -(-int(counts @ value) // (k * length)))
    return best


def best_fit(sizes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, int]:
    """Best-fit decreasing: the sequence and the offset of every piece, and the sequence count."""
    order = np.argsort(-sizes, kind="stable")
    with_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r is set while some sequence has exactly r tokens of room
    bins, offsets, count = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), 0
    for piece, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = length, count, count + 1
        bins[piece], offsets[piece] = chosen, length - room
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << room - size
    return bins, offsets, count


def pack_group(group: pd.DataFrame, length: int = LENGTH) -> pd.DataFrame:
    """Pack one group. ``again`` marks pieces to exchange: those of the least filled sequences of
    a group that needs more sequences than its bound, or whose last one isn't full."""
    sizes = group["length"].to_numpy()
    bins, offsets, count = best_fit(sizes, length)
    filled = np.bincount(bins, weights=sizes, minlength=count)
    gap = count - lower_bound(sizes, length)
    # Exchange twice as many sequences as the gap, and the one that is always left over.
    loose = np.zeros(count, bool)
    loose[np.argsort(filled, kind="stable")[:2 * gap + 1]] = True
    loose &= filled < length
    return group.assign(bin=bins, offset=offsets, again=loose[bins])


def number_in_order(packed: DataFrame) -> DataFrame:
    """``packed`` with a ``sequence_id`` that rises with the position of each sequence's first piece."""
    packed = materialize(packed)
    # Range partitions keep their order, so these ids rise over all of them.
    numbers = materialize(
        packed.filter("offset = 0").select("position", "piece", "sequence")
        .repartitionByRange("position", "piece", "sequence")
        .sortWithinPartitions("position", "piece", "sequence")
        .select("sequence", F.monotonically_increasing_id().alias("sequence_id")))
    return packed.join(numbers, "sequence")


def pack_pieces(pieces: DataFrame, length: int = LENGTH, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with ``sequence_id`` and ``offset``. Full-length
    pieces have a sequence each; the rest are packed in groups of about ``group_pieces``. With a column
    ``position``, groups and sequence ids follow it; it isn't part of the result."""
    ordered = "position" in pieces.columns
    full = pieces.filter(F.col("length") == length)
    open_pieces = pieces.filter(F.col("length") < length)
    columns = pieces.columns
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    # Full pieces count down from -1; the others hold turn, group and place in the group.
    done = [full.select(*columns, (-1 - F.monotonically_increasing_id()).alias("sequence"),
                        F.lit(0).cast("long").alias("offset"))]
    left, turn, groups = open_pieces.count(), 0, None
    end = pieces.agg(F.max("position")).first()[0] if ordered and left else 0
    while left:
        # Stretches of the order must grow with each turn, or the same pieces would meet again.
        most = max(1, groups - 1) if ordered and groups else left
        groups = min(-(-left // group_pieces), most)
        group = (F.floor(F.col("position") / F.lit((end + 1) / groups)) if ordered else
                 F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)))
        dealt = open_pieces.withColumn("group", group)
        packed = materialize(dealt.groupBy("group").applyInPandas(
            lambda group: pack_group(group, length),
            f"{fields}, group long, bin long, offset long, again boolean"))
        last = groups == 1
        settled = packed if last else packed.filter("not again")
        done.append(settled.select(*columns, (F.lit(turn * 2 ** 56) + F.col("group") * F.lit(2 ** 28) + F.col("bin"))
                                   .alias("sequence"), "offset"))
        if last:
            break
        open_pieces = packed.filter("again").select(*columns)
        left, turn = open_pieces.count(), turn + 1
    whole = done[0]
    for part in done[1:]:
        whole = whole.unionByName(part)
    if ordered:
        return number_in_order(whole).select(*[c for c in columns if c != "position"], "sequence_id", "offset")
    return whole.select(*columns, F.col("sequence").alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, length: int = LENGTH, tokenizer_folder: str | None = None) -> DataFrame:
    """Every piece of every document with its place: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. Null texts count as empty; repeated rows are packed each. The order of a
    column ``position``, if there is one, survives in sequence_id."""
    pieces = materialize(token_pieces(docs, read_ranks(tokenizer_folder), length))
    return pack_pieces(pieces, length)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
