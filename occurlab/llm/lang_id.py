"""Language identification by unigram pieces, with every way to segment a word taken into account.

The pieces are those of a fixed public vocabulary. Each language has a probability for every piece,
and the probability of a word is the sum, over all its segmentations into pieces, of the product of
their probabilities; a forward pass over the word's bytes computes it. Expectation maximisation fits
the piece probabilities to the words of a bounded sample of labelled texts (``SAMPLE_DOCS`` per
language). Scoring covers every word of every text.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurlab.llm.common import fold, map_rows, read_table

SAMPLE_DOCS = 1500
ROUNDS = 4
WORD_BYTES = 48  # longer runs of letters are cut between characters; segmentations don't cross a cut
MEMO_WORDS = 300_000
WORDS_AT_ONCE = 4000
UNKNOWN = "und"
LETTERS = re.compile(r"[^\W\d_]+")  # and number signs such as "½", which text_words takes out
_BASE, _MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1  # odd, so that powers never vanish


def read_pieces(folder: str | None = None) -> list[bytes]:
    """Pieces of the multilingual byte-level vocabulary in ``folder`` (default: environment
    TOKENIZER_DIR): those that can occur in a word, in lower case, with all single bytes."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        found = {base64.b64decode(line.split()[0]).strip() for line in file}
    pieces = {bytes([b]) for b in range(256)}
    for piece in found - {b""}:
        try:
            text = piece.decode()
        except UnicodeDecodeError:  # begins or ends inside a character
            pieces.add(piece.lower())
        else:
            if text.isalpha():
                pieces.add(text.lower().encode())
    return sorted(pieces)


class Lattice:
    """Finds the pieces in words by rolling hashes, for many words at once."""

    def __init__(self, pieces: list[bytes]):
        self.size = len(pieces)
        self._longest = max(map(len, pieces))
        hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        self._order = np.argsort(hashes)
        self._hashes = hashes[self._order]
        # Most strings aren't pieces; their top bits show it without a search.
        self._possible = np.zeros(1 << 20, bool)
        self._possible[hashes >> np.uint64(44)] = True

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * _BASE + byte + 1) & _MASK
        return value

    def pieces_ending(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """``found[length - 1, end - 1, word]``: the piece of that length ending there, or ``size``
        where there is none; and the words' lengths."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        longest = int(lengths.max(initial=1))
        text = np.frombuffer(b"".join(w.ljust(longest, b"\0") for w in words), np.uint8)
        text = text.reshape(len(words), longest).T.astype(np.uint64) + np.uint64(1)
        found = np.full((min(self._longest, longest), longest, len(words)), self.size, np.int32)
        value, power = np.zeros_like(text), 1
        for length in range(1, len(found) + 1):
            # Hash of the last ``length`` bytes, from that of one byte less.
            value = value[(1 if length > 1 else 0):] + text[:longest - length + 1] * np.uint64(power)
            power = power * _BASE & _MASK
            some = np.nonzero(self._possible[value >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self._hashes, value[some]), self.size - 1)
            found[length - 1, length - 1:][some] = np.where(
                self._hashes[place] == value[some], self._order[place], self.size)
        return found, lengths


def forward(found: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """``reach[end, word, language]``: probability summed over all segmentations up to ``end``.
    ``chances[piece, language]`` ends with a row of zeros for "no piece"."""
    reach = np.zeros((found.shape[1] + 1, found.shape[2], chances.shape[1]))
    reach[0] = 1
    for end in range(1, len(reach)):
        for length in range(1, min(end, len(found)) + 1):
            piece = found[length - 1, end - 1]
            some = np.flatnonzero(piece != len(chances) - 1)
            reach[end, some] += reach[end - length, some] * chances[piece[some]]
    return reach


def fit_pieces(lattice: Lattice, words: list[bytes], counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Piece probabilities of one language from its words and their counts."""
    chance = np.append(np.full(lattice.size, 1 / lattice.size), 0)
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    portions = []
    for begin in range(0, len(order), WORDS_AT_ONCE):
        some = order[begin:begin + WORDS_AT_ONCE]
        portions.append((lattice.pieces_ending([words[i] for i in some]), counts[some]))
    for _ in range(rounds):
        expected = np.full(lattice.size + 1, 0.01)  # leaves every piece possible
        for (found, lengths), n in portions:
            reach = forward(found, chance[:, None])[:, :, 0]
            onward = np.zeros_like(reach)
            onward[lengths, np.arange(len(lengths))] = n / reach[lengths, np.arange(len(lengths))]
            for end in range(len(reach) - 1, 0, -1):
                for length in range(1, min(end, len(found)) + 1):
                    piece = found[length - 1, end - 1]
                    step = onward[end] * chance[piece]
                    expected += np.bincount(piece, step * reach[end - length], len(expected))
                    onward[end - length] += step
        expected[-1] = 0
        chance = expected / expected.sum()
    return chance


def text_words(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    words = LETTERS.findall((text or "").lower())
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


def cut_word(word: str) -> list[bytes]:
    raw = word.encode()
    parts, begin = [], 0
    while len(raw) - begin > WORD_BYTES:
        end = begin + WORD_BYTES
        while raw[end] & 0xC0 == 0x80:  # inside a character
            end -= 1
        parts.append(raw[begin:end])
        begin = end
    return [*parts, raw[begin:]]


def sample_words(labelled: DataFrame, sample_docs: int) -> DataFrame:
    """Words and counts per language over about ``sample_docs`` texts of each."""
    sizes = labelled.groupBy("lang").count()
    picked = labelled.join(F.broadcast(sizes), "lang").filter(
        F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 20))
        < F.lit(sample_docs) * float(1 << 20) / F.col("count"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        words = Counter((lang, word) for lang, text in zip(rows["lang"], rows["text"])
                        for word in text_words(text))
        return pd.DataFrame([(*key, n) for key, n in words.items()], columns=["lang", "word", "n"])

    return (map_rows(picked.select("lang", "text"), count, "lang string, word string, n long")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


class LanguageModel:
    """Log probability of words in each language, with a bounded memory of words."""

    def __init__(self, pieces: list[bytes], chances: np.ndarray):
        self._lattice, self._chances = Lattice(pieces), chances
        self._rows: dict[str, int] = {}
        self._table = np.zeros((0, chances.shape[1]))

    def _learn(self, words: list[str]) -> None:
        if len(self._rows) > MEMO_WORDS:
            self._rows, self._table = {}, self._table[:0]
        # Sorted, so that words of about one length share a lattice.
        new = sorted((w for w in set(words) if w not in self._rows), key=len)
        for begin in range(0, len(new), WORDS_AT_ONCE):
            some = new[begin:begin + WORDS_AT_ONCE]
            parts = [cut_word(w) for w in some]
            found, lengths = self._lattice.pieces_ending([p for part in parts for p in part])
            score = np.log(forward(found, self._chances)[lengths, np.arange(len(lengths))])
            first = np.cumsum([0, *map(len, parts)])[:-1]
            self._rows.update(zip(some, range(len(self._table), len(self._table) + len(some))))
            self._table = np.concatenate([self._table, np.add.reduceat(score, first)])

    def score(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Log probabilities of each text, None for texts without a letter."""
        out = []
        for begin in range(0, len(texts), 500):
            some = [text_words(t) for t in texts[begin:begin + 500]]
            words = list(chain.from_iterable(some))
            self._learn(words)
            rows = np.fromiter(map(self._rows.__getitem__, words), np.int64, len(words))
            ends = np.cumsum([len(w) for w in some])
            out += [self._table[rows[end - len(w):end]].sum(axis=0) if w else None
                    for w, end in zip(some, ends.tolist())]
        return out


def identify(docs: DataFrame, labelled: DataFrame, sample_docs: int = SAMPLE_DOCS,
             vocabulary_folder: str | None = None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the language's share of the probability, with equal
    odds beforehand) of every row. ``labelled`` has doc_id, text and lang; rows without lang don't
    count. Texts that are null or have no letter get ``und`` and score 0, as does everything when
    nothing is labelled."""
    pieces = read_pieces(vocabulary_folder)

    def fit(key: tuple, words: pd.DataFrame) -> pd.DataFrame:
        parts = Counter()
        for word, n in zip(words["word"], words["n"]):
            for part in cut_word(word):
                parts[part] += n
        chance = fit_pieces(Lattice(pieces), list(parts), np.array(list(parts.values()), float))
        return pd.DataFrame({"lang": [key[0]], "chance": [chance]})

    fitted = (sample_words(labelled.filter("lang is not null"), sample_docs)
              .groupBy("lang").applyInPandas(fit, "lang string, chance array<double>")
              .toArrow().to_pandas().sort_values("lang"))
    names = fitted["lang"].tolist()
    shared = docs.sparkSession.sparkContext.broadcast(
        (pieces, np.stack([np.asarray(c) for c in fitted["chance"]], axis=1) if names else None))
    model = []

    def predict(rows: pd.DataFrame) -> pd.DataFrame:
        if names and not model:
            model.append(LanguageModel(*shared.value))
        found = []
        for score in model[0].score(rows["text"].tolist()) if names else [None] * len(rows):
            if score is None:
                found.append((UNKNOWN, 0.0))
            else:
                best = int(score.argmax())
                found.append((names[best], float(1 / np.exp(score - score[best]).sum())))
        out = pd.DataFrame(found, columns=["lang_pred", "score"])
        return out.assign(doc_id=rows["doc_id"].to_numpy())[["doc_id", "lang_pred", "score"]]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_rows(docs.select("doc_id", "text"), predict,
                    f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str, folds: int = 4, held_out: int = 2) -> DataFrame:
    """The language of every document; one fold takes no part in training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify(docs, docs.filter(fold("doc_id", folds) != held_out))
    return found.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "lang_pred", "score")
