"""Score texts with a byte model: prediction by partial matching, trained on the corpus.

A context of up to ``ORDER`` bytes predicts the next byte from what followed it in the training texts;
a byte it has not seen costs an escape, to which each different byte seen gives half a count, and the next shorter context predicts among the bytes not excluded so far. The last resort is
equal odds for all bytes left. Byte 255, which no text contains, marks both ends of a text, so texts of
all lengths share one probability.

The cost of a byte depends only on itself and the ``ORDER`` bytes before it. Each such run that occurs
anywhere is counted once and gets its cost from all contexts of the corpus, however rare, so the model
grows with its texts. Runs with the same last three context bytes are worked out together; shorter
contexts are few and held by every task. To score texts, tasks hold the costs of the most frequent
runs, and a join looks up the others.

As a yardstick, texts also get a score from single-word frequencies, looked up in the same two ways.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occurlab.llm.common import fold, map_rows, read_table
from occurlab.session import materialize

ORDER = 5
SHARED_ORDER = 2  # contexts up to this length are held by every task that works out costs
RUNS_AT_ONCE = 200_000  # aimed at in one group of runs
HELD_RUNS = 1_000_000
HELD_WORDS = 100_000
PORTION = 1 << 21  # bytes of text turned into runs at once
HELD_COUNTS = 300_000  # a task passes its counts on when it holds more
EDGE = 255
END_WORD = b""  # no word is empty, so this one can stand for the end of a text


def folded(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case; null counts as empty."""
    return (text or "").encode().lower()


def text_runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of ORDER + 1 bytes as numbers (earliest byte highest), one for each byte of each text and
    one for its end: distinct runs of a text, the text's index and how often it has the run. Portions are
    of bounded size, and sorted by run."""
    edge = bytes([EDGE])
    pieces, owners, size = [], [], 0
    for owner, text in enumerate(texts):
        padded = edge * ORDER + text + edge
        for begin in range(0, len(text) + 1, PORTION):
            pieces.append(padded[begin:begin + PORTION + ORDER])
            owners.append(owner)
            size += len(pieces[-1])
            if size >= PORTION or len(pieces) == 1 << 16:
                yield _piece_runs(pieces, np.array(owners))
                pieces, owners, size = [], [], 0
    if pieces:
        yield _piece_runs(pieces, np.array(owners))


def _piece_runs(pieces: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    joined = np.frombuffer(b"".join(pieces), np.uint8)
    # A run takes 48 bits; the piece's number in the other 16 lets one sort order both.
    runs = np.zeros(len(joined) - ORDER, np.uint64)
    for k in range(ORDER + 1):
        runs <<= np.uint64(8)
        runs |= joined[k:len(joined) - ORDER + k]
    runs <<= np.uint64(16)
    runs |= np.repeat(np.arange(len(pieces), dtype=np.uint64), lengths)[:len(runs)]
    across = np.cumsum(lengths)[:-1, None] - np.arange(1, ORDER + 1)  # these reach into the next piece
    runs = np.delete(runs, across.ravel())
    runs.sort()
    heads = _first_of_equals(runs)
    times = np.diff(heads, append=len(runs))
    runs = runs[heads]
    return (runs >> np.uint64(16)).astype(np.int64), owners[(runs & np.uint64(0xFFFF)).astype(np.int64)], times


def _first_of_equals(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.array([], int)


def _summed(runs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run once, in order, with the sum of its counts."""
    order = np.argsort(runs, kind="stable")
    runs = runs[order]
    heads = _first_of_equals(runs)
    return runs[heads], np.add.reduceat(n[order], heads) if len(heads) else n


def _find(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands in ``ordered``, and whether it is there at all."""
    if not len(ordered):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return at, ordered[at] == wanted


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``kind`` (0 word, 1 byte run), ``word``, ``run`` and ``n``, the count in texts whose ``trains`` is
    true. Runs of the other texts are listed too, with a count of 0 if training lacks them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter = Counter()
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            texts = [folded(t) for t in batch["text"]]
            trains = batch["trains"].to_numpy(np.int64)
            for text in compress(texts, trains):
                words.update(text.split())
                words[END_WORD] += 1
                if len(words) > HELD_COUNTS:
                    yield words_table(words)
                    words.clear()
            for runs, owners, times in text_runs(texts):
                heads = _first_of_equals(runs)
                found.append((runs[heads], np.add.reduceat(times * trains[owners], heads)))
                if sum(len(runs) for runs, _ in found) > 4 * HELD_COUNTS:
                    found = [_summed(*map(np.concatenate, zip(*found)))]
                    if len(found[0][0]) > 2 * HELD_COUNTS:
                        yield runs_table(*found.pop())
        yield words_table(words)
        if found:
            yield runs_table(*_summed(*map(np.concatenate, zip(*found))))

    def runs_table(runs: np.ndarray, n: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"kind": 1, "word": None, "run": runs, "n": n})

    def words_table(words: Counter) -> pd.DataFrame:
        return pd.DataFrame({"kind": 0, "word": list(words.keys()), "run": 0,
                             "n": np.fromiter(words.values(), np.int64, len(words))})

    parts = docs.select("text", "trains").mapInPandas(count, "kind int, word binary, run long, n long")
    return materialize(parts.groupBy("kind", "word", "run").agg(F.sum("n").alias("n")))


def byte_costs(runs: np.ndarray, n: np.ndarray, short: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 probability of each run's last byte after the bytes before it.

    ``runs`` are distinct and in order, with their training counts ``n``; wherever they hold a context
    longer than ``SHARED_ORDER``, they hold all runs with it. ``short`` has the last SHARED_ORDER + 1
    bytes of all runs in training, with their counts. What a context has seen, its shorter forms have
    seen too, so a context excludes exactly its own bytes from the next shorter one.
    """
    def last(numbers: np.ndarray, size: int) -> np.ndarray:
        return numbers & (1 << 8 * size) - 1

    trained = n > 0
    seen = [_summed(last(source, length + 1), counts) for length in range(ORDER + 1)
            for source, counts in [short if length <= SHARED_ORDER else (runs[trained], n[trained])]]
    chance, open_runs = np.ones(len(runs)), np.ones(len(runs), bool)
    excluded, excluded_kinds = np.zeros((2, len(runs)), np.int64)
    for length in range(ORDER, -1, -1):
        keys, counts = seen[length]
        if not len(keys):
            continue
        heads = _first_of_equals(keys >> 8)
        kinds = np.diff(heads, append=len(keys))
        context, known = _find(keys[heads] >> 8, last(runs >> 8, length))
        total = np.where(known, np.add.reduceat(counts, heads)[context], 0) - excluded
        escapes = np.where(known, kinds[context], 0) - excluded_kinds
        at, predicted = _find(keys, last(runs, length + 1))
        share = np.where(predicted, counts[at] - 0.5, escapes / 2) / np.maximum(total, 1)
        chance *= np.where(open_runs & (total > 0), share, 1)
        open_runs &= ~predicted
        if length:
            shorter, shorter_counts = seen[length - 1]
            taken = np.add.reduceat(shorter_counts[np.searchsorted(shorter, last(keys, length))], heads)
            excluded = np.where(known, taken[context], 0)
            excluded_kinds = np.where(known, kinds[context], 0)
    return np.log10(np.where(open_runs, chance / (256 - len(seen[0][0])), chance))


def run_costs(counts: DataFrame) -> DataFrame:
    """``run``, ``n`` and ``cost`` of every run in ``counts``. A group has at most 2^24 runs for each
    ending of three context bytes in it, whatever the size of the corpus."""
    runs = counts.filter("kind = 1").select("run", "n")
    tail = (1 << 8 * (SHARED_ORDER + 1)) - 1
    short = (runs.filter("n > 0").groupBy(F.expr(f"run & {tail}L").alias("run"))
             .agg(F.sum("n").alias("n")).toArrow())
    shared = counts.sparkSession.sparkContext.broadcast(
        (short["run"].to_numpy(), short["n"].to_numpy()))
    groups = runs.count() // RUNS_AT_ONCE + 1

    def work_out(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("run")
        own, n = rows["run"].to_numpy(), rows["n"].to_numpy()
        return pd.DataFrame({"run": own, "n": n, "cost": byte_costs(own, n, shared.value)})

    ending = F.xxhash64(F.expr(f"shiftright(run, 8) & {tail}L"))
    return materialize(runs.groupBy(F.pmod(ending, F.lit(groups))).applyInPandas(
        work_out, "run long, n long, cost double"))


def count_level(column: str) -> Column:
    """Counts on a scale of sixteen steps per doubling."""
    return F.floor(16 * F.log2(column))


def level_of_most(counts: DataFrame, column: str, most: int) -> int:
    """The lowest level from which on at most ``most`` rows have a count, from a histogram."""
    sizes = counts.groupBy(count_level(column).alias("level")).count().collect()
    total, lowest = 0, 1 << 20
    for level, size in sorted(map(tuple, sizes), reverse=True):
        total += size
        if total > most:
            break
        lowest = level
    return lowest


def score_texts(docs: DataFrame, trains: Column, held_words: int = HELD_WORDS,
                held_runs: int = HELD_RUNS) -> DataFrame:
    """``docs`` must have ``doc_id`` and ``text``; the model learns from rows where ``trains`` is true.
    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score, one row for each of ``docs``,
    repeated ids included. Null texts count as empty. Without training texts all bytes are equally likely.
    ``held_words`` and ``held_runs`` bound what a task holds and don't change the result."""
    docs = docs.select("doc_id", "text", F.coalesce(trains, F.lit(False)).alias("trains"))
    counts = corpus_counts(docs)
    words = counts.filter("kind = 0").select("word", "n")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    costs = run_costs(counts)
    word_level = level_of_most(words, "n", held_words)
    run_level = level_of_most(costs.filter("n > 0"), "n", held_runs)
    common_words = words.filter(count_level("n") >= word_level).toArrow()
    common_runs = costs.filter((F.col("n") > 0) & (count_level("n") >= run_level)).select("run", "cost").toArrow()
    order = np.argsort(common_runs["run"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast((
        dict(zip(common_words["word"].to_pylist(), common_words["n"].to_pylist())),
        common_runs["run"].to_numpy()[order], common_runs["cost"].to_numpy()[order]))
    all_held = len(common_words) == kinds
    unseen = float(-np.log10(total + kinds + 1))

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        held, held_runs, held_costs = shared.value
        texts = [folded(t) for t in rows["text"]]
        out = []
        for doc_id, text in zip(rows["doc_id"], texts):
            tokens = [*text.split(), END_WORD]
            found = np.array([held.get(t, 0) for t in tokens])
            out.append((doc_id, len(tokens), int(np.count_nonzero(found)),
                        float(np.log10(found + 1.0).sum()) + len(tokens) * unseen,
                        [] if all_held else [t for t, n in zip(tokens, found.tolist()) if not n]))
        scores, rare = np.zeros(len(texts)), []
        for runs, owners, times in text_runs(texts):
            at, known = _find(held_runs, runs)
            scores += np.bincount(owners[known], held_costs[at[known]] * times[known], len(texts))
            rare.append((owners[~known], runs[~known], times[~known]))
        owners, runs, times = map(np.concatenate, zip(*rare)) if rare else np.zeros((3, 0), np.int64)
        order = np.argsort(owners, kind="stable")
        cuts = np.searchsorted(owners[order], np.arange(1, len(texts)))
        return pd.DataFrame(out, columns=["doc_id", "n_tokens", "n_known", "base_score", "rare_words"]).assign(
            score=scores, rare_runs=np.split(runs[order], cuts)[:len(texts)],
            times=np.split(times[order], cuts)[:len(texts)])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = materialize(map_rows(
        docs.select("doc_id", "text"), score, f"doc_id {id_type}, n_tokens long, n_known long, "
        "base_score double, rare_words array<binary>, score double, rare_runs array<long>, times array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    # What joins add for the words and runs that tasks don't hold.
    from_words = (scored.select("row", F.explode("rare_words").alias("word"))
                  .join(words.filter(count_level("n") < word_level), "word")
                  .select("row", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base"), F.lit(0.0).alias("cost")))
    from_runs = (scored.select("row", F.explode(F.arrays_zip("rare_runs", "times")).alias("rare"))
                 .select("row", F.col("rare.rare_runs").alias("run"), "rare.times")
                 .join(costs.filter((F.col("n") == 0) | (count_level("n") < run_level)), "run")
                 .select("row", F.lit(0), F.lit(0.0), F.col("cost") * F.col("times")))
    added = from_words.union(from_runs).groupBy("row").agg(
        *(F.sum(c).alias(c) for c in ("known", "base", "cost")))
    return scored.select("row", "doc_id", "n_tokens", "n_known", "base_score", "score").join(added, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("cost", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Scores of every document; the texts of one fold take no part in training."""
    scored = score_texts(read_table(spark, data_dir, "documents"), fold("doc_id", folds) != held_out)
    return scored.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")
