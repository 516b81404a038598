"""Language-model scores against plain computations on small texts made up here."""

import math
from collections import Counter

import pytest

pytest.importorskip("occurlab.llm")

from pyspark.sql import functions as F

from occurlab.llm import language_model

SCHEMA = "doc_id long, text string, run string, trains string"
TEXTS = ["The cat sat on the mat.", "the cat ate the rat", None, "", "a", "\n \t", "Über den Wäldern 水 🙂", "the dog sat",
         "zzzzzzzzzzzzzzzzzzzz", "the cat sat on the hat", "the cat sat on the hat", "Quite unlike anything else: 0123456789"]
HELD_OUT = {3, 7, 8, 9}


def plain_score(text, training, order=5):
    """Byte by byte, from the longest context to the shortest, with escapes and exclusion."""
    after = {}
    for known in training:
        padded = b"\xff" * order + known + b"\xff"
        for i in range(order, len(padded)):
            for length in range(order + 1):
                after.setdefault(padded[i - length:i], Counter())[padded[i]] += 1
    padded, total = b"\xff" * order + text + b"\xff", 0.0
    for i in range(order, len(padded)):
        chance, excluded = 1.0, set()
        for length in range(order, -1, -1):
            counts = {b: n for b, n in after.get(padded[i - length:i], {}).items() if b not in excluded}
            if not counts:
                continue
            room = sum(counts.values())
            if padded[i] in counts:
                chance *= (counts[padded[i]] - 0.5) / room
                break
            chance *= len(counts) / 2 / room
            excluded |= set(counts)
        else:
            chance /= 256 - len(excluded)
        total += math.log10(chance)
    return total


@pytest.mark.parametrize("held", [0, 20, 10 ** 6])
def test_scores_equal_a_plain_computation_whatever_tasks_hold(spark, monkeypatch, held):
    monkeypatch.setattr(language_model, "RUNS_AT_ONCE", 50)
    monkeypatch.setattr(language_model, "PORTION", 16)
    ids = [*range(len(TEXTS) - 1), 9]  # the last row repeats an id
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in zip(ids, TEXTS)], SCHEMA)
    rows = language_model.score_texts(docs, ~F.col("doc_id").isin(*HELD_OUT), held, held).collect()
    assert sorted(r.doc_id for r in rows) == sorted(ids)
    texts = {i: (t or "").encode().lower() for i, t in zip(ids, TEXTS)}
    texts[9] = TEXTS[9].encode().lower()
    training = [(t or "").encode().lower() for i, t in zip(ids, TEXTS) if i not in HELD_OUT]
    words = Counter(w for t in training for w in [*t.split(), None])
    size = sum(words.values()) + len(words) + 1
    for row in rows:
        text = TEXTS[-1].encode().lower() if row.doc_id == 9 and row.n_tokens == 6 else texts[row.doc_id]
        tokens = [*text.split(), None]
        assert row.n_tokens == len(tokens) and row.train_tokens == sum(words.values())
        assert row.n_known == sum(w in words for w in tokens)
        assert row.base_score == pytest.approx(sum(math.log10((words[w] + 1) / size) for w in tokens))
        assert row.score == pytest.approx(plain_score(text, training), rel=1e-9)


def test_chances_of_all_bytes_add_up_to_one():
    import numpy as np

    contexts = [0x616263646500, 0xFFFFFFFFFF00, 0x7A7A7A7A7A00]
    (runs, _, n), = language_model.text_runs([b"abcdefabcdeg abcdef"])
    every = np.union1d(runs, [c + b for c in contexts for b in range(256)])
    counts = np.zeros(len(every), np.int64)
    counts[np.searchsorted(every, runs)] = n
    chance = 10 ** language_model.byte_costs(every, counts, language_model._summed(runs & 0xFFFFFF, n))
    for context in contexts:
        assert chance[every >> 8 == context >> 8].sum() == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ab", "", "")], SCHEMA)
    row, = language_model.score_texts(docs, F.lit(False)).collect()
    assert row.train_tokens == 0 and row.score == pytest.approx(3 * math.log10(1 / 256))
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
