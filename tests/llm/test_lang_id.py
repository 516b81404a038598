"""Language identification: sums over segmentations against plain ones, and whole tables made up here."""

import math
import os

import numpy as np
import pytest

pytest.importorskip("occurlab.llm")

from occurlab.llm import lang_id

ENGLISH = "the river rose slowly through the night and covered the lower field where three horses stood waiting"
GERMAN = "der Fluss stieg langsam durch die Nacht und bedeckte das untere Feld auf dem drei Pferde standen"
RUSSIAN = "река медленно поднималась всю ночь и залила нижнее поле где стояли три лошади"


def all_segmentations(word, chance):
    if not word:
        return 1.0
    return sum(chance[word[:k]] * all_segmentations(word[k:], chance)
               for k in range(1, len(word) + 1) if word[:k] in chance)


def test_word_chance_sums_every_segmentation():
    rng = np.random.default_rng(0)
    pieces = sorted({b"a", b"b", b"c", b"ab", b"bc", b"abc", b"cab", b"abcabcabcabcabc"})
    chances = rng.dirichlet(np.ones(len(pieces)), 2).T
    words = [b"a", b"abc", b"cabbac", b"abcabcabcabcabcab"]
    found, lengths = lang_id.Lattice(pieces).pieces_ending(words)
    reach = lang_id.forward(found, np.vstack([chances, np.zeros(2)]))[lengths, np.arange(len(words))]
    for word, row in zip(words, reach):
        for language in range(2):
            assert row[language] == pytest.approx(all_segmentations(word, dict(zip(pieces, chances[:, language]))))


def test_the_whole_vocabulary_takes_part():
    pieces = lang_id.read_pieces(os.environ["TOKENIZER_DIR"])
    assert max(map(len, pieces)) > 24 and len(pieces) > 30_000
    assert {bytes([b]) for b in range(256)} < set(pieces)


def test_words_are_letters_cut_between_characters():
    assert lang_id.text_words("½ ² 10 m² Ⅷ __ x1y") == ["m", "x", "y"]
    for word in ("a" * 200, "щ" * 99, "a" + "水" * 77, "ab"):
        parts = lang_id.cut_word(word)
        assert "".join(p.decode() for p in parts) == word and max(map(len, parts)) <= lang_id.WORD_BYTES


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, lang_pred string, score string"
    labelled = [(i, text, lang, "?", "?") for i, (text, lang) in enumerate(
        [(ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru"), (ENGLISH, None), (None, "en"), ("", "de")] * 3)]
    asked = [None, "", " \n", "½ ² 12", "the horses stood in the field", "die Pferde standen auf dem Feld",
             "лошади стояли на поле", "the river " * 50_000, "the river", "the river"]
    docs = spark.createDataFrame([(min(i, 8), t, None, "?", "?") for i, t in enumerate(asked)], schema)
    rows = sorted(lang_id.identify(docs, spark.createDataFrame(labelled, schema)).collect())
    assert [r.lang_pred for r in rows] == ["und"] * 4 + ["en", "de", "ru", "en", "en", "en"]
    assert all(r.score == 0 for r in rows[:4]) and all(0.5 < r.score <= 1 for r in rows[4:])
    unlabelled = lang_id.identify(docs, docs).collect()
    assert {(r.lang_pred, r.score) for r in unlabelled} == {("und", 0.0)}
    assert lang_id.identify(docs.limit(0), docs).count() == 0


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [r for r in lang_id.document_languages(spark, folder).collect() if r.held_out and langs[r.doc_id]]
    assert len(rows) > 50 and np.mean([r.lang_pred == langs[r.doc_id] for r in rows]) > 0.97
    assert not any(math.isnan(r.score) for r in rows)
