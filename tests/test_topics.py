"""Topics: the laws of a fitted factorisation, checked with plain matrices on small invented texts."""

import numpy as np

from occurlab.operators import topics
from occurlab.operators.topics import learn_topics, non_negative_fit


def best_error(counts, topics):
    """Squared error of the best non-negative mixtures, and these mixtures."""
    mixtures = non_negative_fit(topics @ topics.T, counts @ topics.T)
    return ((counts - mixtures @ topics) ** 2).sum(), mixtures


def test_fit_meets_the_conditions_of_a_minimum():
    rng = np.random.default_rng(0)
    topics, counts = rng.random((5, 30)), rng.random((50, 30))
    gram, products = topics @ topics.T, counts @ topics.T
    x = non_negative_fit(gram, products)
    slope = x @ gram - products
    assert (x >= 0).all() and slope.min() > -1e-8 and np.abs(slope * x).max() < 1e-8


def test_topics_separate_groups_of_words(spark):
    rng = np.random.default_rng(1)
    groups = [["wing", "spar", "rivet"], ["fuel", "tank", "pump", "line"], ["ice", "snow", "frost"]]
    texts = [[str(w) for g in rng.choice(3, rng.integers(1, 3), replace=False) for w in rng.choice(groups[g], 5)]
             for _ in range(150)] + [["once"], [], ["twice"], ["twice", "fuel"]]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, words array<string>")
    rows = learn_topics(docs, "words", ["id"], topics=3).collect()
    words = sorted({w for g in groups for w in g})
    topics = np.zeros((3, len(words)))
    for row in rows:
        topics[row.topic, words.index(row.word)] = row.weight  # rare words would fail here
    assert np.allclose(topics.sum(axis=1), 1) and min(r.weight for r in rows) > 0
    heavy = {frozenset(w for w, weight in zip(words, topic) if weight > 0.05) for topic in topics}
    assert heavy == set(map(frozenset, groups))

    counts = np.array([[text.count(w) for w in words] for text in texts], float)
    error, mixtures = best_error(counts, topics)
    anew = non_negative_fit(mixtures.T @ mixtures, counts.T @ mixtures).T
    assert error - ((counts - mixtures @ anew) ** 2).sum() < 0.01 * error
    assert all(best_error(counts, np.delete(topics, i, axis=0))[0] > error for i in range(3))

    for topic in range(3):
        own = [(-r.weight, r.word) for r in sorted(rows, key=lambda r: r["rank"]) if r.topic == topic]
        assert own == sorted(own)
    again = learn_topics(docs.repartition(5), "words", ["id"], topics=3).collect()
    assert [(r.topic, r.word) for r in sorted(again)] == [(r.topic, r.word) for r in sorted(rows)]


def test_texts_without_common_words_have_no_topics(spark):
    docs = spark.createDataFrame([(1, ["a"]), (2, []), (3, None)], "id int, words array<string>")
    assert learn_topics(docs, "words", ["id"]).count() == 0


def test_rounds_read_counts_that_stay_dealt_out_by_document(spark, monkeypatch):
    plans, write = [], topics.materialize
    monkeypatch.setattr(topics, "materialize", lambda df: plans.append(df._jdf.queryExecution().toString()) or write(df))
    docs = spark.createDataFrame([(i, ["wing", "ice"] if i % 2 else ["fuel", "tank"]) for i in range(8)],
                                 "id int, words array<string>")
    found = topics.learn_topics(docs, "words", ["id"], 2).collect()
    assert {(r.topic, r.word) for r in found if r.weight > 0.4} in (
        {(0, "wing"), (0, "ice"), (1, "fuel"), (1, "tank")}, {(1, "wing"), (1, "ice"), (0, "fuel"), (0, "tank")})
    assert sum("InMemoryRelation" in plan for plan in plans) >= 2
