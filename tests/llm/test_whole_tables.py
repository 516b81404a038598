"""Whole results on the test tables against plain computations and held-out labels."""

import os
import zlib

import numpy as np
import pytest
import xxhash

pytest.importorskip("occurlab.llm")

from occurlab.llm import quality_classifier, simhash, vector_search


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = np.array([xxhash.xxh64_intdigest(s, seed=42) for s in shingles], np.uint64)
    return sum(1 << bit for bit in range(64)
               if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))


def test_near_duplicate_components_equal_all_comparisons(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").toPandas().sort_values("doc_id")
    prints = np.array([plain_fingerprint(t) for t in docs["text"]], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    component, before = docs["doc_id"].to_numpy(), None
    while before is None or (component != before).any():
        before = component
        component = np.where(near, before[None, :], before.max()).min(axis=1)
    found = simhash.document_components(spark, folder).toPandas().sort_values("doc_id")
    assert found["doc_id"].tolist() == docs["doc_id"].tolist()
    assert found["fingerprint"].tolist() == [f"{p:016x}" for p in prints.tolist()]
    assert found["component_id"].tolist() == component.tolist()


def test_nearest_vectors_equal_a_full_sort(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").toPandas().sort_values("vec_id")
    ids = rows["vec_id"].to_numpy()
    whole = np.floor(64 * np.stack(rows["embedding"]).astype(float)).astype(np.int64)
    found = vector_search.nearest_embeddings(spark, folder).toPandas().sort_values(["query_id", "rank"])
    expected = []
    for query in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:20]
        expected += [(ids[query], rank, ids[i], scores[i]) for rank, i in enumerate(order, 1)]
    assert list(found[["query_id", "rank", "vec_id", "score"]].itertuples(index=False, name=None)) == expected


def test_quality_of_held_out_documents(spark, folder):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = quality_classifier.document_quality_scores(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    judged = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert len(judged) > 50 and np.mean(judged) > 0.95
