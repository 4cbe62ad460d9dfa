"""Ranked search against scores of all documents, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from brewlake.llm import ranked_search
from brewlake.llm.ranked_search import Best, Chunk, search_documents

WORD = re.compile(r"[a-z0-9\x80-\U0010FFFF]+")


def terms(text):
    return Counter(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def best_of_all(docs, queries, k):
    held = [(i, terms(t)) for i, t in docs if i is not None]
    held = [(i, c) for i, c in held if c]
    n, length = len(held), sum(c.total() for _, c in held)
    found = []
    for key, text in queries:
        scores = []
        for i, c in held:
            m = 75 + 25 * c.total() * n // length
            score = 0
            for term, times in terms(text).items():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in d for _, d in held) + 1)))
                score += times * weight * (10**9 * c[term] // (1000 * c[term] + 12 * m))
            if score:
                scores.append((-score, i))
        found += [(key, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("limits", [(1000, 1_000_000), (2, 300)])
def test_best_documents(spark, monkeypatch, limits):
    for name, value in zip(("QUERIES_AT_ONCE", "CHUNK"), limits, strict=True):
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(9)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 60}"
    docs = [(i, " ".join(word() for _ in range(rng.randint(0, 40)))) for i in range(150)]
    docs += [(500, docs[3][1]), (501, docs[3][1]), (7000, None), (7001, " .,! "), (None, "w1 w2"), (7002, "w9 " * 5000), (7003, "W59, w59; Über über")]
    queries = [(i, " ".join(word() for _ in range(rng.randint(1, 12)))) for i in range(6)] + [(90, "w59 w59 Über"), (91, None), (92, "unknown")]
    found = search_documents(
        spark.createDataFrame([(*d, "no", 2) for d in docs], "doc_id long, text string, score string, n int").repartition(3),
        spark.createDataFrame([(*q, "no") for q in [*queries, queries[0]]], "item_id int, text string, score string"), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == best_of_all(docs, queries, 7)


def test_blocks_are_skipped_without_loss():
    rng = np.random.default_rng(1)
    rows = [np.unique(rng.integers(0, 40, rng.integers(1, 15))) for _ in range(3000)]
    terms, offsets = np.concatenate(rows), np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    values = rng.integers(1, 10**9, len(terms))
    chunk = Chunk(np.arange(3000), offsets, terms, values, 40)
    queries = [dict.fromkeys(rng.integers(0, 40, 6).tolist(), 1) for _ in range(20)]
    best = [Best(10) for _ in queries]
    chunk.search(queries, best)
    owner = np.repeat(np.arange(3000), np.diff(offsets))
    for query, found in zip(queries, best, strict=True):
        scores = np.bincount(owner, values * np.isin(terms, list(query)), 3000).astype(np.int64)
        order = np.lexsort((np.arange(3000), -scores))[:10]
        assert found.ids.tolist() == order.tolist() and found.scores.tolist() == scores[order].tolist()


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), queries).collect() == []
    assert search_documents(docs, queries.limit(0)).collect() == []
