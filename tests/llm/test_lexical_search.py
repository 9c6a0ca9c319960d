"""Ranked documents against scores computed word by word."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tarmac.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]


def _expected(docs, items, k):
    counts = [(i, Counter(_words(t))) for i, t in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    df = Counter(w for _, c, _ in counts for w in c)
    n_docs, n_words = len(counts), sum(n for *_, n in counts)
    found = []
    for item, text in items:
        scores = []
        for doc, c, n in counts:
            m = 100 - 25 + 25 * n * n_docs // n_words
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                                for w in _words(text) if w in c), doc is None, doc or 0))
        found += [(item, rank, None if missing else doc, -s) for rank, (s, missing, doc) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("queries_per_pass", [4, 5000])
def test_ranks_and_scores(spark, queries_per_pass):
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in ("ka", "Lo", "mí", "7", "ß") for b in ("n", "R", "ñ", "x2", "")]
    texts = [rng.choice([" ", ", ", "\n", "_"]).join(rng.choices(vocabulary, [1 / (i + 1) for i in range(25)], k=rng.choice([1, 9, 60]))) for _ in range(700)]
    texts += [None, "", "?! --", "kan" * 50_000, "kan " * 50_000] + [texts[3]] * 40
    docs = [(rng.choice([i, i, i, i // 2]), t) for i, t in enumerate(texts)] + [(None, texts[3])]
    items = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(9)] + [(9, texts[3]), (10, None), (11, "unheard"), (12, "Kan kan KAN")]
    found = lexical_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'own' AS score", "'own' AS words").repartition(3),
        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'own' AS doc_id"), k=7, queries_per_pass=queries_per_pass)
    assert sorted(map(tuple, found.collect()), key=str) == _expected(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.rank_documents(docs, items).first()["doc_id"] == 1


@pytest.mark.parametrize("interval", [0, 1, 40])
def test_a_block_finds_the_best_without_scoring_all(monkeypatch, interval):
    monkeypatch.setattr(lexical_search, "SHORT_INTERVAL", interval)
    rng = np.random.default_rng(2)
    impacts = np.where(rng.random((600, 30)) < 0.3, rng.integers(1, 50, (600, 30)) * (1 + 9 * (rng.random((600, 1)) < 0.05)), 0)
    docs, words = impacts.nonzero()
    block = lexical_search.Block(np.arange(600), rng.integers(1, 9, 600), np.bincount(docs, minlength=600), words, impacts[docs, words])
    for _ in range(20):
        query, times = np.unique(rng.integers(0, 30, 4), return_counts=True)
        scores = impacts[:, query] @ times
        best = np.lexsort((np.arange(600), -scores))[:5]
        top, scored = lexical_search.Top(5), []
        offer = top.offer
        monkeypatch.setattr(top, "offer", lambda s, ids, offer=offer, scored=scored: (scored.extend(ids), offer(s, ids)))
        block.search(query, times, top)
        assert top.ids.tolist() == best.tolist() and top.scores.tolist() == scores[best].tolist()
        assert len(set(scored)) == len(scored) < 600
