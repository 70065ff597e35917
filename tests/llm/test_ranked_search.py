"""Ranked search against scoring every document, on made-up words."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerlink.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    asked = {}
    for item, text in items:
        if text is not None:
            asked.setdefault(item, set()).update(terms(text))
    for item, words in asked.items():
        scores = []
        for doc_id, c in counted:
            norm = 50 + 50 * sum(c.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * norm)) for w in words if c[w])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1):
            yield item, rank, doc_id, -score


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdé1", k=rng.randint(1, 4))) for _ in range(150)]
    draw = lambda n: " ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(150)], k=n))
    docs = [(i, draw(rng.randint(1, 120))) for i in range(700)]
    docs += [(i, docs[0][1]) for i in range(700, 780)]  # ties
    docs += [(780, None), (781, ""), (782, "--\x7f\x00"), (None, docs[0][1]), (5, draw(9)), (783, "Abc" * 50_000 + " " + draw(50_000))]
    items = [(i, draw(20).upper()) for i in range(12)] + [(0, draw(3)), (None, draw(5)), (50, None), (51, "?"), (52, "zzz")]
    return docs, items


@pytest.mark.parametrize("block", [64, 16_384])
def test_best_documents_equal_all_scores(spark, rows, block):
    docs, items = rows
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(2)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    found = ranked_search.best_documents(table, asked, k=20, block=block).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, found), key=key) == sorted(plain(docs, items, 20), key=key)


def test_items_looked_up_in_several_passes(spark, rows, monkeypatch):
    docs, items = rows[0][:100], rows[1][:12]
    monkeypatch.setattr(ranked_search, "ITEM_CHARS", 200)
    found = ranked_search.best_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert sorted(map(tuple, found.collect())) == sorted(plain(docs, items, 5))


def test_empty_tables_give_no_results(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), items).isEmpty()
    assert ranked_search.best_documents(docs, items.limit(0)).isEmpty()
