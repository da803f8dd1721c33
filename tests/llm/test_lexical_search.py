import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from kwaal.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, k=10):
    found = [(i, Counter(_terms(t))) for i, t in docs]
    n = sum(1 for _, c in found if c)
    total = sum(c.total() for _, c in found)
    df = Counter(t for _, c in found for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(_terms(text))
    out = set()
    for item, terms in wanted.items():
        scores = []
        for doc, c in found:
            m = 10 + 90 * c.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms
                if c[t]
            )
            if score > 0:
                scores.append((-score, doc is None, doc))
        out |= {(item, r + 1, doc, -s) for r, (s, _, doc) in enumerate(sorted(scores)[:k])}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)] + ["É", "é", "ÀB", "x_y", "a-b", "it's", " "]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    docs = [(i, text(rng.choice([0, 1, 5, 40, 200]))) for i in range(400)]
    docs += [(1000 + i, docs[7][1] or "w1") for i in range(60)] + [(5, "w1 w2"), (None, "w3 W3"), (2000, None), (2001, "w1 " * 300_000)]
    items = [(i, text(rng.choice([1, 8, 30]))) for i in range(40)] + [(40, None), (41, ""), (42, "only-here?"), (3, "w9 w9")]
    return docs, items + [items[0]] + [(None, "w2 É")]


def test_ranking_equals_plain_scoring(spark, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 200)  # several blocks of items
    monkeypatch.setattr(lexical_search, "CELLS", 1 << 14)  # several pieces of a batch
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows[0]], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame(rows[1], "item_id long, text string")
    got = [(r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in lexical_search.best_documents(docs, items).collect()]
    assert len(got) == len(set(got)) and set(got) == _plain(*rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.best_documents(docs.limit(0), items).collect() == []
    assert lexical_search.best_documents(docs, items.limit(0)).collect() == []
    assert lexical_search.best_documents(docs.selectExpr("doc_id", "'' as text"), items).collect() == []


def test_shared_terms_are_added_up_once():
    items = [[0, 1, 2, 3, 4 + i] for i in range(20)]
    sums = lexical_search.share_sums(items, 24)
    assert sum(map(len, sums.rounds)) == 3 and all(len(left) == 2 for left in sums.items)
    terms = np.arange(48).reshape(24, 2)
    assert (sums.totals(terms) == [terms[item].sum(axis=0) for item in items]).all()
