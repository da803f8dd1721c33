import math

import numpy as np
import pytest

from kwaal.llm import vector_search as vs


def _plain(rows, every, k):
    ok = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (i, v) in enumerate(ok):
        if i % every == 0:
            others = sorted((-sum(a * b for a, b in zip(v, w)), j) for m, (j, w) in enumerate(ok) if m != n)
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(others[:k])]
    return sorted(out)


@pytest.mark.parametrize("n", [0, 1, 3, 900])
def test_same_as_brute_force(spark, monkeypatch, n):
    monkeypatch.setattr(vs, "LEAF_ROWS", 16)
    monkeypatch.setattr(vs, "TREE_ROWS", 128)
    monkeypatch.setattr(vs, "QUERY_BLOCK", 64)
    rng = np.random.default_rng(n)
    rows = [(i, rng.normal(0, 0.2, 6).tolist(), 1) for i in range(n)]
    if n > 3:
        rows += [(i, rows[7][1], 1) for i in range(1000, 1300)]  # one vector many times
        rows += [rows[10], rows[10], (20, rows[3][1], 1), (30, None, 1), (40, [None] * 6, 1), (None, rows[0][1], 1)]
        rows += [(50, [math.nan] * 6, 1), (60, [math.inf] * 6, 1), (70, [], 1), (80, [0.5, -0.5], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    assert sorted(map(tuple, vs.nearest_embeddings(table, every=10).collect())) == _plain(rows, 10, 5)
