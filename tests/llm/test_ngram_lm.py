import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kwaal.llm import ngram_lm
from kwaal.llm.elias_fano import EliasFano


@pytest.mark.parametrize("n,top", [(0, 1), (1, 5), (5, 3), (1000, 10**6), (5000, 300), (20000, 2**57), (3000, 2**64 - 1)])
def test_elias_fano_round_trip_and_search(n, top):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, top, n, dtype=np.uint64))
    coded = EliasFano.encode(values)
    assert (coded.get(np.arange(n)) == values).all()
    wanted = np.concatenate([values, rng.integers(0, top, 500, dtype=np.uint64), np.array([0, top], np.uint64)])
    at = coded.find(wanted)
    assert ((at >= 0) == np.isin(wanted, values)).all()
    assert (values[at[at >= 0]] == wanted[at >= 0]).all()


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    rows = []
    for i in range(300):
        words = []
        while len(words) < rng.choice([1, 30, 200]):
            words += rng.choice([["The", "cat", "sat"], ["a", "dog,", "ran"], [f"w{rng.randrange(900)}"]])
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(words), 0.0))
    rows += [(1000, None, 0.0), (1001, "", 0.0), (1002, "the cat\u00a0sat \u00c9T\u00c9", 0.0), (None, "a dog,", 0.0), (7, "x " * 30_000, 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double")


@pytest.mark.parametrize("shard_chars", [1 << 25, 5000])
def test_counts_are_exact_and_the_model_predicts_better(docs, monkeypatch, shard_chars):
    monkeypatch.setattr(ngram_lm, "SHARD_CHARS", shard_chars)
    tokens = lambda text: [w.decode() for w in (text or "").encode().lower().split()] + [None]
    is_out = lambda i: zlib.crc32(str("" if i is None else i).encode()) % 7 == 2
    rows = docs.collect()
    seen = Counter(t for r in rows if not is_out(r["doc_id"]) for t in tokens(r["text"]))
    n, v = seen.total(), len(seen)
    scored = ngram_lm.language_model_scores(docs).collect()
    for got, row in zip(scored, rows, strict=True):
        mine = tokens(row["text"])
        assert (got["held_out"], got["n_tokens"], got["train_tokens"]) == (is_out(row["doc_id"]), len(mine), n)
        assert got["n_known"] == sum(t in seen for t in mine)
        assert got["base_score"] == pytest.approx(sum(math.log10((seen[t] + 1) / (n + v + 1)) for t in mine), rel=1e-9)
    out = [r for r in scored if r["held_out"]]
    assert sum(r["score"] for r in out) > 0.9 * sum(r["base_score"] for r in out)


def test_shares_after_a_word_and_its_back_off_sum_to_one():
    words = np.sort(np.random.default_rng(1).integers(0, 1 << 63, 50, dtype=np.uint64))
    pairs = np.concatenate([(words[3] >> np.uint64(32) << np.uint64(32)) | np.arange(1, 9, dtype=np.uint64)])
    counts = np.array([1, 2, 3, 40, 1, 500, 6, 7])
    shard = ngram_lm.Shard.build(words, np.ones(50, np.int64), pairs, counts)
    count, weight, low, end = shard.entries(words[3:4])
    shares = shard.successor_shares(*(np.repeat(x, 8).astype(np.int64) for x in (low, end)), pairs << np.uint64(32))
    assert shares.argmax() == 5 and (shares > 0).all()
    assert shares.sum() + weight[0] == pytest.approx(1, abs=0.02)


def test_a_phrase_seen_once_is_known(spark):
    texts = ["the quartz heron sleeps", *(f"the w{i} x{i} y{i}" for i in range(200))]
    model = ngram_lm.train_ngram_model(spark.createDataFrame([(t,) for t in texts], "text string"))
    seen, mixed = (r["score"] for r in model.score(pa.array(["quartz heron", "quartz x7"])).to_pylist())
    assert seen > mixed + 0.3


def test_empty_table(docs):
    assert ngram_lm.language_model_scores(docs.limit(0)).collect() == []
    only_out = ngram_lm.language_model_scores(docs.where("doc_id = 1001")).collect()
    assert len(only_out) == 1 and only_out[0]["n_tokens"] == 1
