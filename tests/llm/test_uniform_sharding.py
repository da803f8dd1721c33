import binascii
from collections import Counter

import numpy as np

from kwaal.llm import uniform_sharding as sharding


def test_shards_are_whole_even_and_gapless(spark):
    rows = [(i, "é" * (i % 5) if i % 7 else None, "s") for i in range(1003)] + [(5, "same", "x")] * 400 + [(None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(7)
    got = sharding.uniform_shards(docs, 10, seed=3, block_rows=40).collect()
    assert Counter(tuple(r["doc"]) for r in got) == Counter(rows)
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(10))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {140, 141}


def test_report_of_few_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "né"), (2, None)], "doc_id long, text string")
    got = sorted(map(tuple, sharding.shard_report(docs).collect()))
    assert [r[:4] for r in got] == [(1, 11, binascii.crc32("né".encode()), "rows"), (2, 8, 0, "rows")]
    assert [r[4:] for r in got] in ([(0, 0, None), (1, 0, None)], [(1, 0, None), (0, 0, None)])
    assert sharding.shard_report(docs.limit(0)).collect() == []


def test_counts_add_up_and_follow_the_uniform_shuffle():
    parts, blocks = np.array([3, 0, 5, 4]), np.array([4, 4, 4])
    drawn = np.array([[sharding.partition_counts(p, parts, blocks, seed) for p in range(4)] for seed in range(4000)])
    assert (drawn.sum(axis=2) == parts).all() and (drawn.sum(axis=1) == blocks).all()
    shuffled = []
    rng = np.random.default_rng(1)
    for _ in range(4000):  # the same counts from shuffles of all rows
        labels = np.repeat(np.arange(4), parts)
        rng.shuffle(labels)
        shuffled.append([np.bincount(labels[i : i + 4], minlength=4) for i in (0, 4, 8)])
    shuffled = np.array(shuffled).transpose(0, 2, 1)
    assert np.abs(drawn.mean(axis=0) - shuffled.mean(axis=0)).max() < 0.08
    assert np.abs(drawn.var(axis=0) - shuffled.var(axis=0)).max() < 0.08


def test_all_places_are_equally_likely(spark):
    docs = spark.range(12, numPartitions=3).withColumnRenamed("id", "doc_id")
    seen = np.zeros((12, 12))
    for seed in range(24):
        for r in sharding.uniform_shards(docs, 3, seed, block_rows=2).collect():
            seen[r["doc"]["doc_id"], r["shard"] * 4 + r["slot"]] += 1
    assert ((seen - 2) ** 2 / 2).sum() < 180  # chi-square with 121 degrees of freedom


def test_counts_beyond_a_billion_rows_stay_exact():
    blocks = np.array([2 * 10**9, 5, 3 * 10**9, 0])
    counts = sharding.draw_counts(blocks, 10**9, np.random.default_rng(0))
    assert counts.sum() == 10**9 and (counts <= blocks).all() and abs(counts[0] - 4e8) < 1e5
    assert (sharding.draw_counts(blocks, int(blocks.sum()), np.random.default_rng(0)) == blocks).all()
