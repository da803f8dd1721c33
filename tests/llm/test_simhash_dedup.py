import numpy as np
import pytest
import xxhash

from kwaal.llm import simhash_dedup as sd
from kwaal.llm.components import connected_components

SCHEMA = "doc_id long, text string, id long, point string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().decode().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points, max_bits):
    group = list(range(len(points)))
    for _ in points:
        for i, a in enumerate(points):
            group[i] = min(group[j] for j, b in enumerate(points) if (a ^ b).bit_count() <= max_bits)
    return group


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one two", "a b c", "a b c a b c a b c a", "Ärger mit Ümlauten " * 9])
def test_fingerprint_matches_the_plain_rule(text):
    assert sd.fingerprint(text and text.encode()) % (1 << 64) == plain_fingerprint(text)


def test_tree_links_find_the_same_groups_as_all_pairs(monkeypatch):
    monkeypatch.setattr(sd, "DIRECT", 16)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    noise = sum(np.uint64(1) << rng.integers(0, 64, (40, 8), dtype=np.uint64) for _ in range(2))
    points = np.unique((centres[:, None] ^ noise).ravel())
    group = {int(p): int(p) for p in points}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a, b in sd.near_links(points, 2):
        for x, y in zip(a.tolist(), b.tolist()):
            x, y = sorted((root(x), root(y)))
            group[y] = x
    want = plain_groups(points.tolist(), 2)
    assert [root(int(p)) for p in points] == [int(points[g]) for g in want]


def test_shards_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(sd, "SHARD_ROWS", 32)
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 62, 60, dtype=np.int64)
    points = sorted({int(c) ^ (1 << int(b)) for c in centres for b in rng.integers(0, 62, 6)})
    df = spark.createDataFrame([(p,) for p in points], "p long")
    links = sd.near_fingerprints(df)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    want = plain_groups(points, 2)
    assert [roots.get(p, p) for p in points] == [points[g] for g in want]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 140)] + [(100, 100), (101, 100)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 140)}}


def test_groups_with_nulls_repeats_and_clashing_columns(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long), (3, long), (9, long.replace("w7 ", "v7 ")), (4, None), (2, ""), (7, "lone text here"), (7, "lone text here"), (None, long)]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    got = {(r["doc_id"], r["component_id"]) for r in sd.near_duplicate_groups(docs).collect()}
    assert got == {(5, 3), (3, 3), (9, 3), (None, 3), (4, 2), (2, 2), (7, 7)}
    kept = sd.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, (r["text"] or "")[:4]) for r in kept.collect()) == [(0, "w0 w"), (2, ""), (7, "lone")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert sd.near_duplicate_groups(docs).collect() == []
    assert sd.keep_one_of_each_group(docs).collect() == []
