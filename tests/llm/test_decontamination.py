import random
import re

from kwaal.llm import decontamination as dc


def _shingles(text, n=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _tables(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 5, 8, 20, 70])))) for i in range(40)]
    items += [(40, None), (41, ""), (42, items[5][1]), (None, "w1 w2 w3 w4 w5"), (43, "a " * 50)]
    docs = []
    for i in range(120):
        text = rng.choices(words, k=rng.choice([0, 3, 200, 4000]))
        item = (items[rng.randrange(40)][1]).split()
        for _ in range(rng.choice([0, 0, 1, 6])):  # change some words of the item
            item[rng.randrange(len(item))] = "changed"
        at = rng.randrange(len(text) + 1)
        docs.append((i, " ".join([*text[:at], *item, *text[at:]]), 7))
    docs += [(200, None, 1), (201, "...", 1), (202, items[3][1].upper(), 1), (202, items[3][1].upper(), 1), (203, "b a a a a a a c", 1)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, item_id int"),
        spark.createDataFrame(items, "item_id long, text string"),
    )


def _plain(docs, items, short_inside):
    out = []
    for d in docs.collect():
        for i in items.where("item_id is not null").collect():
            want = _shingles(i["text"])
            if short_inside and want and len(min(want)) < 5:
                have = _shingles(d["text"], len(min(want)))
            else:
                have = _shingles(d["text"])
            if want and len(want & have) / len(want) >= 0.8 - 1e-9:
                out.append((d["doc_id"], i["item_id"], round(len(want & have) / len(want), 9)))
    return sorted(out)


def test_same_matches_as_brute_force_in_one_and_in_many_blocks(spark, monkeypatch):
    docs, items = _tables(spark)
    want = _plain(docs, items, short_inside=True)
    gone = {d for d, _, _ in _plain(docs, items, short_inside=False)}
    assert len({d for d, _, _ in want}) > 30
    for size in (dc.BLOCK_BYTES, 1500):
        monkeypatch.setattr(dc, "BLOCK_BYTES", size)
        found = dc.contained_items(docs, items).collect()
        assert sorted((r[0], r[1], round(r[2], 9)) for r in found) == want
        clean = dc.without_benchmark_items(docs, items)
        assert clean.columns == docs.columns
        assert sorted(r["doc_id"] for r in clean.collect()) == sorted(r["doc_id"] for r in docs.collect() if r["doc_id"] not in gone)


def test_empty_tables(spark):
    docs, items = _tables(spark)
    assert dc.contained_items(docs.limit(0), items).collect() == []
    assert dc.contained_items(docs, items.limit(0)).collect() == []
    assert dc.without_benchmark_items(docs, items.limit(0)).count() == docs.count()


def test_candidates_come_from_signatures():
    item = " ".join(f"w{i}" for i in range(70))
    index = dc.ItemIndex([1], [item], 5, 0.8)
    assert len(index.signature) < len(index.shingles) / 2
    assert [m[:2] for m in index.matches(dc.pa.array([item, "x " * 9]))] == [(0, 1)]
    index.signature = index.signature[:0]  # without them nothing is looked up
    assert list(index.matches(dc.pa.array([item]))) == []
