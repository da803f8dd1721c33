import pytest
from pyspark.sql import functions as F

from kwaal.llm import source_mixing
from kwaal.llm.source_mixing import mix_sources, source_mix_report, taken_documents

SCHEMA = "doc_id long, text string, source string, size string, queue string, run int"


def _targets(sizes):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        level = left / sum(weight[s] for s in open_) if open_ else 0
        over = [s for s in open_ if level * weight[s] > 2 * sizes[s] or not sizes[s]]
        if not over:
            return {s: full.get(s, level * weight[s]) for s in order}
        full |= {s: 2 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for source, n in (("é", 40), ("b", 200), ("a", 30), (None, 25), ("Z", 60), ("", 10)):
        rows += [(len(rows) + i, " ".join(["w"] * (1 + i * 7 % 23)), source, "x", None, i) for i in range(n)]
    rows += [(5000, None, "none", None, None, 0), (5001, " \t", "none", None, None, 0), rows[3], (None, "a b", "b", None, None, 0)]
    return spark.createDataFrame(rows, SCHEMA)


def _fair_order(rows):
    """Sources' words when copies are taken one after the other by finish time, until the budget is spent."""
    queues = {}
    for r in sorted(rows, key=lambda r: (r["key"], r["size"])):
        if r["size"]:
            queues.setdefault(r["source"], []).append(r)
    copies = []
    for source, queue in queues.items():
        end = 0
        for copy in range(2):
            for r in queue:
                end += r["size"]
                copies.append((end / r["target"], r["key"], "" if source is None else "=" + source, source, r["size"]))
    left, taken = int(1.5 * sum(r["size"] for r in rows)), {}
    for *_, source, size in sorted(copies, key=lambda c: c[:3]):
        taken[source] = taken.get(source, 0) + min(size, left)
        left -= min(size, left)
    return taken


@pytest.mark.parametrize("run_rows", [source_mixing.RUN_ROWS, 50])
def test_documents_are_taken_by_finish_time_until_the_budget_is_spent(docs, monkeypatch, run_rows):
    monkeypatch.setattr(source_mixing, "RUN_ROWS", run_rows)
    key = F.xxhash64("doc.doc_id", "doc.text").alias("key")
    rows = mix_sources(docs).select("doc.source", key, "size", "target", "taken").collect()
    got = {}
    for r in rows:
        got[r["source"]] = got.get(r["source"], 0) + r["taken"]
    assert {s: n for s, n in got.items() if n} == _fair_order(rows)


def test_sources_come_within_a_document_of_their_targets(docs):
    rows = mix_sources(docs).select("doc.source", "size", "source_size", "target", "taken").collect()
    assert len(rows) == docs.count()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    want = _targets(sizes)
    for r in rows:
        assert r["target"] == pytest.approx(want[r["source"]]) and r["source_size"] == sizes[r["source"]]
    assert sum(taken.values()) == int(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - t) <= 23 for s, t in want.items())  # the longest document has 23 words


def test_reruns_agree_however_rows_are_spread(docs):
    first = sorted(map(str, source_mix_report(docs).collect()))
    assert first == sorted(map(str, source_mix_report(docs.repartition(7)).collect()))


def test_taken_documents_hold_the_words_and_keep_the_shares_all_along(docs):
    mixed = taken_documents(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    report = mix_sources(docs).select("doc.source", "target", "taken").collect()
    words = sum(len(r["text"].split()) for r in rows)
    assert words == sum(r["taken"] for r in report)
    half, seen, b = words / 2, 0, 0
    for r in rows:
        if seen < half:
            seen += len(r["text"].split())
            b += len(r["text"].split()) * (r["source"] == "b")
    assert b / seen == pytest.approx(sum(r["taken"] for r in report if r["source"] == "b") / words, abs=0.05)


def test_empty_table(docs):
    assert source_mix_report(docs.limit(0)).collect() == []
    assert taken_documents(docs.where("source = 'none'")).collect() == []
