"""Topic score, sentiment and report checks on small made-up vectors."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from kwaal.operators import mapped_vectors, scoring
from kwaal.operators.reports import seed_vocabulary_check, upsert_reports

REPORT_SCHEMA = "name string, _id string, enabled boolean, type string, mode string, parameters array<string>"


@pytest.fixture()
def vectors(spark):
    rows = [("ziek", [1.0, 0.0]), ("griep", [3.0, 4.0]), ("koorts", [0.0, 1.0]), ("fiets", [-1.0, 0.0])]
    return spark.createDataFrame(rows, "word string, vector array<float>")


@pytest.fixture()
def reports(spark):
    rows = [
        ("r", "rid", True, None, None, ["ziek", "griep"]),
        ("unknown", None, True, "wordvec", None, ["ziek", "Ziek", "Ziek"]),
        ("empty", None, True, None, None, []),
        ("off", None, False, None, None, ["ziek"]),
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


CASES = [
    (1, ["ziek"], "post", 0.662913),
    (2, ["ziek"], "comment", 0.331456),
    (3, ["ziek", "koorts"], "post", 0.967742),
    (4, ["ziek", "ziek", "koorts"], "post", 0.928060),
    (5, ["griep", "xyz"], "post", 0.928078),
    (6, ["fiets"], "post", -0.662913),
    (7, ["ziek", "fiets"], "post", 0.0),
    (8, ["xyz"], "post", 0.0),
    (9, None, "post", 0.0),
]


def _msgs(spark):
    return spark.createDataFrame([c[:3] for c in CASES], "k int, message_words array<string>, type string")


def test_fixture_scores_in_place(spark, vectors, reports):
    snap = scoring.load_topic_snapshot(reports, vectors)
    assert [r.report_id for r in snap.reports] == ["rid"]
    out = {r["k"]: r for r in scoring.score_messages(_msgs(spark), snap, vectors, ["k"]).collect()}
    for k, _, _, want in CASES:
        assert out[k]["score"] == pytest.approx(want, abs=1e-6)
    assert out[5]["scored_words"] == ["griep"]


def test_only_some_vectors_of_a_large_batch_are_held_at_a_time(spark, vectors, reports):
    model = scoring.attach_model(scoring.load_topic_snapshot(reports, vectors), vectors).model
    _, read = scoring._known_words(_msgs(spark), vectors, 2, ["k"], "message_words", model)
    batch = pd.DataFrame({"k": range(5_000), "message_words": [["ziek"] * 10, None] * 2_500})
    pieces = list(read(iter([batch])))
    assert pd.concat(piece for piece, _, _ in pieces).equals(batch)
    assert sum(len(known) for _, _, known in pieces) == 25_000
    assert max(len(known) for _, _, known in pieces) < scoring.PIECE_WORDS + 10


@pytest.fixture(params=["mapped", "shuffle"])
def large_model(request, monkeypatch):
    """Treat any model as too large to broadcast: it lies in many mapped files, or can't be mapped."""
    monkeypatch.setattr(scoring, "IN_PLACE_VOCAB_BYTES", 0)
    monkeypatch.setattr(mapped_vectors, "SHARD_BYTES", 20_000)
    if request.param == "shuffle":
        monkeypatch.setattr(scoring, "map_vectors", lambda *_: None)
    return request.param


def test_large_model_matches_in_place(spark, vectors, reports, large_model):
    snap = scoring.load_topic_snapshot(reports, vectors)
    out = {r["k"]: r["score"] for r in scoring.score_messages(_msgs(spark), snap, vectors, ["k"]).collect()}
    for k, _, _, want in CASES:
        assert out[k] == pytest.approx(want, abs=1e-6)


def test_scores_are_the_same_bits_for_any_model_size_and_partitioning(spark, sf001, monkeypatch):
    vectors = spark.read.parquet(f"{sf001}/vectors.parquet")
    reports = spark.read.parquet(f"{sf001}/reports.parquet")
    msgs = spark.read.parquet(f"{sf001}/stored_messages.parquet").select(
        "_id", F.col("metadata.message_words").alias("message_words"), F.col("metadata.type").alias("type")
    )

    def scores(partitions):
        snap = scoring.load_topic_snapshot(reports, vectors)
        found = scoring.score_messages(msgs.repartition(partitions), snap, vectors, ["_id"], with_cosine=True)
        return sorted((r["_id"], r["report_id"], r["score"], r["cosine"], tuple(r["scored_words"])) for r in found.collect())

    in_place = scores(1)
    assert len(in_place) > 100 and scores(7) == in_place
    monkeypatch.setattr(scoring, "IN_PLACE_VOCAB_BYTES", 0)
    monkeypatch.setattr(mapped_vectors, "SHARD_BYTES", 50_000)
    assert scores(5) == in_place
    snap = scoring.load_topic_snapshot(reports, vectors)
    plan = scoring.score_messages(msgs, snap, vectors, ["_id"])._jdf.queryExecution().executedPlan().toString()
    assert len(snap.model.paths) > 5 and "Exchange" not in plan
    monkeypatch.setattr(scoring, "map_vectors", lambda *_: None)
    assert scores(1) == in_place
    assert scores(5) == in_place


def test_seed_check_names_unknown_words_once(spark, vectors, reports):
    got = {r["name"]: (r["status"], r["unknown_seeds"]) for r in seed_vocabulary_check(reports, vectors).collect()}
    assert got == {"r": ("ok", []), "unknown": ("unknown_seeds", ["Ziek"]), "empty": ("no_seeds", [])}


def test_upsert_reports_by_exact_name(spark):
    stored = spark.createDataFrame(
        [("a", "id_a", True, None, None, ["x"]), ("b", None, False, "nlp", "sentiment", [])], REPORT_SCHEMA
    )
    updates = spark.createDataFrame(
        [
            (1, None, "a", None, "wordvec", None, ["y", "y"]),
            (2, None, "a ", True, None, None, None),
            (3, None, "a", False, None, None, None),
        ],
        "update_seq bigint, _id string, name string, enabled boolean, type string, mode string, parameters array<string>",
    )
    got = {r["name"]: r for r in upsert_reports(stored, updates).collect()}
    assert got["a"]["enabled"] is False and got["a"]["type"] == "wordvec" and got["a"]["parameters"] == ["y", "y"]
    assert got["a"]["_id"] == "id_a"
    assert got["a "]["enabled"] is True and got["a "]["parameters"] is None
    import hashlib

    assert got["b"]["_id"] == hashlib.sha256(b"b").hexdigest()[:24]


def test_vocabulary_filter_and_means(spark, vectors, reports, monkeypatch):
    snap = scoring.load_topic_snapshot(reports, vectors)
    msgs = _msgs(spark)
    want_words = {1: ["ziek"], 4: ["ziek", "ziek", "koorts"], 5: ["griep"], 8: [], 9: []}
    for bound in (scoring.IN_PLACE_WORDS, 0):
        monkeypatch.setattr(scoring, "IN_PLACE_WORDS", bound)
        got = {r["k"]: (r["scored_words"], r["n"]) for r in scoring.vocabulary_filter(msgs, vectors, ["k"]).collect()}
        for k, w in want_words.items():
            assert got[k] == (w, len(w))
    for bound, mapped in ((scoring.IN_PLACE_VOCAB_BYTES, True), (0, True), (0, False)):
        monkeypatch.setattr(scoring, "IN_PLACE_VOCAB_BYTES", bound)
        monkeypatch.setattr(scoring, "map_vectors", mapped_vectors.map_vectors if mapped else lambda *_: None)
        means = {r["k"]: r["mean"] for r in scoring.message_mean_vectors(msgs, vectors, ["k"], snap).collect()}
        assert set(means) == {1, 2, 3, 4, 5, 6, 7}
        assert means[4] == pytest.approx([2 / 3, 1 / 3])
        assert means[5] == pytest.approx([3.0, 4.0])


def _py_sentiment(words, lang, lex):
    lang = (lang or "").split("_")[0].split(".")[0]
    ps, ss = [], []
    words = list(words or [])
    for i, w in enumerate(words):
        e = lex.get((lang, w))
        if e is None or e[2] != 1.0 or e[3]:
            continue
        p, s = e[0], e[1]
        prev = lex.get((lang, words[i - 1])) if i >= 1 else None
        intens = prev is not None and prev[2] != 1.0
        if intens:
            p, s = p * prev[2], s * prev[2]
            neg_e = lex.get((lang, words[i - 2])) if i >= 2 else None
        else:
            neg_e = prev
        if neg_e is not None and neg_e[3]:
            p = p * -0.5
        ps.append(min(max(p, -1.0), 1.0))
        ss.append(min(max(s, 0.0), 1.0))
    return (sum(ps) / len(ps), sum(ss) / len(ss)) if ps else (0.0, 0.0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upsert_reports_matches_python_fold(spark, data_dir, folder):
    import hashlib
    import os

    d = os.path.join(data_dir, folder)
    reports = spark.read.parquet(f"{d}/reports.parquet")
    updates = spark.read.parquet(f"{d}/report_updates.parquet")
    fields = ["_id", "enabled", "type", "mode", "parameters"]
    table = {r["name"]: {f: r[f] for f in fields} for r in reports.collect()}
    for u in sorted(updates.collect(), key=lambda u: u["update_seq"]):
        row = table.setdefault(u["name"], {f: None for f in fields})
        for f in fields:
            if u[f] is not None:
                row[f] = u[f]
    for name, row in table.items():
        if row["_id"] is None:
            row["_id"] = hashlib.sha256(name.encode("utf-8")).hexdigest()[:24]
    got = {r["name"]: {f: r[f] for f in fields} for r in upsert_reports(reports, updates).collect()}
    assert got == table
