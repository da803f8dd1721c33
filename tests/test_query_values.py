"""Jobs over a small folder of made-up tables, against values worked out by hand."""

import datetime as dt
import json

import pytest

from kwaal import schemas
from kwaal.plans import queries as q
from kwaal.plans.prepare import import_table
from kwaal.sources.wiki import read_wiki_dump

UTC = dt.timezone.utc
AT = dt.datetime(2017, 1, 2, 10, 0)
MS = str(int(AT.replace(tzinfo=UTC).timestamp() * 1000))
GRIEP = 0.6 * 15 / 16  # cosine of (3, 4) and (1, 0), damped for one word


def _tweet(i, text, lang="nl", name="Jan"):
    return json.dumps({"id": i, "text": text, "lang": lang, "timestamp_ms": MS, "user": {"name": name}})


def _result(i, score=None, words=None, polarity=None, subjectivity=None):
    return (i, score, words, polarity, subjectivity)


def _stored(i, url, words, kind, reports=()):
    return (i, f"tekst {url}", "a1", (AT, url, kind, "twitter", "twinl", "nl_NL.UTF-8", words), list(reports))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")

    save("vectors", [("ziek", [1.0, 0.0]), ("griep", [3.0, 4.0]), ("fiets", [0.0, 1.0])], schemas.VECTORS)
    save("lexicon", [("nl", "fijn", 0.5, 0.4, 1.0, False)], schemas.LEXICON)
    save(
        "reports",
        [("koortsgolf", "r1", True, None, None, ["ziek"]), ("gevoel", "s1", True, "nlp", "sentiment", None), ("uit", "r0", False, None, None, ["ziek"])],
        schemas.REPORT,
    )
    save(
        "stored_messages",
        [
            _stored("m1", "1", ["griep", "x"], "post", [_result("r1", GRIEP, ["griep"]), _result("r1", 0.1, ["oud"])]),
            _stored("m2", "2", ["griep", "fijn"], "comment"),
            _stored("m3", "3", None, "post", [_result("r0", 0.9, ["ziek"])]),
        ],
        schemas.MESSAGE,
    )
    lines = [_tweet(7, "Ziek thuis"), "{kapot", _tweet(8, "griep @jan"), _tweet(8, "griep en ziek"), _tweet(9, "ill", "en"), _tweet(10, "fiets RT")]
    lines += [_tweet(11, "geen naam").replace('"name"', '"nom"'), _tweet(12, "niets", "und")]
    save("archive_lines", [("a.jsonl.gz", i, line) for i, line in enumerate(lines)], "source_file string, line_no bigint, line string")
    status = {"id": 20, "created_at": "Mon Jan 02 10:00:00 +0000 2017", "text": "hoi", "lang": "tr", "user": {"name": "Eva"}}
    feed = [("f", AT, json.dumps(status)), ("f", AT, json.dumps({"delete": {"status": {"id": 7}}})), ("f", AT, json.dumps(status | {"id": 21, "lang": "nl"}))]
    save("status_feed", feed, schemas.STATUS_FEED)
    rows = [("e.csv", 0, "2017-01-02 11:00", "u1", "Post", "Jan", "griep"), ("e.csv", 1, "ooit", "u2", None, None, "fiets"), ("e.csv", 2, None, "u3", "post", "Jan", "")]
    save("export_rows", rows, "source_file string, row_no bigint, datum string, url string, type string, auteur string, bericht_tekst string")
    legacy = [
        {"_id": {"$oid": "b" * 24}, "message": "nieuw", "author": "a2", "metadata": {"url": {"$numberLong": "50"}, "date": {"$date": int(MS)}, "lang": "nl_NL.UTF-8"}, "reports": [{"id": "r1", "score": 0.2}]},
        {"_id": {"$oid": "c" * 24}, "message": "anders", "author": "a3", "metadata": {"url": "1"}, "reports": [{"id": "r9", "score": 0.3}]},
        {"_id": {"$oid": "d" * 24}, "message": "zonder"},
        {"_id": {"$oid": "e" * 24}, "message": "leeg", "metadata": None},
    ]
    save("store_export_lines", [("x", i, json.dumps(r)) for i, r in enumerate(legacy)] + [("x", 4, "{")], "source_file string, line_no bigint, line string")
    return root


def _results(row):
    return [tuple(r) for r in row["reports"]]


def test_every_analysis_adds_its_results(spark, tables):
    got = {r["_id"]: _results(r) for r in q.run_analyses(spark, tables).collect()}
    damped = 0.6 * 15 / 16 / 2  # half for a comment
    none = _result("s1", None, None, 0.0, 0.0)
    assert got["m1"] == [_result("r1", 0.1, ["oud"]), (*_result("r1", pytest.approx(GRIEP), ["griep"]),), none]
    assert got["m2"] == [_result("r1", pytest.approx(damped), ["griep"]), _result("s1", None, None, 0.5, 0.4)]
    assert got["m3"] == [_result("r0", 0.9, ["ziek"]), _result("r1", 0.0, []), none]


def test_rescoring_keeps_old_results_and_text(spark, tables):
    got = {r["url"]: (r["_id"], _results(r)) for r in q.rescore_store(spark, tables).collect()}
    assert got["1"] == ("m1", [_result("r1", 0.1, ["oud"]), _result("r1", pytest.approx(GRIEP), ["griep"])])
    assert got["3"] == ("m3", [_result("r0", 0.9, ["ziek"]), _result("r1", 0.0, [])])


def test_cosine_and_seed_means(spark, tables):
    got = {(r["_id"], r["report_id"]): r["cosine"] for r in q.topic_similarity(spark, tables).collect()}
    assert got == {("m1", "r1"): pytest.approx(0.6), ("m2", "r1"): pytest.approx(0.6)}
    assert [tuple(r) for r in q.seed_mean_vectors(spark, tables).collect()] == [("r1", [1.0, 0.0])]


def test_best_archive_posts(spark, tables):
    got = [(r["rank"], r["url"], r["score"]) for r in q.top_topic_posts(spark, tables).collect()]
    both = 4 / (4**2 + 4**2) ** 0.5 * 30 / 31  # griep and ziek
    assert got == [(1, "7", pytest.approx(15 / 16)), (2, "8", pytest.approx(both))]


def test_sources_as_messages(spark, tables):
    archive = {r["url"]: r for r in q.normalize_archive(spark, tables).orderBy("line_no").collect()}
    assert set(archive) == {"7", "8", "9", "10", "12"}
    want = {"date": AT, "type": "post", "source": "twitter", "source_import": "twinl", "lang": "nl_NL.UTF-8", "message": "Ziek thuis", "author": "Jan"}
    assert {k: archive["7"][k] for k in want} == want and archive["12"]["lang"] == "und.utf-8"
    feed = {r["url"]: r for r in q.normalize_status(spark, tables).collect()}
    want |= {"source_import": "live_twitter", "lang": "tr_TR.UTF-8", "message": "hoi", "author": "Eva"}
    assert set(feed) == {"20", "21"} and {k: feed["20"][k] for k in want} == want
    export = {r["url"]: (r["date"], r["type"], r["source_import"]) for r in q.normalize_csv_export(spark, tables).collect()}
    assert export == {"u1": (AT, "Post", "coosto"), "u2": (None, None, "coosto")}
    assert sorted(r["url"] for r in q.filter_language(spark, tables).collect()) == ["10", "21", "7", "8", "8", "u1", "u2"]


def test_bulk_import_keeps_stored_bodies(spark, tables):
    got = {r["url"]: (r["_id"], r["message"], [x[0] for x in _results(r)]) for r in q.store_bulk_import(spark, tables).collect()}
    assert got == {
        "1": ("m1", "tekst 1", ["r1", "r1", "r9"]),
        "2": ("m2", "tekst 2", []),
        "3": ("m3", "tekst 3", ["r0"]),
        "50": ("b" * 24, "nieuw", ["r1"]),
    }
    assert [r["line_no"] for r in q.require_metadata(spark, tables).orderBy("line_no").collect()] == [0, 1]


def test_wiki_dump_file(spark, tmp_path):
    page = "<page><title>{}</title><ns>{}</ns><id>{}</id><revision><id>5</id><text bytes='3' xml:space='preserve'>{}</text></revision></page>"
    pages = page.format("Griep", 0, 1, " a &lt;b&gt;\n'''c''' ") + page.format("Overleg:x", 1, 2, "")
    (tmp_path / "dump.xml").write_text(f"<mediawiki><siteinfo><sitename>W</sitename></siteinfo>{pages}</mediawiki>")
    got = read_wiki_dump(spark, str(tmp_path / "dump.xml")).orderBy("id").collect()
    assert [(r["id"], r["ns"], r["title"]) for r in got] == [(1, 0, "Griep"), (2, 1, "Overleg:x")]
    assert got[0]["revision"]["text"]["_VALUE"] == " a <b>\n'''c''' "


def test_any_table_as_messages(spark):
    raw = spark.createDataFrame([(1, "Hoi @Jan", "nl", "Eva"), (2, "hi", "en", "Eva")], "n int, body string, code string, who string")
    mapping = {"url": raw["n"].cast("string"), "message": raw["body"], "lang": raw["code"], "author": raw["who"]}
    got = import_table(raw, mapping, "key", source_import="forum").collect()
    assert [(r["url"], r["source"], r["source_import"], r["date"], r["reports"]) for r in got] == [("1", "twitter", "forum", None, [])]
    assert len(got[0]["author"]) == 24 and got[0]["message"].startswith("Hoi @") and "Jan" not in got[0]["message"]
