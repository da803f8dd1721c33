"""Sources: raw-line reject reasons against Python's JSON parser, and file round trips."""

import json

import pytest
from pyspark.sql import functions as F

from kwaal.plans import queries as q
from kwaal.sources import archive as arc
from kwaal.sources import extended_json as ej
from kwaal.sources.vectors_text import read_vectors_text, write_vectors_text
from kwaal.sources.export_csv import read_csv_export, write_csv_export
from kwaal.operators.store import flatten_messages


def _python_reason(line):
    try:
        d = json.loads(line)
    except ValueError:
        return "invalid_json"
    if not isinstance(d, dict):
        return "invalid_json"
    for k in ("id", "text", "user", "timestamp_ms", "lang"):
        if k not in d:
            return "missing_key"
    if isinstance(d["user"], dict) and "name" not in d["user"]:
        return "missing_key"
    if d["id"] is None or d["user"] is None or d["timestamp_ms"] is None or d["user"].get("name") is None:
        return "null_value"
    ts = d["timestamp_ms"]
    if not (isinstance(ts, str) and ts.isascii() and ts.isdigit()) and not isinstance(ts, int):
        return "bad_timestamp"
    return None


def test_reject_reasons_match_python(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/archive_lines.parquet")
    got = {(r["source_file"], r["line_no"]): r["reason"] for r in arc.split_incomplete_archive(lines).collect()}
    want = {(r["source_file"], r["line_no"]): _python_reason(r["line"]) for r in lines.collect()}
    assert got == want


def test_parsed_ids_are_exact(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/archive_lines.parquet")
    rows = arc.parse_tweet_archive(lines).filter("valid").select("id", "source_file", "line_no").collect()
    raw = {(r["source_file"], r["line_no"]): r["line"] for r in lines.collect()}
    for r in rows:
        want = json.loads(raw[(r["source_file"], r["line_no"])]).get("id")
        assert r["id"] == want


def test_sample_keeps_ceil_m_over_n(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/archive_lines.parquet")
    per_file = {r["source_file"]: r["m"] for r in lines.groupBy("source_file").agg(F.count("*").alias("m")).collect()}
    kept = {r["source_file"]: r["k"] for r in arc.sample_every_nth(lines, 10).groupBy("source_file").agg(F.count("*").alias("k")).collect()}
    for f, m in per_file.items():
        assert kept.get(f, 0) == -(-m // 10)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_archive_files_round_trip(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/archive_lines.parquet")
    root = f"{scratch}/archive"
    arc.write_tweet_archive(lines, root)
    back = arc.read_tweet_archive(spark, root)
    cols = ["source_file", "line_no", "line"]
    assert _rows(back, cols) == _rows(lines, cols)


def test_csv_export_round_trip(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/export_rows.parquet")
    root = f"{scratch}/csv"
    write_csv_export(rows, root)
    back = read_csv_export(spark, root)
    cols = ["source_file", "row_no", "datum", "url", "type", "auteur", "bericht_tekst"]
    want = rows.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if c not in ("row_no",) else F.col(c) for c in cols])
    assert _rows(back, cols) == _rows(want, cols)


def test_extended_json_round_trip(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/stored_messages.parquet")
    flat = flatten_messages(stored)
    lines = ej.to_extended_json(flat).select(
        F.lit("f").alias("source_file"), F.monotonically_increasing_id().alias("line_no"), "line"
    )
    ok, rejected = ej.read_extended_json(lines)
    assert rejected.count() == 0
    cols = ["_id", "url", "date", "type", "source", "source_import", "lang", "message_words", "message", "author"]
    assert _rows(ok, cols) == _rows(flat, cols)
    back = {r["_id"]: r["reports"] for r in ok.collect()}
    for r in flat.collect():
        assert back[r["_id"]] == r["reports"]


def test_vectors_text_round_trip(spark, sf001):
    back = {r["word"]: r["vector"] for r in q.vectors_text_roundtrip(spark, sf001).collect()}
    orig = {r["word"]: r["vector"] for r in spark.read.parquet(f"{sf001}/vectors.parquet").collect()}
    assert back.keys() == orig.keys()
    for w, v in orig.items():
        assert back[w] == v


def test_vectors_of_one_value_round_trip(spark, scratch):
    vectors = spark.createDataFrame([("a", [1.5]), ("2", [2.0])], "word string, vector array<float>")
    write_vectors_text(vectors, f"{scratch}/vectors")
    assert sorted(map(tuple, read_vectors_text(spark, f"{scratch}/vectors").collect())) == [("2", [2.0]), ("a", [1.5])]


def test_landing_folder_picks_files_by_kind(spark, sf001, scratch):
    import gzip
    import os

    from kwaal.sources.landing import read_landing

    # Made-up landed files: one archive, one export, and a file of neither kind.
    root = f"{scratch}/landing"
    os.makedirs(f"{root}/twinl")
    os.makedirs(f"{root}/coosto")
    with gzip.open(f"{root}/twinl/a.jsonl.gz", "wt", encoding="utf-8") as f:
        f.write('{"id": 1}\n\n{"id": 2\n')
    with open(f"{root}/coosto/b.csv", "w", encoding="utf-8") as f:
        f.write('datum;url;type;auteur;bericht tekst\n2017-01-02 23:56;u1;post;alice;"ziek; ""echt""\nziek"\n')
    with open(f"{root}/notes.txt", "w", encoding="utf-8") as f:
        f.write("not a source\n")
    got = read_landing(spark, root)
    assert set(got) == {"export", "archive"}
    lines = sorted((r["source_file"], r["line_no"], r["line"]) for r in got["archive"].collect())
    assert lines == [("twinl/a.jsonl.gz", 0, '{"id": 1}'), ("twinl/a.jsonl.gz", 1, ""), ("twinl/a.jsonl.gz", 2, '{"id": 2')]
    rows = got["export"].collect()
    assert [(r["source_file"], r["row_no"], r["bericht_tekst"]) for r in rows] == [
        ("coosto/b.csv", 0, 'ziek; "echt"\nziek')
    ]


def test_line_numbers_across_many_splits_of_one_file(spark, scratch):
    import os

    from kwaal.sources.files import read_text_lines

    # Made-up plain text file, large enough to be cut into many scan splits.
    root = f"{scratch}/plain"
    os.makedirs(root)
    lines = [("x" * (i % 97)) + f" line {i}" for i in range(20_000)]
    lines[5] = ""
    with open(f"{root}/big.txt", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
        df = read_text_lines(spark, root, root=root)
        assert df.rdd.getNumPartitions() > 4
        got = sorted((r["line_no"], r["line"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == list(enumerate(lines))


def test_reject_reasons_match_python_on_dirty_tables(spark, data_dir):
    import os

    lines = spark.read.parquet(os.path.join(data_dir, "odd", "archive_lines.parquet"))
    got = sorted((r["source_file"], r["line_no"], r["reason"] or "") for r in arc.split_incomplete_archive(lines).collect())
    want = sorted((r["source_file"], r["line_no"], _python_reason(r["line"]) or "") for r in lines.collect())
    assert got == want


def _py_extended(line):
    from datetime import datetime, timezone

    try:
        d = json.loads(line)
    except ValueError:
        return ("invalid_json", None)
    if not isinstance(d, dict) or not line.rstrip().endswith("}"):
        return ("invalid_json", None)
    meta = d.get("metadata")
    if not isinstance(meta, dict):
        return ("no_metadata", None)
    oid = d.get("_id")
    oid = oid.get("$oid") if isinstance(oid, dict) else oid
    url = meta.get("url")
    url = url.get("$numberLong") if isinstance(url, dict) else url
    date = meta.get("date")
    date = date.get("$date") if isinstance(date, dict) else date
    if isinstance(date, (int, float)) or (isinstance(date, str) and date.lstrip("-").isdigit()):
        date = datetime.fromtimestamp(int(date) / 1000, tz=timezone.utc).replace(tzinfo=None)
    elif isinstance(date, str):
        date = datetime.strptime(date, "%Y-%m-%dT%H:%M:%S.%f%z").astimezone(timezone.utc).replace(tzinfo=None)
    return (None, (oid, str(url) if url is not None else None, date, d.get("message"), d.get("author")))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_extended_json_reader_matches_python(spark, data_dir, folder):
    import os

    lines = spark.read.parquet(os.path.join(data_dir, folder, "store_export_lines.parquet"))
    ok, rejected = ej.read_extended_json(lines)
    got_ok = {(r["source_file"], r["line_no"]): (r["_id"], r["url"], r["date"], r["message"], r["author"]) for r in ok.collect()}
    got_bad = {(r["source_file"], r["line_no"]): r["reason"] for r in rejected.collect()}
    for r in lines.collect():
        reason, fields = _py_extended(r["line"])
        key = (r["source_file"], r["line_no"])
        if reason:
            assert got_bad[key] == reason
        else:
            assert got_ok[key] == fields
