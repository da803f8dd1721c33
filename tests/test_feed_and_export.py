"""Feed parsing, box filter and export dates against plain-Python versions."""

import json
import os
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

import pytest

from kwaal.operators import ingest
from kwaal.sources.status_feed import NL_BOX, filter_bbox, parse_status_feed


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def _py_parse(payload):
    try:
        d = json.loads(payload)
    except ValueError:
        return ("invalid", None)
    if not isinstance(d, dict) or not payload.rstrip().endswith("}"):
        return ("invalid", None)
    if "delete" in d:
        return ("delete", d)
    if "limit" in d:
        return ("limit", d)
    return ("status", d)


def _py_in_box(d):
    w, s, e, n = NL_BOX
    pt = (d.get("coordinates") or {}).get("coordinates")
    if pt and len(pt) >= 2 and pt[0] is not None and pt[1] is not None:
        return w <= pt[0] <= e and s <= pt[1] <= n
    box = ((d.get("place") or {}).get("bounding_box") or {}).get("coordinates")
    corners = [c for ring in (box or []) for c in ring]
    if not corners:
        return False
    lons = [c[0] for c in corners]
    lats = [c[1] for c in corners]
    return min(lons) <= e and max(lons) >= w and min(lats) <= n and max(lats) >= s


def test_feed_kinds_ids_and_box(spark, tables):
    feed = spark.read.parquet(f"{tables}/status_feed.parquet")
    rows = feed.collect()
    parsed = parse_status_feed(feed).collect()
    kinds = sorted((r["feed_file"], r["landed_at"], r["kind"], r["id"]) for r in parsed)
    want = []
    for r in rows:
        kind, d = _py_parse(r["payload"])
        rid = None
        if kind == "status":
            rid = d.get("id")
        elif kind == "delete":
            rid = ((d.get("delete") or {}).get("status") or {}).get("id")
        want.append((r["feed_file"], r["landed_at"], kind, rid))
    assert kinds == sorted(want)
    kept = sorted((r["feed_file"], r["landed_at"], r["id"]) for r in filter_bbox(parse_status_feed(feed)).collect())
    want_kept = []
    for r in rows:
        kind, d = _py_parse(r["payload"])
        if kind == "status" and _py_in_box(d):
            want_kept.append((r["feed_file"], r["landed_at"], d.get("id")))
    assert kept == sorted(want_kept)


def _py_local(datum):
    if datum is None:
        return None
    try:
        t = datetime.strptime(datum, "%Y-%m-%d %H:%M")
    except ValueError:
        return None
    if t.strftime("%Y-%m-%d %H:%M") != datum:
        return None
    return t.replace(tzinfo=ZoneInfo("Europe/Amsterdam")).astimezone(timezone.utc).replace(tzinfo=None)


def test_export_dates_and_dropped_rows(spark, tables):
    rows = spark.read.parquet(f"{tables}/export_rows.parquet")
    got = {(r["source_file"], r["row_no"]): r["date"] for r in ingest.normalize_csv_export(rows).collect()}
    want = {
        (r["source_file"], r["row_no"]): _py_local(r["datum"])
        for r in rows.collect()
        if r["bericht_tekst"] not in (None, "")
    }
    assert got == want


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from pyspark.sql import functions as F

    from kwaal.plans import queries as q

    def instants():
        csv = q.normalize_csv_export(spark, sf001).select(F.unix_micros("date").alias("t")).collect()
        days = q.daily_topic_share(spark, sf001).select(F.col("day").cast("string").alias("t")).collect()
        lines = q.store_bulk_export(spark, sf001).select(F.col("line").alias("t")).collect()
        return sorted(map(repr, csv)), sorted(map(repr, days)), sorted(map(repr, lines))

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = instants()
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert instants() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_duplicate_audit_matches_python(spark, data_dir):
    from collections import defaultdict

    from kwaal.plans import queries as q

    d = os.path.join(data_dir, "odd")
    rows = q.union_sources(spark, d).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r["url"]].append(r)
    want = {}
    for url, rs in groups.items():
        if len(rs) < 2:
            continue
        dates = [r["date"] for r in rs if r["date"] is not None]
        want[url] = (
            len(rs),
            sorted({r["source_import"] for r in rs}),
            len({r["message"] for r in rs if r["message"] is not None}),
            min(dates) if dates else None,
            max(dates) if dates else None,
        )
    got = {
        r["url"]: (r["rows"], r["sources"], r["texts"], r["first_date"], r["last_date"])
        for r in q.cross_source_duplicates(spark, d).collect()
    }
    assert got == want
