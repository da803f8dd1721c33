"""Author topics and seed suggestions on small made-up vectors, worked out by hand."""

import datetime as dt

import pytest

from kwaal.operators.topics import author_topic_groups, report_change_impact, suggest_seed_words, topic_episodes

REPORTS = [("north", "n", True, None, None, ["up"]), ("east", "e", True, None, None, ["right"]), ("off", "o", False, None, None, ["up"])]
VECTORS = [("up", [0.0, 1.0]), ("right", [1.0, 0.0]), ("high", [0.0, 2.0]), ("slope", [3.0, 4.0]), ("none", [0.0, 0.0])]
MESSAGES = [
    (1, "ann", "post", ["up", "x"]),
    (2, "ann", "post", ["slope"]),
    (3, "ann", "post", ["x"]),
    (4, "bob", "post", ["right", "right"]),
    (5, None, "post", None),
    (6, "eve", "post", ["none"]),
]


@pytest.fixture()
def tables(spark):
    reports = spark.createDataFrame(REPORTS, "name string, _id string, enabled boolean, type string, mode string, parameters array<string>")
    msgs = spark.createDataFrame(MESSAGES, "_id long, author string, type string, message_words array<string>")
    return reports, spark.createDataFrame(VECTORS, "word string, vector array<float>"), msgs


def test_author_topics(tables):
    reports, vectors, msgs = tables
    got = {r["author"]: tuple(r)[1:] for r in author_topic_groups(msgs, reports, vectors).collect()}
    damp = 15 / 16
    assert got["ann"] == (3, 2, "north", pytest.approx((1 + 0.8) / 2 * damp))
    assert got["bob"] == (1, 1, "east", pytest.approx(30 / 31))
    assert got["eve"] == (1, 1, "east", 0.0)  # a tie goes to the first name
    assert got[None] == (1, 0, None, None)
    none = author_topic_groups(msgs, reports.limit(0), vectors).collect()
    assert {(r["author"], r["messages"], r["scored"], r["topic"]) for r in none} == {
        ("ann", 3, 2, None), ("bob", 1, 1, None), ("eve", 1, 1, None), (None, 1, 0, None)
    }


def test_seed_suggestions(tables):
    reports, vectors, msgs = tables
    got = [tuple(r) for r in suggest_seed_words(reports, vectors, msgs, 3).orderBy("name", "rank").collect()]
    assert got == [
        ("east", 1, "slope", pytest.approx(0.6), 1),
        ("east", 2, "high", 0.0, 0),
        ("east", 3, "none", 0.0, 1),
        ("north", 1, "high", 1.0, 0),
        ("north", 2, "slope", pytest.approx(0.8), 1),
        ("north", 3, "none", 0.0, 1),
    ]


def test_posts_within_a_week_are_one_episode(spark, tables):
    reports, vectors, _ = tables

    def day(d, h=0, s=0):
        return dt.datetime(2017, 1, d, h, 0, s)

    posts = [("ann", day(1), "up"), ("ann", day(1, 23), "up"), ("ann", day(8, 23), "up"), ("ann", day(15, 23, 1), "up")]
    posts += [("ann", day(10), "right"), ("ann", None, "up"), ("bob", day(3), "high"), ("bob", day(3), "high"), (None, day(4), "up")]
    rows = [(i, author, "post", date, [word]) for i, (author, date, word) in enumerate(posts)]
    msgs = spark.createDataFrame(rows, "_id long, author string, type string, date timestamp, message_words array<string>")
    got = sorted(map(tuple, topic_episodes(msgs, reports, vectors, "north").collect()), key=repr)
    want = [("ann", day(1), day(8, 23), 3), ("ann", day(15, 23, 1), day(15, 23, 1), 1), ("bob", day(3), day(3), 2), (None, day(4), day(4), 1)]
    assert got == sorted(want, key=repr)
    assert topic_episodes(msgs, reports, vectors, "off").collect() == []


def test_impact_of_changed_reports(spark, tables):
    reports, vectors, msgs = tables
    rows = [("north", "n", True, None, None, ["right"]), ("east", "e", True, None, None, ["lost"]), ("more", "m", True, None, None, ["slope"])]
    changed = spark.createDataFrame(rows, reports.schema)
    got = {r[0]: tuple(r)[1:] for r in report_change_impact(msgs, reports, changed, vectors).collect()}
    # north: messages 1 and 2 before, 2 and 4 after, as slope lies near both
    assert got == {"north": (2, 2, 1, 1), "east": (2, None, 0, 2), "more": (None, 3, 3, 0)}
    same = report_change_impact(msgs, reports, reports, vectors).collect()
    assert all(r["gained"] == r["lost"] == 0 and r["hits_before"] == r["hits_after"] for r in same)
