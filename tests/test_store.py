"""Store merge: first write wins, results accumulate, replays and batching do not matter."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kwaal.operators import store
from kwaal.operators.ingest import arrival_order
from kwaal.schemas import RESULTS


def _rows(spark, data):
    schema = f"arrival bigint, url string, message string, reports {RESULTS.simpleString()}"
    df = spark.createDataFrame(data, schema)
    flat = df.select(
        "url",
        F.lit(None).cast("string").alias("_id"),
        "message",
        F.lit("a").alias("author"),
        F.lit(None).cast("timestamp").alias("date"),
        F.lit("post").alias("type"),
        F.lit("twitter").alias("source"),
        F.lit("x").alias("source_import"),
        F.lit("nl_NL.UTF-8").alias("lang"),
        F.lit(None).cast("array<string>").alias("message_words"),
        "reports",
        arrival_order(1, F.col("arrival")).alias("_order"),
    )
    return store.incoming_rows(flat)


def r(i, s):
    return (i, s, None, None, None)


ARRIVALS = [
    (1, "u1", "first", [r("r1", 0.5)]),
    (2, "u1", "second", [r("r1", 0.5), r("r2", 0.1)]),
    (3, "u1", "third", [r("r1", 0.7)]),
    (4, "u2", "other", []),
]


def _as_dict(df):
    return {x["url"]: (x["message"], [(y["id"], y["score"]) for y in x["reports"]]) for x in df.collect()}


def test_upsert_golden(spark):
    got = _as_dict(store.merge_store(_rows(spark, ARRIVALS)))
    assert got == {
        "u1": ("first", [("r1", 0.5), ("r1", 0.7), ("r2", 0.1)]),
        "u2": ("other", []),
    }


def test_replay_and_batching_do_not_change_the_store(spark):
    once = _as_dict(store.merge_store(_rows(spark, ARRIVALS)))
    replay = _as_dict(store.merge_store(_rows(spark, ARRIVALS + ARRIVALS)))
    reversed_input = _as_dict(store.merge_store(_rows(spark, list(reversed(ARRIVALS)))))
    assert once == replay == reversed_input


def test_stored_rows_arrive_first(spark):
    stored = spark.createDataFrame(
        [("s1", "stored text", "au", ("2017-01-01", "u1", "post", "twitter", "coosto", "nl", ["w"]), [r("r9", 0.2)])],
        "_id string, message string, author string, "
        "metadata struct<date:string,url:string,type:string,source:string,source_import:string,lang:string,message_words:array<string>>, "
        f"reports {RESULTS.simpleString()}",
    ).withColumn("metadata", F.col("metadata").withField("date", F.to_timestamp(F.col("metadata.date"))))
    merged = store.merge_store(store.stored_rows(stored).unionByName(_rows(spark, ARRIVALS)))
    got = {x["url"]: x for x in merged.collect()}
    assert got["u1"]["_id"] == "s1" and got["u1"]["message"] == "stored text"
    assert [y["id"] for y in got["u1"]["reports"]] == ["r1", "r1", "r2", "r9"]
    import hashlib

    assert got["u2"]["_id"] == hashlib.sha256(b"u2").hexdigest()[:24]


def test_latest_message_is_last_arrival(spark):
    df = spark.createDataFrame(
        [(0, 1, "u1", "a"), (0, 3, "u2", "b"), (0, 2, "u3", "c"), (1, 7, "u9", "z"), (0, 3, "u2", "b")],
        "batch_id bigint, arrival bigint, url string, message string",
    )
    got = {x["batch_id"]: (x["arrival"], x["url"]) for x in store.latest_message(df).collect()}
    assert got == {0: (3, "u2"), 1: (7, "u9")}


def test_top_k_and_score_range(spark):
    rows = [("u1", [r("k", 0.4), r("k", 0.9)]), ("u2", [r("k", 0.9)]), ("u3", [r("z", 1.0), r("k", None)])]
    flat = spark.createDataFrame(rows, f"url string, reports {RESULTS.simpleString()}").withColumn("_id", F.col("url"))
    top = [(x["rank"], x["url"], x["score"]) for x in store.top_k_by_score(flat, "k", 5).collect()]
    assert top == [(1, "u1", 0.9), (2, "u2", 0.9)]
    rng = {x["_id"]: (x["best"], x["matches"]) for x in store.messages_by_score(flat, "k", 0.3, 0.9).collect()}
    assert rng == {"u1": (0.4, 1)}


def test_hot_url_with_a_third_of_the_rows(spark):
    # Made-up arrivals: one url carries a third of all rows, replayed results included.
    rows = []
    for i in range(300):
        if i % 3 == 0:
            rows.append((i, "hot", f"text {i}", [r("r1", float(i % 5)), r("r2", 0.5)]))
        else:
            rows.append((i, f"u{i}", f"text {i}", [r("r1", 0.1)]))
    got = _as_dict(store.merge_store(_rows(spark, rows)))
    assert len(got) == 201
    message, results = got["hot"]
    assert message == "text 0"
    assert results == [("r1", 0.0), ("r1", 1.0), ("r1", 2.0), ("r1", 3.0), ("r1", 4.0), ("r2", 0.5)]


def test_daily_words_and_author_activity_match_python(spark, sf001):
    from collections import Counter, defaultdict
    from datetime import timezone

    stored = store.flatten_messages(spark.read.parquet(f"{sf001}/stored_messages.parquet"))
    rows = stored.collect()
    rid = rows[0]["reports"][0]["id"] if rows[0]["reports"] else next(r["reports"][0]["id"] for r in rows if r["reports"])
    per_day = defaultdict(Counter)
    authors = defaultdict(lambda: [0, 0])
    for r in rows:
        high = [x for x in (r["reports"] or []) if x["id"] == rid and x["score"] is not None and x["score"] >= 0.5]
        authors[r["author"]][0] += 1
        authors[r["author"]][1] += 1 if high else 0
        if r["date"] is None:
            continue
        day = r["date"].astimezone(timezone.utc).date() if r["date"].tzinfo else r["date"].date()
        for w in {w for x in high for w in (x["scored_words"] or [])}:
            per_day[day][w] += 1
    want = set()
    for day, c in per_day.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want |= {(day, i + 1, w, n) for i, (w, n) in enumerate(ranked)}
    got = {(x["day"], x["rank"], x["word"], x["messages"]) for x in store.daily_topic_words(stored, rid).collect()}
    assert got == want
    act = {x["author"]: (x["messages"], x["hits"]) for x in store.author_activity(stored, rid).collect()}
    assert act == {a: tuple(v) for a, v in authors.items()}


_arrival = st.tuples(
    st.sampled_from(["u1", "u2", "u3"]),
    st.sampled_from(["a", "b"]),
    st.lists(st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from([0.1, 0.5, None])), max_size=2),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(_arrival, min_size=1, max_size=8), st.integers(min_value=1, max_value=3))
def test_batching_does_not_change_the_store(spark, arrivals, cut_count):
    data = [(i, url, text, [r(rid, s) for rid, s in res]) for i, (url, text, res) in enumerate(arrivals)]
    whole = _as_dict(store.merge_store(_rows(spark, data)))
    size = max(1, len(data) // cut_count)
    current = None
    for start in range(0, len(data), size):
        batch = _rows(spark, data[start:start + size])
        rows = batch if current is None else store.stored_rows(store.nest_messages(current)).unionByName(batch)
        current = store.merge_store(rows)
    assert _as_dict(current) == whole
