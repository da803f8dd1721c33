"""New pseudonyms from old ones, without the names."""

import re

from kwaal.functions.hashing import blake2b_hex
from kwaal.operators.rekeying import rekey_names, rekey_store
from kwaal.plans.pseudonym_queries import rekey_pseudonyms

OLD, NEW = "fixture-key", "fixture-key-2"  # made up for the test
ALICE, ALICE_NOW = "8dc0e7c18ede7739f47da44c", "db8573197f6ec8cb057fd8e3"
SCHEMA = "_id string, author string, message string, lang string"


def _rows(df):
    return {r["_id"]: (r["author"], r["message"], r["lang"]) for r in df.collect()}


def test_authors_and_mentions_of_one_person_stay_equal(spark):
    rows = [("1", ALICE, f"hoi @{ALICE}, a@ b", "nl"), ("2", None, None, None), ("3", "", "geen", "nl")]
    got = _rows(rekey_names(spark.createDataFrame(rows, SCHEMA), [NEW]))
    want = {"1": (ALICE_NOW, f"hoi @{ALICE_NOW}, a@ b", "nl"), "2": (None, None, None), "3": (blake2b_hex("", NEW), "geen", "nl")}
    assert got == want


def test_later_posts_get_the_pseudonyms_that_the_store_holds(spark):
    post = spark.createDataFrame([("9", "alice", "@alice", "nl")], SCHEMA)
    assert _rows(rekey_names(post, [OLD, NEW])) == {"9": (ALICE_NOW, f"@{ALICE_NOW}", "nl")}


def test_a_repeated_run_changes_nothing_twice(spark, scratch):
    stored = spark.createDataFrame([("1", ALICE, f"@{ALICE}", "nl")], SCHEMA)
    # A run that broke off has no mark of success.
    stored.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/leak/broken-off")
    once = rekey_store(stored, scratch, "leak", NEW)
    again = rekey_store(once, scratch, "leak", NEW)
    assert _rows(once) == _rows(again) == {"1": (ALICE_NOW, f"@{ALICE_NOW}", "nl")}
    assert NEW not in once._jdf.queryExecution().toString()


def test_whole_store(spark, sf001):
    stored = {r["_id"]: r for r in spark.read.parquet(f"{sf001}/stored_messages.parquet").collect()}
    rows = rekey_pseudonyms(spark, sf001).collect()
    assert len(rows) == len(stored)
    for r in rows:
        old = stored[r["_id"]]
        assert r["author"] == (None if old["author"] is None else blake2b_hex(old["author"], NEW))
        if old["message"] is not None:
            assert r["message"] == re.sub(r"@(\w+)", lambda m: "@" + blake2b_hex(m[1], NEW), old["message"])
