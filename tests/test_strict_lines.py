"""Raw lines and JSON texts that look almost right, and exact round trips of odd characters."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from kwaal.plans.prepare import apply_stage
from kwaal.sources.archive import is_json_object
from kwaal.sources.extended_json import read_extended_json, to_extended_json
from kwaal.sources.files import read_text_lines, write_text_files


# Deliberately malformed lines, made up for the test.
@pytest.mark.parametrize(
    "line,one",
    [('{"a":1}', True), ('{"a":1}\t', True), (' {"a":{}}\r', True), ("{}", True), ('{"a":1}{"b":2}', False),
     ('{"a":1} junk}', False), ('{"a":', False), ("", False), ("[1]", False), ("3", False), (None, False)],
)
def test_one_json_object(spark, line, one):
    df = spark.createDataFrame([(line,)], "line string")
    assert bool(df.select(is_json_object(F.col("line"))).first()[0]) is one


def test_lines_and_file_names_come_back_as_written(spark, scratch):
    names = ["007", "a b+c%20.jsonl.gz", "x=1"]
    rows = [(name, i, text) for name in names for i, text in enumerate(["one", "carriage\rreturn", "", "last "])]
    root = os.path.join(scratch, "lines")
    write_text_files(spark.createDataFrame(rows, "source_file string, line_no long, line string"), root)
    assert sorted(map(tuple, read_text_lines(spark, root).collect())) == sorted(rows)


def test_export_of_line_separators(spark):
    text = "a b\u0085c\nd\"e"
    row = ("0" * 24, text, text, datetime(2017, 1, 2, tzinfo=timezone.utc), "u" + text, "post", "s", "i", "nl", [text], [])
    schema = (
        "_id string, message string, author string, date timestamp, url string, type string, source string, source_import string, "
        "lang string, message_words array<string>, reports array<struct<id string, score double, scored_words array<string>, "
        "polarity double, subjectivity double>>"
    )
    lines = to_extended_json(spark.createDataFrame([row], schema)).select(F.lit("f").alias("source_file"), F.lit(0).cast("long").alias("line_no"), "line")
    ok, rejected = read_extended_json(lines)
    back = ok.first()
    assert rejected.count() == 0
    assert (back["message"], back["author"], back["url"], back["message_words"]) == (text, text, "u" + text, [text])


def test_identity_step_changes_nothing(spark):
    rows = [(9007199254740993, None, [1, None], datetime(2020, 1, 1), ("x", None)), (None, 0.5, None, None, None)]
    df = spark.createDataFrame(rows, "id long, score double, parts array<long>, at timestamp, s struct<a string, b long>")
    assert apply_stage(df, lambda row: row).collect() == df.collect()
    fewer = apply_stage(df, lambda row: {"id": row["id"]} if row["id"] else None, df.select("id").schema)
    assert [r["id"] for r in fewer.collect()] == [9007199254740993]
