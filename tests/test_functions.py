"""Column helpers: global row numbers and locale names."""

from pyspark.sql import functions as F

from kwaal.functions.locale import locale_of


def test_locale_names(spark):
    codes = ["nl", "en", "in", "und", "NL", "xx", None]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r[0] for r in df.select(locale_of(F.col("c"))).collect()]
    assert got == ["nl_NL.UTF-8", "en_US.UTF-8", "id_ID.UTF-8", "und.utf-8", "nl_NL.UTF-8", "xx.utf-8", None]
