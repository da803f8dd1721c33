"""MediaWiki XML dumps (bz2) through Spark's XML data source, row tag ``page``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwaal.schemas import WIKI_PAGE


def read_wiki_dump(spark: SparkSession, path: str) -> DataFrame:
    """Pages of a (bz2-compressed) dump: id, ns, title, revision.text._VALUE.

    The schema is fixed; text is kept exactly as written (no trimming).
    """
    return (
        spark.read.format("xml")
        .option("rowTag", "page")
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", "PERMISSIVE")
        .schema(WIKI_PAGE)
        .load(path)
    )


def write_wiki_dump(pages: DataFrame, path: str) -> None:
    """Write pages as bz2-compressed MediaWiki XML under a ``mediawiki`` root.

    A null revision is left out; a null text becomes an empty text element.
    Each task writes one part file of the dump.
    """
    text = F.col("revision.text._VALUE")
    rev = F.when(
        F.col("revision").isNotNull(),
        F.struct(F.struct(F.coalesce(text, F.lit("")).alias("_VALUE")).alias("text")),
    )
    (
        pages.select("title", "ns", "id", rev.alias("revision"))
        .write.format("xml")
        .option("rootTag", "mediawiki")
        .option("rowTag", "page")
        .option("compression", "bzip2")
        .mode("errorifexists")
        .save(path)
    )
