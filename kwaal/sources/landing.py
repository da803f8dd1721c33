"""A landing folder holding files of several kinds, picked by file extension.

CSV exports (``*.csv``), tweet archives (``*.jsonl.gz``) and files of the live
feed (``*.json``) can land side by side; each kind is read by its own reader in one run and all of them feed the
same import. Files are selected with a name glob, so no file is opened by the
wrong reader.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwaal.sources.export_csv import read_csv_export
from kwaal.sources.files import read_text_lines, relative_name

KINDS = {"export": "*.csv", "archive": "*.jsonl.gz", "feed": "*.json"}


def _files(spark: SparkSession, landing: str | list[str]) -> DataFrame:
    """Paths of all files below the folder, or of the listed ones; their contents are not read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing).select("path")


def _is_kind(kind: str) -> Column:
    return F.col("path").endswith(KINDS[kind].lstrip("*"))


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """All files below a folder: ``path``, ``source_file`` (relative to the folder) and ``kind``, null if unknown."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing)
    kind = F.coalesce(*(F.when(_is_kind(k), F.lit(k)) for k in KINDS))
    return files.select("path", relative_name(F.col("_metadata.file_path"), landing).alias("source_file"), kind.alias("kind"))


def skipped_files(spark: SparkSession, landing: str | list[str]) -> DataFrame:
    """Files of no known kind, as ``source_file``."""
    known = reduce(Column.__or__, map(_is_kind, KINDS))
    return _files(spark, landing).where(~known).select(F.col("path").alias("source_file"))


def read_landing(spark: SparkSession, landing: str | list[str], root: str | None = None) -> dict[str, DataFrame]:
    """Raw rows of every kind present: export rows, archive lines and feed rows.

    ``landing`` is a folder or a list of files. ``source_file`` is the path
    relative to the folder or ``root``, else the whole path of a listed file. Feed files hold
    a payload a line and no landing times, so their rows arrive by file and
    line. Kinds without files are left out of the result.
    """
    root = root or (landing if isinstance(landing, str) else None)
    present = _files(spark, landing).agg(*(F.coalesce(F.max(_is_kind(k)), F.lit(False)).alias(k) for k in KINDS)).first()
    out: dict[str, DataFrame] = {}
    if present["export"]:
        out["export"] = read_csv_export(spark, landing, root=root, glob=KINDS["export"])
    if present["archive"]:
        out["archive"] = read_text_lines(spark, landing, root=root, glob=KINDS["archive"])
    if present["feed"]:
        lines = read_text_lines(spark, landing, root=root, glob=KINDS["feed"])
        landed_at = F.lit(0).cast("timestamp").alias("landed_at")
        out["feed"] = lines.select(F.col("source_file").alias("feed_file"), landed_at, F.col("line").alias("payload"), "line_no")
    return out
