"""Raw text files as (source_file, line_no, line) rows.

The importers must see every raw line, broken and empty ones included, with
its file and 0-based position, because sampling counts lines before any parse
and rejected lines are quarantined by file and line number.

Line numbers are assigned without a per-file window: each scan split numbers
its rows with ``monotonically_increasing_id`` (consecutive within a split), a
small aggregate gives every (file, split) its first id and row count, and a
running sum over the splits of a file gives the split's first line number.
The side table has one row per file split, so it is size-checked and
broadcast; the line rows themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwaal.session import broadcast_if_small


def _decoded(path_col):
    """Undo the %XX escapes of a path; a plus sign stands for itself."""
    return F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))


def relative_name(path_col, root: str | None):
    """File path relative to ``root`` (URL-decoded), or the full path."""
    path_col = _decoded(path_col)
    if not root:
        return path_col
    prefix = root.rstrip("/") + "/"
    stripped = F.regexp_replace(path_col, r"^[a-z]+:(//)?", "")
    bare = F.regexp_replace(F.lit(prefix), r"^[a-z]+:(//)?", "")
    return F.when(
        F.startswith(stripped, bare), F.substring(stripped, F.length(bare) + 1, 1 << 30)
    ).otherwise(path_col)


def number_lines(df: DataFrame, file_col: str = "_file", split_col: str | None = None) -> DataFrame:
    """Add ``line_no``: the 0-based position of each row within its file.

    ``df`` must come straight from a file scan (row order within a split is
    file order) and carry the file path in ``file_col``; the split's start
    offset is read from the scan metadata, or from ``split_col`` when given.
    """
    spark = df.sparkSession
    split = F.col(split_col) if split_col else F.col("_metadata.file_block_start")
    tagged = df.withColumn("_split", split).withColumn("_rid", F.monotonically_increasing_id())
    splits = tagged.groupBy(file_col, "_split").agg(
        F.min("_rid").alias("_first_rid"), F.count(F.lit(1)).alias("_rows")
    )
    w = Window.partitionBy(file_col).orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(w), F.lit(0)))
    splits = splits.select(file_col, "_split", "_first_rid", "_offset")
    joined = tagged.join(
        broadcast_if_small(spark, splits, "file splits"), [file_col, "_split"], "inner"
    )
    return joined.withColumn(
        "line_no", (F.col("_rid") - F.col("_first_rid") + F.col("_offset")).cast("bigint")
    ).drop("_split", "_rid", "_first_rid", "_offset")


def read_text_lines(
    spark: SparkSession,
    paths: str | list[str],
    root: str | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Read text files (gzip and bz2 are decompressed) as raw numbered lines.

    Returns (source_file, line_no, line). ``source_file`` is the path
    relative to ``root`` when given. A partition column ``source_file`` in
    the folder layout, as written by :func:`write_text_files`, wins.
    """
    # Only a line feed ends a line: a carriage return inside one belongs to it.
    reader = spark.read.format("text").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    if isinstance(paths, str):
        paths = [paths]
    raw = reader.load(paths)
    raw = raw.withColumn("_file", F.col("_metadata.file_path"))
    numbered = number_lines(raw, "_file")
    if "source_file" in raw.columns:
        # Taken from the path, since a partition column of digits is read as a number.
        name = partition_value(F.col("_file"), "source_file")
    else:
        name = relative_name(F.col("_file"), root)
    return numbered.select(
        name.alias("source_file"), "line_no", F.col("value").alias("line")
    )


def write_text_files(
    lines: DataFrame,
    root: str,
    file_col: str = "source_file",
    order_col: str = "line_no",
    text_col: str = "line",
    compression: str = "gzip",
) -> None:
    """Write one compressed text file per distinct ``file_col`` value.

    Rows of one file are written by one task in ``order_col`` order. The
    file name is kept as the partition value of its folder, so reading the
    root back with :func:`read_text_lines` restores it exactly.
    """
    (
        lines.repartition(file_col)
        .sortWithinPartitions(file_col, order_col)
        .select(file_col, text_col)
        .write.mode("errorifexists")
        .partitionBy(file_col)
        .option("compression", compression)
        .text(root)
    )


def partition_value(path_col, key: str):
    """Decoded value of ``key=value`` in a file path written with partitionBy."""
    # The writer escapes the value, and the path escapes that once more.
    return _decoded(_decoded(F.regexp_extract(path_col, rf"/{key}=([^/]*)/", 1)))
