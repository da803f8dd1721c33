"""Semicolon-separated CSV exports with Dutch headers.

Cells are read by header name as strings; no type is inferred. Quoted cells
may hold the separator, doubled quotes and newlines, so files are parsed in
multi-line mode (a file is then one split, read by one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kwaal.schemas import EXPORT_CSV, EXPORT_ROW_COLUMNS
from kwaal.sources.files import relative_name, number_lines

_CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_export(
    spark: SparkSession, paths: str | list[str], root: str | None = None, glob: str | None = None
) -> DataFrame:
    """Export rows: (source_file, row_no, datum, url, type, auteur, bericht_tekst).

    ``row_no`` is the 0-based data row in its file; a newline inside a quoted
    cell does not start a row. Columns are matched by header name. With
    ``glob`` only matching files below the paths are read.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.format("csv").options(**_CSV_OPTIONS).option("enforceSchema", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    schema = EXPORT_CSV
    if not glob and _has_partition_column(spark, paths):
        schema = T.StructType(EXPORT_CSV.fields + [T.StructField("source_file", T.StringType())])
    raw = reader.schema(schema).load(paths)
    raw = raw.withColumn("_file", F.col("_metadata.file_path"))
    numbered = number_lines(raw, "_file")
    name = F.col("source_file") if "source_file" in raw.columns else relative_name(F.col("_file"), root)
    return numbered.select(
        name.alias("source_file"),
        F.col("line_no").alias("row_no"),
        "datum",
        "url",
        "type",
        "auteur",
        F.col("`bericht tekst`").alias("bericht_tekst"),
    )


def _has_partition_column(spark: SparkSession, paths: list[str]) -> bool:
    """True when the files sit in ``source_file=...`` folders (our own writer)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        path = jvm_path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path) and fs.getFileStatus(path).isDirectory():
            for st in fs.listStatus(path):
                if st.getPath().getName().startswith("source_file="):
                    return True
    return False


def write_csv_export(rows: DataFrame, root: str) -> None:
    """One CSV file per ``source_file``: the export header, rows in ``row_no`` order.

    Cells holding ';', quotes or newlines are quoted with doubled inner
    quotes. Empty and null cells are both written empty.
    """
    (
        rows.repartition("source_file")
        .sortWithinPartitions("source_file", "row_no")
        .select(
            "source_file",
            *[F.col(c if c != "bericht tekst" else "bericht_tekst").alias(c) for c in EXPORT_ROW_COLUMNS],
        )
        .write.mode("errorifexists")
        .partitionBy("source_file")
        .option("sep", ";")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(root)
    )
