"""Report definitions: which analyses run, and their seed words.

A report is an analysis definition (name, type, mode, seed words), not an
output. The table is a small dimension: jobs read it once at start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwaal.functions.hashing import object_id
from kwaal.schemas import REPORT
from kwaal.session import broadcast_if_small

WORDVEC = "wordvec"
NLP = "nlp"

# The default report: word vectoring against seven Dutch illness words.
DEFAULT_REPORT_NAME = "Word vectoring"
DEFAULT_SEEDS = ["ziek", "griep", "verkouden", "keelpijn", "spierpijn", "koorts", "hoesten"]

REPORT_FIELDS = ["_id", "enabled", "type", "mode", "parameters"]


def report_id(df_id: Column, name: Column) -> Column:
    """The report's ``_id``, or the first 24 hex of SHA-256 of its name."""
    return F.coalesce(df_id, object_id(name))


def report_type(col: Column) -> Column:
    """A missing type means the word-vector analysis."""
    return F.coalesce(col, F.lit(WORDVEC))


def active_reports(reports: DataFrame, type_: str | None = None) -> DataFrame:
    """Enabled reports with their effective type and id; optionally of one type."""
    out = reports.filter(F.col("enabled") == F.lit(True)).select(
        "name",
        report_id(F.col("_id"), F.col("name")).alias("report_id"),
        report_type(F.col("type")).alias("type"),
        "mode",
        "parameters",
    )
    if type_ is not None:
        out = out.filter(F.col("type") == type_)
    return out


def seed_vocabulary_check(reports: DataFrame, vectors: DataFrame) -> DataFrame:
    """For every active word-vector report: its seeds without a vector, and a status.

    status is ``no_seeds`` (empty list), ``unknown_seeds`` or ``ok``. Seeds are
    compared exactly, case-sensitive. Only ``ok`` reports are scored.
    """
    spark = reports.sparkSession
    rep = active_reports(reports, WORDVEC)
    seeds = rep.select(
        "name", F.posexplode_outer(F.coalesce("parameters", F.array().cast("array<string>"))).alias("pos", "seed")
    )
    seeds = broadcast_if_small(spark, seeds, "report seeds")
    known = vectors.select(F.col("word").alias("seed"), F.lit(True).alias("_known"))
    tagged = seeds.join(known, "seed", "left")
    per = tagged.groupBy("name").agg(
        F.count("seed").alias("_n"),
        F.sort_array(
            F.collect_list(F.when(F.col("_known").isNull() & F.col("seed").isNotNull(), F.struct("pos", "seed")))
        ).alias("_unknown"),
    )
    unknown = F.array_distinct(F.transform("_unknown", lambda x: x["seed"]))
    return per.select(
        "name",
        unknown.alias("unknown_seeds"),
        F.when(F.col("_n") == 0, F.lit("no_seeds"))
        .when(F.size(unknown) > 0, F.lit("unknown_seeds"))
        .otherwise(F.lit("ok"))
        .alias("status"),
    )


def upsert_reports(reports: DataFrame, updates: DataFrame, seq_col: str = "update_seq") -> DataFrame:
    """Apply report definitions by exact name, in ``seq_col`` order.

    A non-null field of an update overwrites; a null leaves the value. New
    names are inserted with the given fields. A null ``_id`` finally becomes
    the SHA-256-derived id of the name. One row per name.
    """
    base = reports.select(
        "name", *REPORT_FIELDS, F.lit(0).alias("_tier"), F.lit(None).cast("bigint").alias("_seq")
    )
    upd = updates.select(
        "name", *REPORT_FIELDS, F.lit(1).alias("_tier"), F.col(seq_col).cast("bigint").alias("_seq")
    )
    rows = base.unionByName(upd)
    # The last non-null value of each field in (tier, seq) order wins.
    w = Window.partitionBy("name").orderBy("_tier", "_seq").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged = rows.select(
        "name", *[F.last(F.col(c), ignorenulls=True).over(w).alias(c) for c in REPORT_FIELDS]
    ).dropDuplicates(["name"])
    return merged.select(
        "name",
        report_id(F.col("_id"), F.col("name")).alias("_id"),
        "enabled",
        "type",
        "mode",
        "parameters",
    )


def initialize_report_store(
    reports: DataFrame,
    name: str = DEFAULT_REPORT_NAME,
    seeds: list[str] | None = None,
) -> DataFrame:
    """Upsert the default word-vector report and give every report an id.

    Fails when two stored reports share a name: names are the unique key.
    Running it twice gives the same table.
    """
    seeds = list(DEFAULT_SEEDS if seeds is None else seeds)
    check_unique_names(reports)
    spark = reports.sparkSession
    update = spark.createDataFrame(
        [(name, None, True, None, None, seeds, 1)],
        "name string, _id string, enabled boolean, type string, mode string, "
        "parameters array<string>, update_seq bigint",
    )
    return upsert_reports(reports.select(*[f.name for f in REPORT.fields]), update)


def check_unique_names(reports: DataFrame) -> None:
    """Raise when a report name occurs twice (exact comparison)."""
    dup = reports.groupBy("name").count().filter(F.col("count") > 1).limit(5).collect()
    if dup:
        raise ValueError(f"report names must be unique; repeated: {[r['name'] for r in dup]}")
