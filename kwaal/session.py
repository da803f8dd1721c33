"""Session-level helpers: working folders, size-checked broadcasts, settings."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger("kwaal")

# Largest side (in estimated bytes) that is ever broadcast. Dimension tables
# above it take a shuffle join instead.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Number of rows of a small side above which it is never broadcast, whatever
# its estimated size.
BROADCAST_LIMIT_ROWS = 2_000_000


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset on a local-mode session (one machine, so local disk is
    shared by every task) a fresh temporary folder is set; on a cluster an
    unset folder is an error, since machine-local folders are not shared.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="kwaal-"))
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at shared storage "
        "(for example an HDFS or object-store folder) before running store jobs"
    )


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's outputs."""
    base = checkpoint_base(spark).rstrip("/")
    tail = "/".join(p.strip("/") for p in parts if p)
    return "/".join(x for x in (base, "kwaal", tail, uuid.uuid4().hex) if x)


def row_count_at_most(df: DataFrame, limit: int) -> int | None:
    """Row count of ``df`` if it is at most ``limit``, else None.

    Only ``limit + 1`` rows are ever counted, so a huge side costs no more
    than a small one.
    """
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def broadcast_if_small(
    spark: SparkSession,
    df: DataFrame,
    what: str,
    row_bytes: int = 256,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Mark ``df`` for broadcast when its checked size is under the limit.

    The size is the counted row count (at most the row limit) times an
    estimated row width; past the limit the side is returned unmarked and the
    planner shuffles both sides instead.
    """
    max_rows = min(BROADCAST_LIMIT_ROWS, max(1, limit_bytes // max(row_bytes, 1)))
    n = row_count_at_most(df, max_rows)
    if n is None:
        log.info("%s: more than %d rows, shuffle join", what, max_rows)
        return df
    return F.broadcast(df)


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder, or set ``default`` where unset."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(default)
    try:
        spark.conf.set("spark.checkpoint.dir", default)
    except Exception:  # a static setting on some deployments
        log.info("spark.checkpoint.dir is static here; using the context's folder")
    return default
