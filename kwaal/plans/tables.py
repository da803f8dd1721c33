"""Named tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

# A scan split smaller than this is never worth spreading further.
MIN_SPLIT_BYTES = 256 * 1024


def _input_bytes(spark: SparkSession, path: str) -> int:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(jpath).getLength())


def table(spark: SparkSession, root: str, name: str, spread: bool = True) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``.

    A large input that scans as fewer splits than the cluster has cores (a
    file written as one row group) is spread by a round-robin repartition,
    so the text and scoring work runs on every core. Inputs that already
    scan as enough splits are returned as they are.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    if not spread:
        return df
    cores = spark.sparkContext.defaultParallelism
    want = min(cores, math.ceil(_input_bytes(spark, path) / MIN_SPLIT_BYTES))
    if want > 1 and df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
