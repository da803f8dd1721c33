"""Jobs over the live feed's located posts, one function of (spark, tables_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwaal.operators.scoring import load_topic_snapshot
from kwaal.plans import locations
from kwaal.plans.queries import EXAMPLE_SECRET, TOPIC_REPORT
from kwaal.plans.tables import table
from kwaal.session import work_dir


def topic_map(spark: SparkSession, d: str) -> DataFrame:
    """Per day and half-degree cell, live posts and those about the topic."""
    vectors = table(spark, d, "vectors")
    posts = locations.located_posts(table(spark, d, "status_feed"), EXAMPLE_SECRET)
    return locations.topic_map(posts, load_topic_snapshot(table(spark, d, "reports"), vectors), vectors, TOPIC_REPORT)


def predict_locations(spark: SparkSession, d: str) -> DataFrame:
    """Positions of live posts, learned from the posts with a point and an odd id; those are left out."""
    path = work_dir(spark, "locations")
    locations.located_posts(table(spark, d, "status_feed"), EXAMPLE_SECRET).write.parquet(f"{path}/posts")
    posts = spark.read.parquet(f"{path}/posts")
    known = F.col("lon").isNotNull() & F.col("lat").isNotNull() & (F.abs(F.col("url").cast("bigint")) % 2 == 1)
    known = F.coalesce(known, F.lit(False))
    locations.train_locations(posts.where(known), f"{path}/model")
    return locations.predict_locations(posts.where(~known), f"{path}/model")
