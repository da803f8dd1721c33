"""Jobs on the illness signal in the stored messages, one function of (spark, tables_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwaal.operators.reports import upsert_reports
from kwaal.operators.store import flatten_messages, utc_day
from kwaal.operators.topics import report_change_impact as change_impact
from kwaal.operators.topics import topic_episodes
from kwaal.plans.queries import TOPIC_REPORT
from kwaal.plans.tables import table
from kwaal.session import work_dir


def illness_episodes(spark: SparkSession, d: str) -> DataFrame:
    """Episodes of illness by author; also writes how many begin on each UTC day."""
    messages = flatten_messages(table(spark, d, "stored_messages"))
    path = work_dir(spark, "episodes")
    topic_episodes(messages, table(spark, d, "reports"), table(spark, d, "vectors"), TOPIC_REPORT).write.parquet(f"{path}/episodes")
    episodes = spark.read.parquet(f"{path}/episodes")
    begun = episodes.groupBy(utc_day(F.col("first_post")).alias("day")).agg(F.count("*").alias("episodes"))
    begun.write.parquet(f"{path}/begun_by_day")
    return episodes


def report_change_impact(spark: SparkSession, d: str) -> DataFrame:
    """Hits that each topic would gain and lose if the pending report updates went live."""
    reports = table(spark, d, "reports")
    changed = upsert_reports(reports, table(spark, d, "report_updates"))
    return change_impact(flatten_messages(table(spark, d, "stored_messages")), reports, changed, table(spark, d, "vectors"))
