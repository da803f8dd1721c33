"""Topic reports applied to authors, to cases of illness, to changes of the reports and to the vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwaal.operators.reports import WORDVEC, active_reports
from kwaal.operators.scoring import TopicSnapshot, cosines, load_topic_snapshot, score_messages, usable_vectors, vocabulary_filter
from kwaal.operators.store import utc_day

# Means and cosines this close count as equal.
TIE = 1e-9


def author_topic_groups(msgs: DataFrame, reports: DataFrame, vectors: DataFrame) -> DataFrame:
    """Each author's closest topic: author, messages, scored, topic, mean_score.

    ``msgs`` has ``_id``, ``author``, ``type`` and ``message_words``. The topic is
    the usable report with the highest mean score over the author's messages that
    have a known word; near ties go to the first name. Counts combine before the
    shuffle, so an author of very many messages costs a row per task and report.
    """
    snap = load_topic_snapshot(reports, vectors)
    scores = score_messages(msgs, snap, vectors, ["_id", "author"]).filter(F.col("n") > 0)
    names = F.create_map(*(F.lit(x) for r in snap.reports for x in (r.report_id, r.name))) if snap.reports else None
    means = scores.groupBy("author", "report_id").agg(F.avg("score").alias("mean"), F.count("*").alias("scored"))
    topic = F.struct((names[F.col("report_id")] if names is not None else F.lit(None).cast("string")).alias("name"), "mean")
    topics = means.groupBy("author").agg(F.max("scored").alias("scored"), F.collect_list(topic).alias("topics"))
    highest = F.array_max(F.transform("topics", lambda t: t["mean"]))
    best = F.array_min(F.filter("topics", lambda t: t["mean"] >= highest - TIE))
    topics = topics.select(F.col("author").alias("_author"), "scored", best.alias("best"))
    if not snap.reports:  # no topic, but messages may still have known words
        known = vocabulary_filter(msgs, usable_vectors(vectors, snap.dim), ["author"]).where(F.col("n") > 0)
        topics = known.groupBy(F.col("author").alias("_author")).agg(F.count("*").alias("scored")).join(topics.drop("scored"), "_author", "left")
    counts = msgs.groupBy("author").agg(F.count("*").alias("messages"))
    return counts.join(topics, F.col("author").eqNullSafe(F.col("_author")), "left").select(
        "author",
        "messages",
        F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"),
        F.col("best.name").alias("topic"),
        F.col("best.mean").alias("mean_score"),
    )


def _hits(msgs: DataFrame, topics: TopicSnapshot, vectors: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    """``keys`` and ``name`` of every message that scores at least ``threshold`` for a report."""
    if not topics.reports:
        return msgs.select(*keys, F.lit("").alias("name")).limit(0)
    names = F.create_map(*(F.lit(x) for r in topics.reports for x in (r.report_id, r.name)))
    scores = score_messages(msgs, topics, vectors, keys).where(F.col("score") >= threshold)
    return scores.select(*keys, names[F.col("report_id")].alias("name"))


def topic_episodes(
    msgs: DataFrame, reports: DataFrame, vectors: DataFrame, report: str, threshold: float = 0.5, gap_days: int = 7
) -> DataFrame:
    """Each author's posts about a topic, joined to episodes: author, first_post, last_post, posts.

    A post that comes more than ``gap_days`` times 24 hours after the author's
    last one begins a new episode. ``msgs`` has ``_id``, ``author``, ``type``,
    ``date`` and ``message_words``; undated ones are left out. Posts of one day
    always belong together and are counted before the sorting, so an author has
    a row for each day, however much they post.
    """
    topics = load_topic_snapshot(reports.where(F.col("name") == report), vectors)
    ill = _hits(msgs.where("date IS NOT NULL"), topics, vectors, ["_id", "author", "date"], threshold)
    days = ill.groupBy("author", utc_day(F.col("date")).alias("day")).agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.count("*").alias("posts")
    )
    in_order = Window.partitionBy("author").orderBy("day")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.coalesce(pause > gap_days * 86_400_000_000, F.lit(True)).cast("int")
    numbered = days.withColumn("begins", begins).withColumn("episode", F.sum("begins").over(in_order))
    return numbered.groupBy("author", "episode").agg(
        F.min("first").alias("first_post"), F.max("last").alias("last_post"), F.sum("posts").alias("posts")
    ).drop("episode")


def report_change_impact(
    msgs: DataFrame, old: DataFrame, new: DataFrame, vectors: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """What changed report definitions would do to the hits of stored messages, without storing anything.

    Per name of a report that is usable in the ``old`` or ``new`` definitions:
    hits_before, hits_after (null where it isn't usable), and the messages
    gained and lost. ``msgs`` has ``_id``, ``type`` and ``message_words``.
    Reports that aren't usable are named in the log with their unknown seeds.
    """
    topics = [load_topic_snapshot(reports, vectors) for reports in (old, new)]
    before, after = (_hits(msgs, t, vectors, ["_id"], threshold) for t in topics)
    sides = before.withColumn("side", F.lit(1)).union(after.withColumn("side", F.lit(2)))
    # 1: only before, 2: only after, 3: both
    messages = sides.groupBy("name", "_id").agg(F.bit_or("side").alias("sides"))
    counts = messages.groupBy("name").agg(*(F.count_if(F.col("sides") == n).alias(f"n{n}") for n in (1, 2, 3)))
    usable = [{r.name for r in t.reports} for t in topics]
    rows = [(name, name in usable[0], name in usable[1]) for name in sorted(usable[0] | usable[1])]
    names = msgs.sparkSession.createDataFrame(rows, "name string, before boolean, after boolean")
    told = names.join(counts, "name", "left").na.fill(0, ["n1", "n2", "n3"])
    return told.select(
        "name",
        F.when(F.col("before"), F.col("n1") + F.col("n3")).alias("hits_before"),
        F.when(F.col("after"), F.col("n2") + F.col("n3")).alias("hits_after"),
        F.col("n2").alias("gained"),
        F.col("n1").alias("lost"),
    )


def suggest_seed_words(reports: DataFrame, vectors: DataFrame, msgs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words closest to each usable report's seeds: name, rank, word, cosine, messages.

    Seeds of the report itself are left out. ``messages`` counts the rows of
    ``msgs`` whose ``message_words`` hold the word.
    """
    topics = load_topic_snapshot(reports, vectors)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = cosines(np.array(batch["vector"].tolist(), np.float64).reshape(len(batch), topics.dim), topics.reports)
            for i, report in enumerate(topics.reports):
                yield pd.DataFrame({"report_id": report.report_id, "name": report.name, "word": batch["word"], "cosine": near[:, i]})

    near = usable_vectors(vectors, topics.dim).mapInPandas(compare, "report_id string, name string, word string, cosine double")
    seeds = active_reports(reports, WORDVEC).select("report_id", F.explode("parameters").alias("word"))
    closest = Window.partitionBy("report_id").orderBy(F.desc("cosine"), "word")
    ranked = near.join(seeds, ["report_id", "word"], "left_anti").withColumn("rank", F.row_number().over(closest))
    top = ranked.filter(F.col("rank") <= k)
    used = msgs.select(F.explode(F.array_distinct("message_words")).alias("word")).groupBy("word")
    return top.join(used.agg(F.count("*").alias("messages")), "word", "left").select(
        "name", "rank", "word", "cosine", F.coalesce("messages", F.lit(0)).alias("messages")
    )
