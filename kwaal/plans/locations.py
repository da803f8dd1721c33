"""Where live posts come from: an illness map by area, and positions for posts that have none.

The location model keeps, for each word, where posts with it lie and how widely
they spread. A word that is used everywhere says nothing about a post; one used
in a single town says a lot. A prediction weighs the words of a post by that.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kwaal.operators.ingest import normalize_status
from kwaal.operators.scoring import TopicSnapshot, salted_join, score_messages
from kwaal.operators.store import utc_day
from kwaal.plans.prepare import prepare_messages
from kwaal.sources.status_feed import NL_BOX, filter_bbox, parse_status_feed

CELL_DEGREES = 0.5
# A word's mean and spread start from those of all posts, as if seen in so many of them.
PRIOR_POSTS = 10
_PLACE = ["place_west", "place_south", "place_east", "place_north"]
_AXES = ("lon", "lat")


def first_statuses(feed: DataFrame) -> DataFrame:
    """Parsed statuses, one for each id: the one that landed first, equal times by payload."""
    statuses = parse_status_feed(feed, ["payload"]).where("kind = 'status'")
    first = F.min_by(F.struct(*statuses.columns), F.struct("landed_at", "payload")).alias("first")
    return statuses.groupBy("id").agg(first).select("first.*")


def located_posts(feed: DataFrame, secret: str, box=NL_BOX, raw_lang: str = "nl") -> DataFrame:
    """Prepared messages of a feed with their point (``lon``, ``lat``) and place box; a status counts once."""
    statuses = filter_bbox(first_statuses(feed), box).where(F.col("lang") == raw_lang)
    return prepare_messages(normalize_status(statuses, [*_AXES, *_PLACE]), secret)


def topic_map(posts: DataFrame, topics: TopicSnapshot, vectors: DataFrame, report: str, threshold: float = 0.5) -> DataFrame:
    """Per UTC day and map cell: dated posts, those that score at least ``threshold`` for a report, and their share.

    A post without a point lies in the middle of its place box. A report that
    isn't usable has no hits.
    """
    has_point = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    lon = F.when(has_point, F.col("lon")).otherwise((F.col("place_west") + F.col("place_east")) / 2)
    lat = F.when(has_point, F.col("lat")).otherwise((F.col("place_south") + F.col("place_north")) / 2)
    cells = posts.where("date IS NOT NULL").select(
        "url",
        "type",
        "message_words",
        utc_day(F.col("date")).alias("day"),
        (F.floor(lon / CELL_DEGREES) * CELL_DEGREES).cast("double").alias("cell_west"),
        (F.floor(lat / CELL_DEGREES) * CELL_DEGREES).cast("double").alias("cell_south"),
    )
    keys = ["day", "cell_west", "cell_south"]
    wanted = replace(topics, reports=[r for r in topics.reports if r.name == report])
    scored = score_messages(cells, wanted, vectors, ["url", *keys]) if wanted.reports else cells.withColumn("score", F.lit(0.0))
    counted = scored.groupBy(*keys).agg(F.count("*").alias("posts"), F.count_if(F.col("score") >= threshold).alias("hits"))
    return counted.select(*keys, "posts", "hits", (F.col("hits") / F.col("posts")).alias("share"))


def _spread(axis: str, mean: Column) -> Column:
    """Sum of squared distances to ``mean``, from the count and the sums of an axis."""
    return F.greatest(F.col(f"{axis}_squares") - 2 * mean * F.col(f"{axis}_sum") + F.col("posts") * mean * mean, F.lit(0.0))


def _value(row: Row, name: str) -> Column:
    return F.lit(row[name]).cast("double")


def train_locations(posts: DataFrame, path: str) -> None:
    """Learn where words are used from posts with a point, and save the model as two tables below ``path``.

    ``all`` has one row with the mean, variance and range of the points;
    ``words`` has each word's mean and how much it narrows a position down.
    A word counts once for each post.
    """
    points = posts.where(" AND ".join(f"{a} IS NOT NULL" for a in _AXES))
    whole = [
        f(axis).cast("double").alias(f"{axis}_{name}")
        for axis in _AXES
        for name, f in (("mean", F.avg), ("variance", F.var_pop), ("low", F.min), ("high", F.max))
    ]
    points.agg(F.count("*").alias("posts"), *whole).write.parquet(f"{path}/all")
    every = posts.sparkSession.read.parquet(f"{path}/all").first()
    # Squares are taken around the mean of all points, so that they stay small and exact.
    offsets = points.select(
        F.explode(F.array_distinct("message_words")).alias("word"), *((F.col(a) - _value(every, f"{a}_mean")).alias(a) for a in _AXES)
    )
    sums = [f.alias(f"{a}_{n}") for a in _AXES for n, f in (("sum", F.sum(a)), ("squares", F.sum(F.col(a) * F.col(a))))]
    words = offsets.groupBy("word").agg(F.count("*").alias("posts"), *sums)
    columns = []
    for axis in _AXES:
        mean, of_all = F.col(f"{axis}_sum") / (F.col("posts") + PRIOR_POSTS), _value(every, f"{axis}_variance")
        variance = (_spread(axis, mean) + PRIOR_POSTS * (of_all + mean * mean)) / (F.col("posts") + PRIOR_POSTS)
        # How much narrower than all posts the word's posts lie, as a weight against the weight 1 of all posts.
        weight = F.when(variance > 0, F.greatest(of_all / variance - 1, F.lit(0.0))).otherwise(0.0)
        columns += [(mean + _value(every, f"{axis}_mean")).alias(f"{axis}_mean"), weight.alias(f"{axis}_weight")]
    words.select("word", *columns).write.parquet(f"{path}/words")


def predict_locations(posts: DataFrame, path: str, default: tuple[float, float] | None = None) -> DataFrame:
    """A position for every post from its words alone: ``url``, ``lon``, ``lat``, by the model saved in ``path``.

    The position is the mean of all training points and of the words' points,
    weighted by how much each word narrows it down. Without a known word it is
    the mean of all points, and without any training point ``default``, else the
    middle of the Netherlands. Posts with equal words get equal positions.
    """
    spark: SparkSession = posts.sparkSession
    every, words = spark.read.parquet(f"{path}/all").first(), spark.read.parquet(f"{path}/words")
    middle = default or ((NL_BOX[0] + NL_BOX[2]) / 2, (NL_BOX[1] + NL_BOX[3]) / 2)
    numbered = posts.select("url", F.array_distinct("message_words").alias("words"), F.monotonically_increasing_id().alias("row"))
    tokens = salted_join(numbered, ["url", "row"], "words", words)
    values = [f"{a}_{n}" for a in _AXES for n in ("mean", "weight")]
    # Added up in the order of the words, so that equal lists give equal sums to the last bit.
    found = tokens.groupBy("url", "row").agg(
        F.sort_array(F.collect_list(F.when(F.col("lon_weight").isNotNull(), F.struct("pos", *values)))).alias("known")
    )
    def position(axis: str, fallback: float) -> Column:
        mean, weight = f"{axis}_mean", f"{axis}_weight"
        weights = F.aggregate("known", F.lit(1.0), lambda total, w: total + w[weight])
        moved = F.aggregate("known", _value(every, mean), lambda total, w: total + w[mean] * w[weight])
        inside = F.least(F.greatest(moved / weights, _value(every, f"{axis}_low")), _value(every, f"{axis}_high"))
        return (inside if every["posts"] else F.lit(fallback)).alias(axis)

    return found.select("url", *map(position, _AXES, middle))
