"""Live statuses landed in files: payload parsing and the streaming source.

The live source of the pipeline is re-aimed at statuses already landed as
JSON payloads, one per row, with the time each landed. A payload is a status
of the public v1.1 layout or a ``delete`` / ``limit`` notice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwaal.schemas import STATUS, STATUS_FEED
from kwaal.sources.archive import is_json_object

# Bounding box round the Netherlands: west, south, east, north (degrees).
NL_BOX = (3.31497114423, 50.803721015, 7.09205325687, 53.5104033474)


def created_at_instant(col: Column) -> Column:
    """``Sun Jan 01 16:00:00 +0000 2017`` -> that UTC instant (null if unparsable).

    The weekday is cut off first; it adds nothing and the pattern letters for
    it are not accepted by the parser.
    """
    rest = F.regexp_replace(col, r"^\s*[A-Za-z]{3}\s+", "")
    return F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss Z yyyy"))


def parse_status_feed(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per feed row: kind (status, delete, limit, invalid) and status fields.

    The columns of ``feed`` named in ``keep`` are kept too.
    """
    payload = F.col("payload")
    keys = F.json_object_keys(payload)
    valid = is_json_object(payload)
    kind = (
        F.when(~valid, F.lit("invalid"))
        .when(F.array_contains(keys, "delete"), F.lit("delete"))
        .when(F.array_contains(keys, "limit"), F.lit("limit"))
        .otherwise(F.lit("status"))
    )
    s = F.from_json(payload, STATUS)
    # One parse per payload; ``inline`` keeps later filters (kind, box) from
    # being pushed below it and re-parsing the payload.
    parsed = feed.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("feed_file"),
                    F.col("landed_at"),
                    *keep,
                    kind.alias("kind"),
                    F.when(valid, s).alias("_s"),
                )
            )
        )
    )
    is_status = F.col("kind") == "status"
    corners = F.flatten(F.col("_s.place.bounding_box.coordinates"))
    lons = F.transform(corners, lambda p: F.element_at(p, 1))
    lats = F.transform(corners, lambda p: F.element_at(p, 2))
    has_place = F.size(corners) > 0
    point = F.col("_s.coordinates.coordinates")

    def st(c: Column) -> Column:
        return F.when(is_status, c)

    return parsed.select(
        "feed_file",
        "landed_at",
        *keep,
        "kind",
        F.when(is_status, F.col("_s.id"))
        .when(F.col("kind") == "delete", F.col("_s.delete.status.id"))
        .alias("id"),
        st(created_at_instant(F.col("_s.created_at"))).alias("created_at"),
        st(F.col("_s.text")).alias("text"),
        st(F.col("_s.lang")).alias("lang"),
        st(F.col("_s.user.name")).alias("user_name"),
        st(F.when(F.size(point) >= 2, F.element_at(point, 1))).alias("lon"),
        st(F.when(F.size(point) >= 2, F.element_at(point, 2))).alias("lat"),
        st(F.when(has_place, F.array_min(lons))).alias("place_west"),
        st(F.when(has_place, F.array_min(lats))).alias("place_south"),
        st(F.when(has_place, F.array_max(lons))).alias("place_east"),
        st(F.when(has_place, F.array_max(lats))).alias("place_north"),
    )


def in_box(
    west: float = NL_BOX[0],
    south: float = NL_BOX[1],
    east: float = NL_BOX[2],
    north: float = NL_BOX[3],
) -> Column:
    """Point inside the box (bounds included), or, lacking a point, a place box overlapping it."""
    has_point = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    point_in = F.col("lon").between(west, east) & F.col("lat").between(south, north)
    place_overlaps = (
        (F.col("place_west") <= east)
        & (F.col("place_east") >= west)
        & (F.col("place_south") <= north)
        & (F.col("place_north") >= south)
    )
    return F.coalesce(F.when(has_point, point_in).otherwise(place_overlaps), F.lit(False))


def filter_bbox(parsed: DataFrame, box: tuple[float, float, float, float] = NL_BOX) -> DataFrame:
    """Keep parsed statuses located in the box; notices and broken payloads go."""
    return parsed.filter((F.col("kind") == "status") & in_box(*box))


def read_status_feed(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Batch read of landed feed files (Parquet with the feed schema)."""
    return spark.read.schema(STATUS_FEED).parquet(*([paths] if isinstance(paths, str) else paths))


def read_status_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of landed feed files with the fixed feed schema."""
    reader = spark.readStream.schema(STATUS_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
