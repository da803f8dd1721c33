"""Fixed schemas of the engine's tables.

Every reader in the package applies one of these; nothing is ever inferred
from the data, so a dirty file can never change a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

RESULT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_words", T.ArrayType(T.StringType())),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("subjectivity", T.DoubleType()),
    ]
)
RESULTS = T.ArrayType(RESULT)

METADATA = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("source_import", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("message_words", T.ArrayType(T.StringType())),
    ]
)

MESSAGE = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("metadata", METADATA),
        T.StructField("reports", RESULTS),
    ]
)

# Flat message form produced by the importers (one column per metadata field).
FLAT_MESSAGE_COLUMNS = [
    "url",
    "date",
    "type",
    "source",
    "source_import",
    "lang",
    "message",
    "author",
]

# Store rows in flat form: what every store job returns.
STORE_COLUMNS = [
    "url",
    "_id",
    "message",
    "author",
    "date",
    "type",
    "source",
    "source_import",
    "lang",
    "message_words",
    "reports",
]

REPORT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("_id", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("type", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("parameters", T.ArrayType(T.StringType())),
    ]
)

VECTORS = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]
)

LEXICON = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("word", T.StringType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("subjectivity", T.DoubleType()),
        T.StructField("intensity", T.DoubleType()),
        T.StructField("negation", T.BooleanType()),
    ]
)

# One tweet of the gzip JSON-lines archive, as far as the importer reads it.
# `id` is read as a long by the JSON parser, exact to 64 bits (never a double).
ARCHIVE_TWEET = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("user", T.StructType([T.StructField("name", T.StringType())])),
    ]
)

# One live status or notice of the v1.1 streaming layout.
STATUS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField(
            "coordinates",
            T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))]),
        ),
        T.StructField(
            "place",
            T.StructType(
                [
                    T.StructField(
                        "bounding_box",
                        T.StructType(
                            [
                                T.StructField(
                                    "coordinates",
                                    T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))),
                                )
                            ]
                        ),
                    )
                ]
            ),
        ),
        T.StructField(
            "delete",
            T.StructType(
                [T.StructField("status", T.StructType([T.StructField("id", T.LongType())]))]
            ),
        ),
    ]
)

EXPORT_ROW_COLUMNS = ["datum", "url", "type", "auteur", "bericht tekst"]

# Raw CSV export: every cell a string, read by header name.
EXPORT_CSV = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_ROW_COLUMNS])

STATUS_FEED = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

WIKI_PAGE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ns", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField(
            "revision",
            T.StructType(
                [T.StructField("text", T.StructType([T.StructField("_VALUE", T.StringType())]))]
            ),
        ),
    ]
)
