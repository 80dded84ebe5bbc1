"""Explicit schemas of the inputs and of the published output."""

from __future__ import annotations

from pyspark.sql import types as T

TAG_ENTRY = T.StructType(
    [T.StructField("tag", T.StringType()), T.StructField("relevance", T.StringType())]
)

HISTORY = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("item_ids", T.ArrayType(T.StringType())),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("platform", T.StringType()),
    ]
)

RAW_CATALOG = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField(
            "meta",
            T.StructType(
                [
                    T.StructField("l2_tags", T.ArrayType(TAG_ENTRY)),
                    T.StructField("l1_genre", T.StringType()),
                ]
            ),
        ),
        T.StructField("actors", T.ArrayType(T.StringType())),
        T.StructField("directors", T.ArrayType(T.StringType())),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("language", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

CATALOG = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("tags", T.ArrayType(TAG_ENTRY)),
        T.StructField("actors", T.ArrayType(T.StringType())),
        T.StructField("directors", T.ArrayType(T.StringType())),
    ]
)

RAW_TOPICS = T.StructType(
    [
        T.StructField("topic_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("published_count", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

IDF = T.StructType(
    [
        T.StructField("tag", T.StringType()),
        T.StructField("idf", T.DoubleType()),
        T.StructField("computed_on", T.DateType()),
    ]
)

OUTPUT = T.StructType(
    [
        T.StructField("tag_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("tag_name", T.StringType()),
        T.StructField("tag_score", T.DoubleType()),
        T.StructField("type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("version", T.StringType()),
    ]
)

#: Documents of the topic database as JSON texts, with their place in the export.
TOPIC_DOCUMENTS = T.StructType([T.StructField("line", T.LongType()), T.StructField("document", T.StringType())])
