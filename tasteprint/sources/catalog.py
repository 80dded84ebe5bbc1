"""Catalog reader: the day's movie and TV snapshots as one flat table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteprint import schemas


def flatten_catalog(raw: DataFrame, kind: str) -> DataFrame:
    """Project one snapshot onto the flat catalog schema, tagging its kind."""
    return raw.select(
        F.col("item_id"),
        F.col("title"),
        F.lit(kind).alias("kind"),
        F.col("meta.l2_tags").alias("tags"),
        F.col("actors"),
        F.col("directors"),
    )


def read_catalog(spark: SparkSession, movie_path: str, tv_path: str) -> DataFrame:
    """Movie rows (kind ``movie``) followed by TV rows (kind ``tv``).

    An id present in both snapshots yields two rows; nothing is trimmed,
    case-folded or deduplicated.  Only the columns the jobs use are read.
    """
    movies = flatten_catalog(spark.read.schema(schemas.RAW_CATALOG).parquet(movie_path), "movie")
    tv = flatten_catalog(spark.read.schema(schemas.RAW_CATALOG).parquet(tv_path), "tv")
    return movies.unionByName(tv)
