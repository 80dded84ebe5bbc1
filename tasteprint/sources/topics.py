"""Topic dimension and IDF weight readers.

The topic list is an editorial dimension that the jobs read as a table
(Parquet here; any Spark data source works through ``format``/``options``)
instead of pulling it through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteprint import schemas


def load_topics(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Raw topic rows under the explicit schema."""
    reader = spark.read.format(fmt).schema(schemas.RAW_TOPICS)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def normalize_topics(topics: DataFrame) -> DataFrame:
    """Rename to the enrichment names: ``tag_id`` and ``tag_name``, ids as strings."""
    return topics.select(
        F.col("topic_id").cast("string").alias("tag_id"),
        F.col("name").alias("tag_name"),
        F.col("type"),
        F.col("category"),
        F.col("parent_id").cast("string").alias("parent_id"),
        F.col("published_count").cast("long").alias("published_count"),
    )


def read_topics(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """The normalised topic dimension; a column that is null everywhere still loads."""
    return normalize_topics(load_topics(spark, path, fmt, options))


def read_idf(spark: SparkSession, path: str) -> DataFrame:
    """The day's weight table as ``(tag, idf)``."""
    return spark.read.schema(schemas.IDF).parquet(path).select("tag", "idf")


def _vector_decoder():
    """Decode ``.npy`` payloads into ``(position, idf)`` rows, on the executors.

    Nested so the function travels to the workers with the query.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import io

        import numpy as np

        for pdf in batches:
            for content in pdf["content"]:
                vec = np.load(io.BytesIO(bytes(content)), allow_pickle=False).astype("float64").ravel()
                yield pd.DataFrame({"position": np.arange(len(vec), dtype="int32"), "idf": vec})

    return decode


def read_positional_idf(spark: SparkSession, path: str, vocabulary: DataFrame) -> DataFrame:
    """Weights stored as a NumPy vector indexed by tag position.

    ``vocabulary`` is ``(tag, position)`` (see ``tag_vocabulary_index``).
    The file is read with the ``binaryFile`` source and decoded on the
    executors; positions past the vector's end get no weight, which the
    scoring turns into 0.0.
    """
    raw = spark.read.format("binaryFile").load(path).select("content")
    vec = raw.mapInPandas(_vector_decoder(), "position int, idf double")
    return vocabulary.join(vec, "position", "inner").select("tag", "idf")


def named_weights(vectors: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``(day, tag, idf)`` from ``vectors(day, weights)``: one row for each day and tag of ``vocabulary(tag, position)``.

    A weight that is missing, null or not a number is 0.0; surplus weights at the
    end are ignored.  Days with a null vector give no rows.
    """
    n_tags = vocabulary.count()
    padded = F.slice(F.concat("weights", F.array_repeat(F.lit(0.0), n_tags)), 1, n_tags)
    weights = vectors.where("weights IS NOT NULL").select("day", F.posexplode(padded).alias("position", "idf"))
    idf = F.coalesce(F.nanvl("idf", F.lit(0.0)), F.lit(0.0))
    return weights.join(vocabulary, "position").select("day", "tag", idf.alias("idf"))
