"""Publishing the topic table.

The table lives under ``root/day=YYYY-MM-DD/model=<label>/``.  Two modes:

* ``append`` adds files, so running a day twice doubles its rows;
* ``replace`` rewrites only the partitions present in the written rows
  (dynamic partition overwrite).  Output is staged in a hidden folder and
  moved into place when the job commits, so a run stopped midway leaves the
  previous contents visible and a rerun is idempotent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasteprint import schemas
from tasteprint.config import OUTPUT_COLUMNS
from tasteprint.sources.history import as_date

PUBLISHED = T.StructType(
    list(schemas.OUTPUT.fields) + [T.StructField("day", T.DateType())]
)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The table at ``path`` (without rows if no file was written yet), or nothing if there is no such folder."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def replace_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Replace the partitions that occur in ``rows``; the others stay."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)


def _with_day(topics: DataFrame, as_of: str | dt.date) -> DataFrame:
    return topics.select(*OUTPUT_COLUMNS, F.lit(as_date(as_of)).alias("day"))


def append_topics(topics: DataFrame, root: str, as_of: str | dt.date) -> None:
    """Append rows under ``day=as_of/model=...``, as the original sink did."""
    _with_day(topics, as_of).write.mode("append").partitionBy("day", "model").parquet(root)


def replace_topics(topics: DataFrame, root: str, as_of: str | dt.date, files: int | None = None) -> None:
    """Replace only the ``day=as_of/model=...`` partitions present in ``topics``.

    ``files`` fixes the number of output files (one shuffle); by default the
    final stage's partitions, coalesced by adaptive execution, are written.
    """
    rows = _with_day(topics, as_of)
    if files:
        rows = rows.repartition(files)
    replace_partitions(rows, root, "day", "model")


def clear_topics(spark: SparkSession, root: str, as_of: str | dt.date, model: str) -> None:
    """Replace ``day=as_of/model=model`` by an empty partition; a dynamic overwrite leaves it alone when no row is written."""
    columns = [f for f in schemas.OUTPUT.fields if f.name != "model"]
    empty = spark.createDataFrame([], T.StructType(columns))
    empty.write.mode("overwrite").parquet(f"{root}/day={as_date(as_of)}/model={model}")


def read_published(
    spark: SparkSession, root: str, as_of: str | dt.date, model: str | None = None
) -> DataFrame:
    """Rows of one published day (optionally one model), in output column order."""
    df = spark.read.schema(PUBLISHED).option("basePath", root).parquet(root)
    df = df.where(F.col("day") == F.lit(as_date(as_of)))
    if model is not None:
        df = df.where(F.col("model") == model)
    return df.select(*OUTPUT_COLUMNS)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Replace the whole table at ``path``, which ``rows`` must not read; returns it as written."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
