"""Erasing viewers from tables kept in partition folders, so that a stop loses nothing.

Replacing a folder takes it away for a moment.  What stays of every folder
concerned is therefore written to a journal first, in full.  Only then are the
folders replaced, from the journal.  Started again after a stop, a run goes back
to the journal if it was complete, and otherwise to the tables, which are then
still untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasteprint.sources.sinks import read_if_written, replace_partitions, replace_table


class NotErased(RuntimeError):
    """Rows of erased viewers are still in a table, for example because another job wrote to it meanwhile."""


@dataclass(frozen=True)
class KeptTable:
    """A table with a ``user_id`` column, stored in folders by the values of ``partitions``."""

    path: str
    schema: T.StructType
    partitions: tuple[str, ...]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path)


def stage_erasure(requests: DataFrame, tables: dict[str, KeptTable], journal: str) -> None:
    """Write to ``journal`` what the tables hold without the requested ``user_id``s, and what goes."""
    spark = requests.sparkSession
    users = replace_table(requests.where("user_id IS NOT NULL").select("user_id").distinct(), f"{journal}/requests")
    for name, table in tables.items():
        rows, folder = table.read(spark), list(table.partitions)
        removed = rows.join(users, "user_id", "left_semi").groupBy("user_id", *folder).agg(F.count(F.lit(1)).alias("n_rows"))
        removed = replace_table(removed, f"{journal}/{name}/removed")
        concerned = removed.select(*folder).distinct()
        replace_table(rows.join(concerned, folder, "left_semi").join(users, "user_id", "left_anti"), f"{journal}/{name}/kept")
    replace_table(users.limit(0), f"{journal}/complete")


def apply_erasure(spark: SparkSession, tables: dict[str, KeptTable], journal: str) -> None:
    """Replace the folders concerned by what the journal keeps of them.  Doing it again changes nothing."""
    for name, table in tables.items():
        folder = list(table.partitions)
        kept = spark.read.schema(table.schema).parquet(f"{journal}/{name}/kept")
        replace_partitions(kept, table.path, *folder)
        # Folders that lose all rows: no row is there to replace them.
        concerned = spark.read.parquet(f"{journal}/{name}/removed").select(*folder).distinct()
        others = T.StructType([f for f in table.schema if f.name not in folder])
        for row in concerned.join(kept, folder, "left_anti").collect():  # at most one for each folder
            place = "/".join(f"{column}={row[column]}" for column in folder)
            replace_table(spark.createDataFrame([], others), f"{table.path}/{place}")


def erase_viewers(requests: DataFrame, tables: dict[str, KeptTable], journal: str) -> DataFrame:
    """Erase the viewers of ``requests(user_id)`` from all ``tables``; returns a receipt for each.

    A receipt has, for each table, the rows removed and the number of folders they
    lay in: ``(user_id, <name>_rows, <name>_folders, ...)``.  ``journal`` is a
    folder for these requests alone.  Call again with the same arguments after a
    stop.  Other rows stay as they were, repeated ones and null users too; no other
    job may write to the tables until the call returns.
    """
    spark = requests.sparkSession
    if read_if_written(spark, f"{journal}/complete", "user_id string") is None:
        stage_erasure(requests, tables, journal)
    apply_erasure(spark, tables, journal)
    users = spark.read.parquet(f"{journal}/requests")
    receipts = users
    for name, table in tables.items():
        if not table.read(spark).join(users, "user_id", "left_semi").isEmpty():
            raise NotErased(f"{table.path} still has rows of erased viewers")
        removed = spark.read.parquet(f"{journal}/{name}/removed").groupBy("user_id")
        own = removed.agg(F.sum("n_rows").alias(f"{name}_rows"), F.count(F.lit(1)).alias(f"{name}_folders"))
        receipts = receipts.join(own, "user_id", "left")
    return receipts.na.fill(0)
