"""Viewing-history reader.

History is stored by viewing day.  Either layout works: a root with
``day=YYYY-MM-DD`` folders (the window becomes a partition filter and only
the folders inside it are listed and read) or Parquet files with a ``day``
column (the window becomes a pushed row-group filter).  Missing days are
simply absent; an empty window is an error rather than an empty profile.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteprint import schemas
from tasteprint.config import DEFAULT_AS_OF


class EmptyHistoryWindow(ValueError):
    """Raised when no history day falls inside the requested window."""


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def window_bounds(as_of: str | dt.date, days: int) -> tuple[dt.date, dt.date]:
    """First and last day of a trailing window of ``days`` days ending ``as_of``."""
    end = as_date(as_of)
    return end - dt.timedelta(days=days - 1), end


def in_window(day: Column, as_of: str | dt.date, days: int) -> Column:
    lo, hi = window_bounds(as_of, days)
    return day.between(F.lit(lo), F.lit(hi))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All history rows under an explicit schema."""
    return spark.read.schema(schemas.HISTORY).parquet(path)


def read_history_window(
    spark: SparkSession,
    path: str,
    as_of: str | dt.date = DEFAULT_AS_OF,
    days: int = 90,
    check_nonempty: bool = True,
) -> DataFrame:
    """History rows whose day lies in ``[as_of - days + 1, as_of]``, both ends included.

    Rows are returned unchanged: repeats, null users, null or empty item lists
    and null elements stay, so each job decides what to drop.  With
    ``check_nonempty`` a window without any row raises ``EmptyHistoryWindow``
    naming the window; the check reads at most one row of the pruned scan.
    """
    df = read_history(spark, path).where(in_window(F.col("day"), as_of, days))
    if check_nonempty and df.select("day").isEmpty():
        lo, hi = window_bounds(as_of, days)
        raise EmptyHistoryWindow(f"no history rows for days {lo} .. {hi} under {path}")
    return df


def history_quarantine(history: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """History rows no job can use, each with the first failing reason.

    Reasons, in order: ``null_user``, ``null_items``, ``empty_items``,
    ``null_item`` (every element null) and ``future_day`` (after ``as_of``).
    """
    items = F.col("item_ids")
    reason = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(items.isNull(), "null_items")
        .when(F.size(items) == 0, "empty_items")
        .when(F.forall(items, lambda x: x.isNull()), "null_item")
        .when(F.col("day") > F.lit(as_date(as_of)), "future_day")
    )
    return history.withColumn("reason", reason).where(F.col("reason").isNotNull())
