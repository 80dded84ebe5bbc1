"""The table of who watched what in a trailing window, moved on day by day.

A move reads the table of the day before and two days of history: the one that
enters the window and the one that leaves it.  Each run day has a folder of its
own, so a stopped or repeated move gives the same table, and a reader of the day
before isn't disturbed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteprint.operators.interactions import exploded_views
from tasteprint.sources.history import as_date, in_window
from tasteprint.sources.sinks import replace_table

WINDOW = 90


def watched_window(history: DataFrame, as_of: str | dt.date, days: int = WINDOW) -> DataFrame:
    """``(user_id, item_id, n_days, last_day)`` over the ``days`` days that end on ``as_of``, worked out afresh."""
    views = exploded_views(history.where(in_window(F.col("day"), as_of, days))).distinct()
    return views.groupBy("user_id", "item_id").agg(F.count("day").alias("n_days"), F.max("day").alias("last_day"))


def start_window(history: DataFrame, root: str, as_of: str | dt.date, days: int = WINDOW) -> DataFrame:
    """Write the table of ``as_of`` under ``root``, to be moved on from there."""
    return replace_table(watched_window(history, as_of, days), f"{root}/run_day={as_date(as_of)}")


def advance_window(history: DataFrame, root: str, day: str | dt.date, days: int = WINDOW) -> DataFrame:
    """Write the table of ``day`` from that of the day before, and return what changed.

    One row for each pair that came, went, or whose ``n_days`` or ``last_day``
    changed: ``(run_day, user_id, item_id, n_days, last_day)``, with 0 and null for
    a pair that went.  Changes are kept under ``root/changes`` for other jobs.
    """
    day = as_date(day)
    gone = day - dt.timedelta(days=days)
    views = exploded_views(history.where(F.col("day").isin(day, gone))).distinct()
    moved = views.groupBy("user_id", "item_id").agg(
        F.count_if(F.col("day") == F.lit(day)).alias("came"), F.count_if(F.col("day") == F.lit(gone)).alias("left")
    )
    before = history.sparkSession.read.parquet(f"{root}/run_day={day - dt.timedelta(days=1)}")
    before = before.select("user_id", "item_id", F.col("n_days").alias("old_days"), F.col("last_day").alias("old_last"))
    n_days = F.coalesce("old_days", F.lit(0)) + F.coalesce("came", F.lit(0)) - F.coalesce("left", F.lit(0))
    last = F.when(F.col("came") == 1, F.lit(day)).when(F.col("n_days") > 0, F.col("old_last"))
    after = before.join(moved, ["user_id", "item_id"], "full").withColumn("n_days", n_days).withColumn("last_day", last)
    columns = ["user_id", "item_id", "n_days", "last_day"]
    after = after.select(*columns, "old_days", "old_last").persist()
    replace_table(after.where("n_days > 0").select(*columns), f"{root}/run_day={day}")
    same = F.col("n_days").eqNullSafe(F.col("old_days")) & F.col("last_day").eqNullSafe(F.col("old_last"))
    changes = after.where(~same).select(F.lit(day).alias("run_day"), *columns)
    written = replace_table(changes, f"{root}/changes/run_day={day}")
    after.unpersist()
    return written
