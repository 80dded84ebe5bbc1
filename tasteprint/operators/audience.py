"""Audience and engagement reports over the history and the bridge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteprint.functions.scalars import MICROS_PER_DAY, utc_micros
from tasteprint.operators.interactions import exploded_views

LATE_CUTOFF_HOURS = 6  # a daily run starts at 06:00 UTC on the next day


def item_audience(history: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Per catalog item: distinct viewers, distinct viewer-days and views (rewatches counted)."""
    ids = catalog_ids.select("item_id").distinct()
    views = exploded_views(history).join(ids, "item_id", "left_semi")
    per_user_day = views.groupBy("item_id", "user_id", "day").agg(F.count(F.lit(1)).alias("v"))
    return per_user_day.groupBy("item_id").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_user_days"),
        F.sum("v").alias("n_views"),
    )


def tag_daily_viewers(history: DataFrame, item_topics: DataFrame) -> DataFrame:
    """Per day and published tag: distinct users and items behind the views.

    Views are first reduced to distinct (day, item, user); items per tag and
    users per tag are then counted in two separate aggregates, so no row is
    duplicated for a double distinct count.
    """
    tags = item_topics.where(F.col("kind") == "tag").select("item_id", F.col("name").alias("tag"))
    seen = exploded_views(history).select("day", "item_id", "user_id").distinct()
    users = (
        seen.join(tags, "item_id")
        .select("day", "tag", "user_id")
        .distinct()
        .groupBy("day", "tag")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )
    items = (
        seen.select("day", "item_id")
        .distinct()
        .join(tags, "item_id")
        .groupBy("day", "tag")
        .agg(F.count(F.lit(1)).alias("n_items"))
    )
    return users.join(items, ["day", "tag"]).select("day", "tag", "n_users", "n_items")


def user_daily_activity(history: DataFrame) -> DataFrame:
    """Per user and day: views, distinct items and distinct platforms (case-folded)."""
    rows = history.where(F.col("user_id").isNotNull())
    views = (
        exploded_views(rows)
        .groupBy("user_id", "day", "item_id")
        .agg(F.count(F.lit(1)).alias("v"))
        .groupBy("user_id", "day")
        .agg(F.sum("v").alias("n_views"), F.count(F.lit(1)).alias("n_distinct_items"))
    )
    platforms = rows.groupBy("user_id", "day").agg(
        F.count_distinct(F.lower("platform")).alias("n_platforms")
    )
    return (
        platforms.join(views, ["user_id", "day"], "left")
        .select(
            "user_id",
            "day",
            F.coalesce("n_views", F.lit(0)).cast("long").alias("n_views"),
            F.coalesce("n_distinct_items", F.lit(0)).cast("long").alias("n_distinct_items"),
            F.col("n_platforms").cast("long"),
        )
    )


def platform_daily_viewers(history: DataFrame) -> DataFrame:
    """Per day and lower-cased platform (``unknown`` when null): distinct users and rows."""
    platform = F.coalesce(F.lower("platform"), F.lit("unknown"))
    return history.groupBy("day", platform.alias("platform")).agg(
        F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_rows")
    )


def people_audience(interactions: DataFrame, item_topics: DataFrame) -> DataFrame:
    """Per person: distinct users and items reached through the items' people sets."""
    people = item_topics.where(F.col("kind") == "person").select("item_id", F.col("name").alias("person"))
    reached = interactions.select("user_id", "item_id").join(people, "item_id")
    users = reached.select("person", "user_id").distinct().groupBy("person").agg(F.count(F.lit(1)).alias("n_users"))
    items = reached.select("person", "item_id").distinct().groupBy("person").agg(F.count(F.lit(1)).alias("n_items"))
    return users.join(items, "person")


def tag_reach(interactions: DataFrame, item_topics: DataFrame) -> DataFrame:
    """Per tag: distinct users of ``interactions`` who watched an item carrying it."""
    tags = item_topics.where(F.col("kind") == "tag").select("item_id", F.col("name").alias("tag"))
    return (
        interactions.select("user_id", "item_id")
        .join(tags, "item_id")
        .select("tag", "user_id")
        .distinct()
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def tag_trend(
    interactions: DataFrame, item_topics: DataFrame, recent_lo: dt.date
) -> DataFrame:
    """Share of each window's users reaching a tag, recent (``last_day >= recent_lo``) against long."""
    recent = interactions.where(F.col("last_day") >= F.lit(recent_lo))
    long_users = interactions.select(F.count_distinct("user_id")).scalar()
    recent_users = recent.select(F.count_distinct("user_id")).scalar()
    r90 = tag_reach(interactions, item_topics).withColumnRenamed("users", "users_90")
    r15 = tag_reach(recent, item_topics).withColumnRenamed("users", "users_15")
    joined = r90.join(r15, "tag", "left").select(
        "tag", F.coalesce("users_15", F.lit(0)).cast("long").alias("users_15"), F.col("users_90").cast("long")
    )
    share_15 = F.try_divide(F.col("users_15"), recent_users)
    share_90 = F.try_divide(F.col("users_90"), long_users)
    return joined.select(
        "tag",
        "users_15",
        "users_90",
        share_15.cast("double").alias("share_15"),
        share_90.cast("double").alias("share_90"),
        F.try_divide(share_15, share_90).cast("double").alias("lift"),
    )


def late_arrival_report(history: DataFrame, cutoff_hours: int = LATE_CUTOFF_HOURS) -> DataFrame:
    """Per viewing day: rows, rows arriving after the next morning's run, and the longest delay."""
    day_start = F.unix_date("day").cast("long") * MICROS_PER_DAY
    cutoff = day_start + MICROS_PER_DAY + cutoff_hours * 3_600_000_000
    arrived = utc_micros("ingested_at")
    delay_days = F.floor(arrived / MICROS_PER_DAY) - F.unix_date("day")
    return history.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(arrived >= cutoff).alias("late_rows"),
        F.max(delay_days).cast("int").alias("max_delay_days"),
    )


def topic_audience_index(picks: DataFrame) -> DataFrame:
    """Per slot and topic: users carrying it and users for whom it ranks first."""
    return picks.groupBy("slot", "tag_name").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct(F.when(F.col("rank") == 1, F.col("user_id"))).alias("top_rank_users"),
    )


def user_daily_history(history: DataFrame) -> DataFrame:
    """Compact history: one row per user and day with the sorted distinct items.

    ``n_batches`` counts the input rows (repeats included) and
    ``last_ingested_at`` is the latest arrival.  Users whose items are all
    null or empty that day are left out.
    """
    rows = history.where(F.col("user_id").isNotNull())
    batches = rows.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("n_batches"), F.max("ingested_at").alias("last_ingested_at")
    )
    items = (
        exploded_views(rows)
        .select("user_id", "day", "item_id")
        .distinct()
        .groupBy("user_id", "day")
        .agg(F.array_sort(F.collect_list("item_id")).alias("item_ids"))
    )
    return items.join(batches, ["user_id", "day"]).select(
        "user_id", "day", "item_ids", "n_batches", "last_ingested_at"
    )
