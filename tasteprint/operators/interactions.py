"""From history rows to distinct user-item interactions.

History is exploded and deduplicated once per run into
``(user_id, item_id, last_day)``, the latest day the user watched the
item.  Both windows of the recency
model come from that one table (an item is in the 15-day window when its
last day is), so the 90-day scan is never repeated.  The shuffle is keyed
by the pair, so one very active user (a shared guest device) spreads over
many tasks, and map-side partial aggregation removes rewatches early.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteprint.sources.history import window_bounds


def exploded_views(history: DataFrame) -> DataFrame:
    """One row per non-null element of a non-null user's item list."""
    return (
        history.where(F.col("user_id").isNotNull())
        .select("user_id", "day", F.explode("item_ids").alias("item_id"))
        .where(F.col("item_id").isNotNull())
    )


def interaction_days(history: DataFrame) -> DataFrame:
    """Distinct ``(user_id, item_id)`` with the latest viewing day ``last_day``."""
    return exploded_views(history).groupBy("user_id", "item_id").agg(F.max("day").alias("last_day"))


def pair_day_counts(history: DataFrame) -> DataFrame:
    """``(user_id, item_id, n_days)``: distinct days whose rows list the item.

    A pair's days are gathered as a set, at most one entry for each day of the
    history, so the views are shuffled once.
    """
    days = F.size(F.collect_set("day")).cast("long")
    return exploded_views(history).groupBy("user_id", "item_id").agg(days.alias("n_days"))


def in_recent(last_day: str | F.Column, as_of: str | dt.date, days: int) -> F.Column:
    lo, _ = window_bounds(as_of, days)
    col = F.col(last_day) if isinstance(last_day, str) else last_day
    return col >= F.lit(lo)


def merge_histories(interactions: DataFrame) -> DataFrame:
    """One sorted, deduplicated item list per user.

    The pairs are already distinct, so each list holds one entry per item
    the user watched (its length is bounded by the item universe).
    """
    return interactions.groupBy("user_id").agg(
        F.array_sort(F.collect_list("item_id")).alias("item_ids")
    )


def user_activity(interactions: DataFrame) -> DataFrame:
    """Distinct items per user, catalog or not."""
    return interactions.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"))


def active_interactions(interactions: DataFrame, min_items: int = 3) -> DataFrame:
    """Pairs of users with at least ``min_items`` distinct items."""
    active = user_activity(interactions).where(F.col("n_items") >= min_items).select("user_id")
    return interactions.join(active, "user_id", "left_semi")


def watched_topics(interactions: DataFrame, bridge_pairs: DataFrame) -> DataFrame:
    """Each distinct watched item joined to its bridge rows (multiplicity kept)."""
    return (
        interactions.select("user_id", "item_id")
        .join(bridge_pairs.select("item_id", "tag", "person"), "item_id", "inner")
        .select("user_id", "item_id", "tag", "person")
    )


def eligible_users(
    interactions: DataFrame,
    qualifying_items: DataFrame,
    as_of: str | dt.date,
    recent_days: int = 15,
    min_items: int = 2,
) -> DataFrame:
    """Users with at least ``min_items`` distinct qualifying items.

    ``interactions`` must carry ``last_day``; ``n_recent`` counts the
    qualifying items last watched inside the recent window.
    """
    return (
        interactions.join(qualifying_items, "item_id", "left_semi")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_qualifying"),
            F.count_if(in_recent("last_day", as_of, recent_days)).alias("n_recent"),
        )
        .where(F.col("n_qualifying") >= min_items)
    )


def user_profile(interactions: DataFrame, qualifying_rows: DataFrame) -> DataFrame:
    """Per user: the sets of qualifying item ids and their titles.

    ``qualifying_rows`` is ``(item_id, title)`` of the qualifying catalog
    rows.  Sets are bounded by the catalog size.
    """
    return (
        interactions.select("user_id", "item_id")
        .join(qualifying_rows.select("item_id", "title").distinct(), "item_id")
        .groupBy("user_id")
        .agg(
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
            F.array_sort(F.collect_set("title")).alias("titles"),
        )
    )
