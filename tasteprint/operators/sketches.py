"""Approximate answers that stay cheap at full scale.

* distinct counts use HyperLogLog++ (``approx_count_distinct``), merged
  from per-partition sketches, so the (user, item) pairs are never shuffled;
* quantiles use Spark's mergeable quantile summaries (``percentile_approx``);
* heavy hitters use Spark's mergeable frequent-items sketch (``approx_top_k``);
* samples are chosen by a seeded hash of the user id, so they do not depend
  on partitioning and every row of a sampled user is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteprint.functions.scalars import seeded_unit
from tasteprint.operators.interactions import exploded_views


def approx_reach(pairs: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per ``key`` from ``(key, user_id)`` rows; repeated rows change nothing."""
    return pairs.groupBy(key).agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_activity_quantiles(activity: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Quantiles of ``n_items`` with rank error well under one percent."""
    values = activity.select(F.percentile_approx("n_items", list(qs), 10_000).alias("v"))
    return values.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
        )
    ).select(F.col("q").cast("double"), F.col("value").cast("long"))


def heavy_hitter_items(history: DataFrame, share: float = 0.005, tracked: int = 10_000) -> DataFrame:
    """Items with at least ``share`` of all views, with counts that are never too low.

    Each partition keeps a sketch of at most ``tracked`` items (``approx_top_k``),
    and only sketches are shuffled.  A count exceeds the truth by at most
    ``3.5 / tracked`` of all views, and at most ``1 / share`` items can qualify.
    """
    most = int(1.25 / share)
    views = exploded_views(history).agg(
        F.expr(f"approx_top_k(item_id, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    found = views.select("n", F.inline("top").alias("item_id", "approx_views"))
    return found.where(F.col("approx_views") >= share * F.col("n")).select("item_id", "approx_views")


def sampled_users(history: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Every row of the users whose seeded hash falls under ``fraction``."""
    return history.where(F.col("user_id").isNotNull() & (seeded_unit(seed, "user_id") < fraction))
