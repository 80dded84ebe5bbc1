"""Implicit-feedback matrix factorisation and the rollup of its recommendations.

Ids are mapped to dense 32-bit indexes (ALS needs integers) without any
single-task numbering: ids are range-partitioned, numbered inside each
partition, and shifted by the sizes of the partitions before them.  The
index is checkpointed once so encoding and decoding agree.

The rollup sums each user's recommended-item ratings over the items that
carry a tag or person.  Ratings are summed as fixed-point integers (units
of ``1 / FIXED_POINT``), so equal multisets of ratings always give equal
sums whatever the order of addition, and the tie collapse that follows
compares sums exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteprint.config import DEFAULT_ALS, DEFAULT_PROFILE, AlsConfig, ProfileConfig
from tasteprint.functions.scalars import round_score, seeded_unit
from tasteprint.operators.indexing import dense_index
from tasteprint.operators.tfidf import rank_within_user, reached_by_user
from tasteprint.session import checkpoint_root

FIXED_POINT = 1_000_000_000
#: Ratings that one ALS block holds at most, on average.
RATINGS_PER_BLOCK = 10_000_000
#: Blocks exchange factors pairwise, so small inputs are not cut finer than this for the sake of idle cores.
MOST_SMALL_BLOCKS = 200

#: Items that are sent to all tasks at a time when users' best items are searched: some 40 MB at rank 40.
PART_ITEMS = 1 << 18
#: Users and items that are compared at a time.
BLOCK_USERS, BLOCK_ITEMS = 256, 4096


# ---------------------------------------------------------------- dense ids
def dense_id_index(active: DataFrame) -> DataFrame:
    """``(kind, id, idx)`` for the users and items of the active interactions.

    Each half is numbered from its own checkpoint, so every evaluation of
    the index (encoding for training, decoding of recommendations) agrees.
    """
    users = dense_index(active.select(F.col("user_id").alias("id"))).select(F.lit("user").alias("kind"), "id", "idx")
    items = dense_index(active.select(F.col("item_id").alias("id"))).select(F.lit("item").alias("kind"), "id", "idx")
    return users.unionByName(items)


def training_ratings(active: DataFrame, index: DataFrame) -> DataFrame:
    """One implicit rating (1.0) per active pair, with dense user and item indexes."""
    users = index.where(F.col("kind") == "user").select(F.col("id").alias("user_id"), F.col("idx").alias("user_idx"))
    items = index.where(F.col("kind") == "item").select(F.col("id").alias("item_id"), F.col("idx").alias("item_idx"))
    return (
        active.select("user_id", "item_id")
        .join(users, "user_id")
        .join(items, "item_id")
        .select("user_id", "item_id", "user_idx", "item_idx", F.lit(1.0).cast("float").alias("rating"))
    )


def hashed_id_index(active: DataFrame) -> DataFrame:
    """``(kind, id, idx)`` with idx = Spark's 32-bit hash of the id.

    Distinct ids can collide: colliding users share one model row and
    colliding items merge, then fan out again when decoded.
    """
    users = active.select(F.lit("user").alias("kind"), F.col("user_id").alias("id")).distinct()
    items = active.select(F.lit("item").alias("kind"), F.col("item_id").alias("id")).distinct()
    return users.unionByName(items).withColumn("idx", F.hash("id"))


# ---------------------------------------------------------------- model
def _blocks(ratings: int, parallelism: int) -> int:
    """Enough blocks for every core, and more once blocks would exceed ``RATINGS_PER_BLOCK``."""
    return max(2, min(parallelism, MOST_SMALL_BLOCKS), -(-ratings // RATINGS_PER_BLOCK))


def fit_als(ratings: DataFrame, cfg: AlsConfig = DEFAULT_ALS) -> ALSModel:
    """Fit non-negative implicit-feedback factors with a fixed seed.

    Checkpoints go to the session's checkpoint folder every
    ``checkpoint_interval`` iterations, which keeps lineage short on long fits.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)
    blocks = _blocks(ratings.count(), spark.sparkContext.defaultParallelism)
    als = ALS(
        rank=cfg.rank,
        maxIter=cfg.max_iter,
        regParam=cfg.reg_param,
        alpha=cfg.alpha,
        implicitPrefs=True,
        nonnegative=cfg.nonnegative,
        seed=cfg.seed,
        checkpointInterval=cfg.checkpoint_interval,
        numUserBlocks=cfg.user_blocks or blocks,
        numItemBlocks=cfg.item_blocks or blocks,
        userCol="user_idx",
        itemCol="item_idx",
        ratingCol="rating",
        coldStartStrategy="drop",
        **cfg.extra,
    )
    return als.fit(ratings.select("user_idx", "item_idx", "rating"))


def recommend_items(model: ALSModel, n: int = 100) -> DataFrame:
    """``(user_id, item_id, rating, rank)``: each trained user's ``n`` best items, under their integer ids.

    Watched items are not excluded.
    """
    found = best_items(model.userFactors, model.itemFactors, n)
    recs = found.select("id", F.posexplode(F.arrays_zip("items", "ratings")).alias("pos", "rec")).where("rec.items >= 0")
    return recs.select(
        F.col("id").alias("user_id"),
        F.col("rec.items").alias("item_id"),
        F.col("rec.ratings").alias("rating"),
        (F.col("pos") + 1).cast("int").alias("rank"),
    )


def best_items(users: DataFrame, items: DataFrame, n: int, part_items: int = PART_ITEMS) -> DataFrame:
    """``(id, items, ratings)``: for each of ``users`` the ``n`` of ``items`` with the highest inner product, best first.

    Both tables are ``(id, features)``.  Equal ratings are in the order of the
    item ids; places beyond the number of items hold -1.

    An inner product is at most the product of both lengths.  So the items are
    searched from the longest to the shortest, a part of bounded size at a time,
    and a user is finished once no item that is left can be long enough to enter
    the list.  No list leaves its user's row, so nothing is shuffled.
    """
    spark = users.sparkSession
    checkpoint_root(spark)
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    parts = max(1, -(-items.count() // part_items))
    items = items.select("id", "features", length.alias("length")).repartitionByRange(parts, F.desc("length"), "id")
    items = items.withColumn("part", F.spark_partition_id()).checkpoint()
    # One row for each part.
    longest = sorted(tuple(row) for row in items.groupBy("part").agg(F.max("length")).collect())
    none = F.array_repeat(F.lit(-1), n).alias("items"), F.array_repeat(F.lit(float("-inf")).cast("float"), n).alias("ratings")
    left, finished = users.select("id", "features", *none), []
    for (part, _), following in zip(longest, [*(most for _, most in longest[1:]), None], strict=False):
        found = _improved(left, items.where(F.col("part") == part), n).checkpoint()
        if following is None:
            finished.append(found)
            break
        finished.append(found.where(F.col("needed") > following))
        left = found.where(F.col("needed") <= following).drop("needed")
        if left.isEmpty():
            break
    return reduce(DataFrame.unionByName, finished or [left]).select("id", "items", "ratings")


def _improved(users: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """``users`` with better ``items`` in their lists, and the length ``needed`` of any further item."""
    table = items.orderBy(F.desc("length"), "id").select("id", "features", "length").toArrow()
    factors = table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    shared = items.sparkSession.sparkContext.broadcast((table["id"].to_numpy(), factors, table["length"].to_numpy()))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_USERS):
                some = batch.iloc[at : at + BLOCK_USERS]
                lists = [np.stack(some[name].to_numpy()) for name in ("features", "items", "ratings")]
                best, ratings, needed = search_block(*lists, *shared.value)
                yield some.assign(items=[*best], ratings=[*ratings], needed=needed)

    schema = "id int, features array<float>, items array<int>, ratings array<float>, needed double"
    return users.mapInPandas(searched, schema)


def search_block(
    users: np.ndarray, best: np.ndarray, ratings: np.ndarray, ids: np.ndarray, factors: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Some users' lists after a search of items that are sorted by descending length, and the length a better item needs."""
    n = best.shape[1]
    # Rounding must not hide an item.
    size = np.linalg.norm(users.astype(float), axis=1) * (1 + 1e-5)
    for at in range(0, len(ids), BLOCK_ITEMS):
        floor = ratings.min(axis=1)
        some = np.flatnonzero((size * lengths[at] > floor) | np.isneginf(floor))
        if not len(some):
            break
        scores = users[some] @ factors[at : at + BLOCK_ITEMS].T
        if scores.shape[1] > n:
            # At most n items of a block can enter a list.
            floor = np.where(np.isneginf(floor[some]), np.partition(scores, -n, axis=1)[:, -n], np.nextafter(floor[some], np.float32(np.inf)))
        else:
            floor = floor[some]
        user, item = np.nonzero(scores >= floor[:, None])
        held = np.bincount(user, minlength=len(some))
        place = np.arange(len(user)) - np.repeat(np.cumsum(held) - held, held)
        new = np.full((len(some), held.max(initial=0)), -1, dtype=best.dtype)
        rated = np.full(new.shape, -np.inf, dtype=ratings.dtype)
        new[user, place], rated[user, place] = ids[at + item], scores[user, item]
        new, rated = np.hstack([best[some], new]), np.hstack([ratings[some], rated])
        order = np.lexsort((new, -rated), axis=-1)[:, :n]
        best[some], ratings[some] = np.take_along_axis(new, order, 1), np.take_along_axis(rated, order, 1)
    floor = ratings.min(axis=1).astype(float)
    return best, ratings, np.divide(floor, size, out=np.where(np.isneginf(floor), -np.inf, np.inf), where=size > 0)


def _index_of(index: DataFrame, kind: str) -> DataFrame:
    return index.where(F.col("kind") == kind).select("id", "idx")


def encode_items(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` with integer item ids; items the model was not trained on go."""
    items = _index_of(index, "item")
    return rows.join(items, rows["item_id"] == items["id"]).drop("id", "item_id").withColumnRenamed("idx", "item_id")


def decode_items(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` with the original item ids."""
    items = _index_of(index, "item")
    return rows.join(items, rows["item_id"] == items["idx"]).drop("idx", "item_id").withColumnRenamed("id", "item_id")


def decode_users(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` with the original user ids."""
    users = _index_of(index, "user")
    return rows.join(users, rows["user_id"] == users["idx"]).drop("idx", "user_id").withColumnRenamed("id", "user_id")


# ---------------------------------------------------------------- stand-in scores
def standin_item_scores(active: DataFrame, day_counts: DataFrame, n: int = 100) -> DataFrame:
    """Deterministic recommendations: rating = distinct viewing days of the pair.

    ``day_counts`` is ``interactions.pair_day_counts``.  Keeps each active
    user's ``n`` best pairs, ties to the smaller item id.
    """
    pairs = day_counts.join(active.select("user_id").distinct(), "user_id", "left_semi")
    scored = pairs.select("user_id", "item_id", F.col("n_days").cast("double").alias("rating"))
    return scored.withColumn("rank", rank_within_user("rating", "item_id").cast("int")).where(F.col("rank") <= n)


# ---------------------------------------------------------------- rollup
def rollup_scores(item_scores: DataFrame, item_topics: DataFrame) -> DataFrame:
    """``(user_id, kind, name, score)``: ratings summed over the items carrying each topic.

    ``item_topics`` is one row per item and distinct topic (``Bridge.item_topics``),
    so each item counts once per name.
    """
    units = F.round(F.col("rating").cast("double") * FIXED_POINT).cast("long")
    reached = reached_by_user(item_scores.select("user_id", "item_id", units.alias("r")), item_topics)
    return reached.groupBy("user_id", "kind", "name").agg((F.sum("r") / F.lit(FIXED_POINT)).cast("double").alias("score"))


def collapse_ties(scores: DataFrame, decimals: int | None = None) -> DataFrame:
    """One topic per user, kind and score: the smallest name survives.

    Scores compare exactly by default.  With ``decimals`` they compare as
    published (rounded half up), so no two surviving topics of a user and
    kind can show the same score; sums that are exactly equal still tie.
    """
    key = F.col("score") if decimals is None else round_score("score", decimals)
    return (
        scores.groupBy("user_id", "kind", key.alias("_k"))
        .agg(F.min("name").alias("name"), F.min_by("score", "name").alias("score"))
        .select("user_id", "kind", "name", "score")
    )


def rollup_picks(collapsed: DataFrame, cfg: ProfileConfig = DEFAULT_PROFILE) -> DataFrame:
    """Best ``tag_picks`` tags and ``people_picks`` people per user, capped at ``max_picks``."""
    ranked = collapsed.withColumn("rank", rank_within_user("score", "name", ("user_id", "kind")).cast("int"))
    kept = ranked.where(
        ((F.col("kind") == "tag") & (F.col("rank") <= cfg.tag_picks))
        | ((F.col("kind") == "person") & (F.col("rank") <= cfg.people_picks))
    )
    capped = kept.withColumn("_all", rank_within_user("score", "name")).where(F.col("_all") <= cfg.max_picks)
    return capped.select(
        "user_id",
        F.col("kind").alias("slot"),
        "rank",
        F.col("name").alias("tag_name"),
        round_score("score", cfg.score_decimals).alias("tag_score"),
    )


def jitter_scores(scores: DataFrame, seed: int = 0, low: float = 0.01, high: float = 0.10) -> DataFrame:
    """Add noise in ``[low, high)`` that depends only on (seed, user, kind, name)."""
    noise = F.lit(low) + F.lit(high - low) * seeded_unit(seed, "user_id", "kind", "name")
    return scores.withColumn("jittered", F.col("score") + noise)


def sort_topics(picks: DataFrame) -> DataFrame:
    """Global export order: user descending, score descending, then name."""
    return picks.select("user_id", "tag_name", "tag_score").orderBy(
        F.col("user_id").desc(), F.col("tag_score").desc(), F.col("tag_name").asc()
    )
