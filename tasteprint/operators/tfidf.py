"""Term frequencies and TF-IDF scores per user.

The term frequency of a tag for a user is the number of bridge rows reached
through the user's distinct watched items: each relevant entry of the tag
on a qualifying catalog row counts once per allowed person of that row.
Scores are ``tf x idf`` with no log scaling or normalisation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tasteprint.operators.interactions import in_recent


def reached_by_user(views: DataFrame, item_rows: DataFrame) -> DataFrame:
    """``views`` joined to ``item_rows`` on the item id, which goes, with each user's rows in one partition.

    An item's rows travel as one list beside the view and are only spread out
    once they have reached the user, so what is counted or ranked per user
    afterwards needs no further shuffle.  ``item_rows`` is a catalog-sized table;
    Spark broadcasts it when its measured size allows, and otherwise shuffles
    both sides on the item id (adaptive execution splits hot items).
    """
    fields = [c for c in item_rows.columns if c != "item_id"]
    lists = item_rows.groupBy("item_id").agg(F.collect_list(F.struct(*fields)).alias("_rows"))
    reached = views.join(lists, "item_id").drop("item_id").repartition("user_id")
    return reached.select(*[c for c in reached.columns if c != "_rows"], F.inline("_rows"))


def tag_frequencies(
    interactions: DataFrame,
    item_tag_weights: DataFrame,
    as_of: str | dt.date | None = None,
    recent_days: int | None = None,
) -> DataFrame:
    """``(user_id, tag, tf)`` and, with ``recent_days``, ``tf_recent`` in the same pass.

    ``interactions`` carries ``last_day`` when a recent window is asked for.
    The item-tag weights are a catalog-sized table; the join lets Spark
    broadcast it when its measured size allows, and otherwise shuffles
    both sides on the item id (adaptive execution splits hot items).
    """
    joined = interactions.join(item_tag_weights, "item_id", "inner")
    aggs = [F.sum("weight").alias("tf")]
    if recent_days is not None:
        aggs.append(
            F.sum(F.when(in_recent("last_day", as_of, recent_days), F.col("weight")).otherwise(0)).alias(
                "tf_recent"
            )
        )
    return joined.groupBy("user_id", "tag").agg(*aggs)


def people_frequency(interactions: DataFrame, item_person_weights: DataFrame) -> DataFrame:
    """``(user_id, person, pf)``: bridge rows per user and person."""
    reached = reached_by_user(interactions.select("user_id", "item_id"), item_person_weights)
    return reached.groupBy("user_id", "person").agg(F.sum("weight").cast("long").alias("pf"))


def rank_within_user(score: str, name: str, partition: tuple[str, ...] = ("user_id",)) -> F.Column:
    """1-based rank by ``score`` descending, then ``name`` ascending (binary order)."""
    w = Window.partitionBy(*partition).orderBy(F.col(score).desc(), F.col(name).asc())
    return F.row_number().over(w)


def tfidf_scores(tf: DataFrame, weights: DataFrame, tf_col: str = "tf") -> DataFrame:
    """``(user_id, tag, tf, score, rank)``; a tag without weight scores 0.0.

    The weights are one row per published tag, an editorial list that is
    broadcast, so the far larger frequencies stay where they are.
    """
    scored = tf.where(F.col(tf_col) > 0).join(F.broadcast(weights), "tag", "left").select(
        "user_id",
        "tag",
        F.col(tf_col).cast("long").alias("tf"),
        (F.col(tf_col) * F.coalesce(F.col("idf"), F.lit(0.0))).cast("double").alias("score"),
    )
    return scored.withColumn("rank", rank_within_user("score", "tag").cast("int"))


def people_ranking(pf: DataFrame) -> DataFrame:
    """``(user_id, person, pf, rank)`` ranked by raw frequency."""
    return pf.withColumn("rank", rank_within_user("pf", "person").cast("int"))


def topic_frequencies(
    interactions: DataFrame, item_tag_weights: DataFrame, item_person_weights: DataFrame, as_of: str | dt.date, recent_days: int
) -> DataFrame:
    """``(user_id, person, name, n, n_recent)``: ``tag_frequencies`` and ``people_frequency`` in one table.

    ``person`` tells people from tags.  An item's tags and people reach the user
    together, in one shuffle, and each user's rows stay in one partition.
    """
    tags = item_tag_weights.select("item_id", F.lit(False).alias("person"), F.col("tag").alias("name"), "weight")
    people = item_person_weights.select("item_id", F.lit(True).alias("person"), F.col("person").alias("name"), "weight")
    views = interactions.select("user_id", "item_id", in_recent("last_day", as_of, recent_days).alias("recent"))
    return reached_by_user(views, tags.unionByName(people)).groupBy("user_id", "person", "name").agg(
        F.sum("weight").alias("n"), F.sum(F.when(F.col("recent"), F.col("weight")).otherwise(0)).alias("n_recent")
    )


def leading_topics(frequencies: DataFrame, weights: DataFrame, most: int) -> DataFrame:
    """``(user_id, ranking, name, score, rank)``: the first ``most`` of each user's three rankings.

    ``frequencies`` is ``topic_frequencies``.  The rankings are ``tag`` and ``recent``
    (tags by their score in the long and in the recent window) and ``person``
    (people by frequency), with the scores and ties of ``tfidf_scores`` and ``people_ranking``.
    """
    known = ~F.col("person") & (F.col("name") == F.col("tag"))
    idf = F.coalesce(F.col("idf"), F.lit(0.0))

    def entry(ranking: str, score: F.Column) -> F.Column:
        return F.struct(F.lit(ranking).alias("ranking"), score.cast("double").alias("score"))

    long, recent = entry("tag", F.col("n") * idf), entry("recent", F.col("n_recent") * idf)
    entries = F.when(F.col("person"), F.array(entry("person", F.col("n")))).when(F.col("n_recent") > 0, F.array(long, recent))
    scored = frequencies.join(F.broadcast(weights), known, "left").select("user_id", "name", F.inline(entries.otherwise(F.array(long))))
    ranked = scored.withColumn("rank", rank_within_user("score", "name", ("user_id", "ranking")).cast("int"))
    return ranked.where(F.col("rank") <= most).select("user_id", "ranking", "name", "score", "rank")
