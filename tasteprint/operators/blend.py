"""Per-user picks: ranked slots blended into one profile, then enriched.

Picks stay as rows ``(user_id, slot, rank, tag_name, tag_score)`` instead
of being packed into arrays and exploded again; ``pack_topics`` builds the
packed form only when a caller wants it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tasteprint.config import DEFAULT_PROFILE, MODEL_RECENCY, MODEL_TFIDF, OUTPUT_COLUMNS, OUTPUT_VERSION, ProfileConfig
from tasteprint.functions.scalars import round_score
from tasteprint.operators.tfidf import rank_within_user

PICK_COLUMNS = ("user_id", "slot", "rank", "tag_name", "tag_score")
SLOT_ORDER = {"tag": 0, "recent": 0, "backfill": 1, "person": 2}


def _slot(df: DataFrame, slot: str, name: str, score: F.Column) -> DataFrame:
    return df.select(
        "user_id",
        F.lit(slot).alias("slot"),
        F.col("rank").cast("int").alias("rank"),
        F.col(name).alias("tag_name"),
        score.cast("double").alias("tag_score"),
    )


def tfidf_picks(
    scores: DataFrame,
    people: DataFrame,
    eligible: DataFrame,
    cfg: ProfileConfig = DEFAULT_PROFILE,
) -> DataFrame:
    """Top tags by 90-day score (slot ``tag``) and top people scored 1.0 (slot ``person``)."""
    users = eligible.select("user_id")
    tags = scores.where(F.col("rank") <= cfg.tag_picks).join(users, "user_id", "left_semi")
    top_people = people.where(F.col("rank") <= cfg.people_picks).join(users, "user_id", "left_semi")
    return _slot(tags, "tag", "tag", round_score("score", cfg.score_decimals)).unionByName(
        _slot(top_people, "person", "person", F.lit(1.0))
    )


def recent_users(eligible: DataFrame, require_recent: bool = True) -> DataFrame:
    """Eligible users with at least one qualifying item in the recent window.

    With ``require_recent=False`` every eligible user gets a recency profile
    (backfill and people only when nothing is recent).
    """
    if not require_recent:
        return eligible.select("user_id")
    return eligible.where(F.col("n_recent") >= 1).select("user_id")


def backfill_tags(
    scores: DataFrame,
    recent_top: DataFrame,
    users: DataFrame,
    k: int = 5,
    decimals: int = 4,
    recent_picks: int = 3,
) -> DataFrame:
    """The ``k`` best long-term tags of each user that are not among its ``recent_picks`` recent ones.

    The recent picks remove ``recent_picks`` tags at most, so the ``k + recent_picks`` best are enough.
    """
    taken = recent_top.select("user_id", "tag")
    rest = (
        scores.where(F.col("rank") <= k + recent_picks)
        .join(users, "user_id", "left_semi")
        .join(taken, ["user_id", "tag"], "left_anti")
        .withColumn("rank", rank_within_user("score", "tag").cast("int"))
        .where(F.col("rank") <= k)
    )
    return rest.select(
        "user_id",
        "rank",
        F.col("tag").alias("tag_name"),
        round_score("score", decimals).alias("tag_score"),
    )


def recency_picks(
    scores_long: DataFrame,
    scores_recent: DataFrame,
    people: DataFrame,
    eligible: DataFrame,
    cfg: ProfileConfig = DEFAULT_PROFILE,
) -> DataFrame:
    """Slots ``recent`` (15-day score), ``backfill`` (90-day score) and ``person`` (pf)."""
    users = recent_users(eligible, cfg.require_recent)
    recent = scores_recent.where(F.col("rank") <= cfg.recent_picks).join(users, "user_id", "left_semi")
    backfill = backfill_tags(scores_long, recent, users, cfg.backfill_picks, cfg.score_decimals, cfg.recent_picks)
    top_people = people.where(F.col("rank") <= cfg.people_picks).join(users, "user_id", "left_semi")
    return (
        _slot(recent, "recent", "tag", round_score("score", cfg.score_decimals))
        .unionByName(backfill.select("user_id", F.lit("backfill").alias("slot"), *PICK_COLUMNS[2:]))
        .unionByName(_slot(top_people, "person", "person", F.col("pf")))
    )


def pack_topics(picks: DataFrame) -> DataFrame:
    """One row per user: ordered ``{tag_name, tag_score}`` structs and the bare names."""
    order = F.create_map(*[x for k, v in SLOT_ORDER.items() for x in (F.lit(k), F.lit(v))])
    packed = picks.groupBy("user_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    order[F.col("slot")].alias("o"),
                    F.col("rank").alias("r"),
                    F.col("tag_name"),
                    F.col("tag_score"),
                )
            )
        ).alias("_p")
    )
    return packed.select(
        "user_id",
        F.transform("_p", lambda x: F.struct(x["tag_name"].alias("tag_name"), x["tag_score"].alias("tag_score"))).alias(
            "topics"
        ),
        F.transform("_p", lambda x: x["tag_name"]).alias("names"),
    )


def flatten_topic_lists(packed: DataFrame) -> DataFrame:
    """Packed profiles back to ``(user_id, position, tag_name, tag_score)`` rows; a null list drops the user.

    ``position`` is the entry's place in the list, from 1.
    """
    entries = packed.select("user_id", F.posexplode("topics").alias("place", "entry"))
    return entries.select("user_id", (F.col("place") + 1).alias("position"), "entry.tag_name", "entry.tag_score")


def enrich_topics(picks: DataFrame, topics: DataFrame, one_row_per_topic: bool = False) -> DataFrame:
    """Attach id, type, category and parent of every topic row with the pick's exact name.

    ``topics`` is the normalised dimension.  A name listed under two types
    (an actor who also directs) yields two rows; a name with no topic keeps
    one row with nulls.  The dimension is small and is broadcast when its
    measured size is under the broadcast threshold.

    With ``one_row_per_topic`` (picks must carry ``slot``) each pick keeps
    one row: the type matching its slot first (``L2-tag`` for tags, then
    ``Actor`` before ``Director`` for people), then the smallest id.
    """
    dim = topics.select("tag_id", "tag_name", "type", "category", "parent_id")
    joined = picks.join(dim, "tag_name", "left")
    if not one_row_per_topic:
        return joined
    is_person = F.col("slot") == "person"
    preference = (
        F.when(~is_person & (F.col("type") == "L2-tag"), 0)
        .when(is_person & (F.col("type") == "Actor"), 0)
        .when(is_person & (F.col("type") == "Director"), 1)
        .otherwise(2)
    )
    w = Window.partitionBy("user_id", "slot", "tag_name").orderBy(preference, F.col("tag_id").asc_nulls_last())
    return joined.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1).drop("_k")


def stamp_output(enriched: DataFrame, model: str, version: str = OUTPUT_VERSION) -> DataFrame:
    """Add the model and version labels and fix the published column order."""
    return enriched.select(
        *[
            F.lit(model).alias(c) if c == "model" else F.lit(version).alias(c) if c == "version" else F.col(c)
            for c in OUTPUT_COLUMNS
        ]
    )


def popular_picks(picks: DataFrame, cfg: ProfileConfig = DEFAULT_PROFILE) -> DataFrame:
    """The tags and people that most users have among their picks: ``(slot, rank, tag_name)``."""
    users = picks.groupBy("slot", "tag_name").agg(F.count("user_id").alias("users"))
    order = Window.partitionBy("slot").orderBy(F.desc("users"), "tag_name")
    most = F.when(F.col("slot") == "person", cfg.people_picks).otherwise(cfg.tag_picks)
    return users.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("slot", "rank", "tag_name")


def serving_profiles(
    users: DataFrame, recency: DataFrame, tfidf: DataFrame, cfg: ProfileConfig = DEFAULT_PROFILE
) -> DataFrame:
    """One topic list for every user: ``(user_id, position, source, tag_name)``.

    A user gets the first list there is: Recency picks, TF-IDF picks, or the most
    popular topics.  A profile has about ten picks, so each is packed into one row.
    """
    slot = F.coalesce(*[F.when(F.col("slot") == name, place) for name, place in SLOT_ORDER.items()])

    def entry(choice: int) -> F.Column:
        return F.struct(F.lit(choice).alias("choice"), slot.alias("slot"), F.col("rank").cast("int").alias("rank"), "tag_name")

    own = recency.select("user_id", entry(0).alias("pick")).unionByName(tfidf.select("user_id", entry(1).alias("pick")))
    own = own.groupBy("user_id").agg(F.sort_array(F.collect_list("pick")).alias("picks"))
    popular = popular_picks(tfidf, cfg).agg(F.sort_array(F.collect_list(entry(2)))).scalar()
    served = users.select("user_id").distinct().join(own, "user_id", "left")
    served = served.select("user_id", F.coalesce("picks", popular).alias("picks"))
    first = F.filter("picks", lambda p: p["choice"] == F.col("picks")[0]["choice"])
    source = F.array(F.lit(MODEL_RECENCY), F.lit(MODEL_TFIDF), F.lit("Popular"))
    return served.select("user_id", F.posexplode(first).alias("place", "pick")).select(
        "user_id", (F.col("place") + 1).alias("position"), source[F.col("pick.choice")].alias("source"), "pick.tag_name"
    )
