"""Ready-made jobs over a folder of input tables.

Each function takes a session and a folder holding ``watch_history``,
``movie_catalog``, ``tv_catalog``, ``topics`` and ``idf_weights`` (one
Parquet dataset each) and returns the job's result as a DataFrame.  Jobs
that publish write into a fresh folder under the session's checkpoint root
and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteprint import schemas
from tasteprint.config import DEFAULT_AS_OF, MODEL_ALS, MODEL_RECENCY, MODEL_TFIDF, OUTPUT_COLUMNS
from tasteprint.operators import audience, blend, catalog, factor, interactions, quality, segments, shelves, similarity, sketches
from tasteprint.plans.backfill import backfill_topics
from tasteprint.plans.daily import daily_topics_run as run_daily
from tasteprint.plans.daily import publish_model, read_profiles, upsert_profiles
from tasteprint.plans.models import ProfileJob, TablePaths
from tasteprint.plans.sliding import advance_window, start_window
from tasteprint.sources import history as hist
from tasteprint.sources.sinks import append_topics as sink_append
from tasteprint.sources.documents import refresh_topics
from tasteprint.sources.sinks import PUBLISHED, read_if_written, read_published, replace_table
from tasteprint.sources.topics import named_weights
from tasteprint.session import work_folder

_JOBS: dict[tuple, ProfileJob] = {}


def profile_job(spark: SparkSession, folder: str, as_of: str | dt.date = DEFAULT_AS_OF) -> ProfileJob:
    """One shared plan per session, folder and day, so a fitted model is reused."""
    key = (spark.sparkContext.applicationId, folder, str(as_of))
    if key not in _JOBS:
        _JOBS[key] = ProfileJob(spark, TablePaths.in_folder(folder), as_of)
    return _JOBS[key]


def _window(spark: SparkSession, folder: str, days: int = 90, as_of=DEFAULT_AS_OF) -> DataFrame:
    return hist.read_history_window(spark, TablePaths.in_folder(folder).history, as_of, days)


def _all_history(spark: SparkSession, folder: str) -> DataFrame:
    return hist.read_history(spark, TablePaths.in_folder(folder).history)


# ---------------------------------------------------------------- sources and sinks
def read_history_window(spark: SparkSession, folder: str) -> DataFrame:
    return _window(spark, folder)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).catalog


def read_topics(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).topics


def tag_weights(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).weights


def append_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Append the TF-IDF day twice under a fresh root and read the day back."""
    job = profile_job(spark, folder)
    root = work_folder(spark, "append-topics")
    for _ in range(2):
        sink_append(job.tfidf_topics, root, job.as_of)
    return read_published(spark, root, job.as_of, MODEL_TFIDF)


def replace_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Publish TF-IDF, Recency, then TF-IDF again; each replaces only its own partition."""
    job = profile_job(spark, folder)
    root = work_folder(spark, "replace-topics")
    for model in (MODEL_TFIDF, MODEL_RECENCY, MODEL_TFIDF):
        publish_model(job, model, root)
    return read_published(spark, root, job.as_of)


# ---------------------------------------------------------------- vocabularies and catalog
def published_tags(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).bridge.tags


def known_people(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).bridge.people


def history_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows are written to their own table and read back."""
    rows = hist.history_quarantine(_all_history(spark, folder), DEFAULT_AS_OF)
    out = work_folder(spark, "history-quarantine")
    rows.write.mode("overwrite").partitionBy("reason").parquet(out)
    written = spark.read.schema(rows.schema).parquet(out)  # clean history leaves no file to infer it from
    return written.select("user_id", "day", "item_ids", "ingested_at", "platform", "reason")


def catalog_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    rows = quality.catalog_quarantine(profile_job(spark, folder).catalog)
    out = work_folder(spark, "catalog-quarantine")
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def explode_tags(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.explode_tags(profile_job(spark, folder).catalog)


def relevant_tags(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.relevant_tags(catalog.explode_tags(profile_job(spark, folder).catalog))


def top_billed_people(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.top_billed_people(profile_job(spark, folder).catalog)


def item_topic_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.item_topic_pairs(profile_job(spark, folder).catalog)


def item_topic_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).bridge.pairs()


def item_topic_sets(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).bridge.item_topic_sets()


def tag_vocabulary_index(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.tag_vocabulary_index(profile_job(spark, folder).bridge.tags)


def read_idf(spark: SparkSession, folder: str) -> DataFrame:
    """The weight producer's vectors of all days, by tag."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/idf_vectors.parquet")
    return named_weights(vectors, tag_vocabulary_index(spark, folder))


def fit_idf(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.fit_idf(profile_job(spark, folder).catalog)


def tag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.tag_cooccurrence(profile_job(spark, folder).bridge.item_topic_sets())


# ---------------------------------------------------------------- interactions
def distinct_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).interactions.select("user_id", "item_id")


def merge_histories(spark: SparkSession, folder: str) -> DataFrame:
    return interactions.merge_histories(profile_job(spark, folder).interactions)


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    return interactions.user_activity(profile_job(spark, folder).interactions)


def active_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).active.select("user_id", "item_id")


def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    qualifying = job.bridge.tag_rows.join(job.bridge.row_counts(), ["item_id", "kind"], "left_semi")
    return interactions.user_profile(job.interactions, qualifying)


def watched_topics(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    return interactions.watched_topics(job.interactions, job.bridge.pairs())


def eligible_users(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).eligible


def tag_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).frequencies.select("user_id", "tag", F.col("tf").cast("long"))


def people_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).people_frequency


def tfidf_scores(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).scores_long


def people_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).people_ranking


# ---------------------------------------------------------------- TF-IDF models
def tfidf_topics(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    root = work_folder(spark, "tfidf-topics")
    publish_model(job, MODEL_TFIDF, root)
    return read_published(spark, root, job.as_of, MODEL_TFIDF)


def recency_topics(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    root = work_folder(spark, "recency-topics")
    publish_model(job, MODEL_RECENCY, root)
    return read_published(spark, root, job.as_of, MODEL_RECENCY)


def tfidf_picks(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).tfidf_picks


def recency_picks(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).recency_picks


def backfill_tags(spark: SparkSession, folder: str) -> DataFrame:
    return (
        profile_job(spark, folder)
        .recency_picks.where(F.col("slot") == "backfill")
        .select("user_id", "rank", "tag_name", "tag_score")
    )


def pack_topics(spark: SparkSession, folder: str) -> DataFrame:
    return blend.pack_topics(profile_job(spark, folder).tfidf_picks)


def serving_profiles(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    return blend.serving_profiles(job.interactions, job.recency_picks, job.tfidf_picks, job.cfg)


def topic_shelves(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    return shelves.topic_shelves(job.tfidf_picks, job.interactions, job.item_topics)


def topics_backfill(
    spark: SparkSession, folder: str, first_day: str = "2026-12-24", last_day: str = "2026-12-30"
) -> DataFrame:
    """Publish a range of past days, with a report beside them, and read the days back."""
    root = work_folder(spark, "backfill")
    job = ProfileJob(spark, TablePaths.in_folder(folder), last_day)
    replace_table(backfill_topics(job, read_idf(spark, folder), f"{root}/topics", first_day, last_day), f"{root}/report")
    published = read_if_written(spark, f"{root}/topics", PUBLISHED)
    if published is None:
        published = spark.createDataFrame([], PUBLISHED)
    return published.select("day", *OUTPUT_COLUMNS)


def _topic_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.TOPIC_DOCUMENTS).parquet(f"{folder.rstrip('/')}/topic_documents.parquet")


def topic_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the topic dimension refreshed from the document export, and unusable documents to a table of their own."""
    root = work_folder(spark, "topic-refresh")
    return refresh_topics(read_topics(spark, folder), _topic_documents(spark, folder), f"{root}/topics", f"{root}/quarantine")


def topic_export_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Picks that appear or go when the TF-IDF model takes its topics from the document export."""
    job = profile_job(spark, folder)
    paths = replace(job.paths, topics=f"{folder.rstrip('/')}/topic_documents.parquet", topics_format="documents")
    new = ProfileJob(spark, paths, job.as_of)
    new.__dict__["interactions"] = job.interactions
    return _changed_picks(new.tfidf_picks, job.tfidf_picks)


def _changed_picks(new: DataFrame, old: DataFrame) -> DataFrame:
    """``(user_id, slot, tag_name, change)``: picks that only one side has."""
    key = ["user_id", "slot", "tag_name"]
    a, b = new.select(*key), old.select(*key)
    return a.join(b, key, "left_anti").withColumn("change", F.lit("added")).unionByName(
        b.join(a, key, "left_anti").withColumn("change", F.lit("removed"))
    )


def flatten_topic_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The packed Recency profiles as one row for each entry."""
    return blend.flatten_topic_lists(blend.pack_topics(profile_job(spark, folder).recency_picks))


def daily_topics_run(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "daily-topics")
    job = ProfileJob(spark, TablePaths.in_folder(folder), DEFAULT_AS_OF)
    run_daily(job, root)
    return read_published(spark, root, job.as_of)


def topic_churn_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    today = profile_job(spark, folder)
    yesterday = profile_job(spark, folder, today.as_of - dt.timedelta(days=1))
    return _changed_picks(today.tfidf_picks, yesterday.tfidf_picks)


def weekly_topic_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the TF-IDF profiles of the run day and of six days before, then diff them."""
    from tasteprint.plans.daily import topic_shift

    today = profile_job(spark, folder)
    week_ago = profile_job(spark, folder, today.as_of - dt.timedelta(days=6))
    root = work_folder(spark, "weekly-shift")
    publish_model(week_ago, MODEL_TFIDF, root)
    publish_model(today, MODEL_TFIDF, root)
    return topic_shift(spark, root, week_ago.as_of, today.as_of, MODEL_TFIDF)


def topic_audience_index(spark: SparkSession, folder: str) -> DataFrame:
    return audience.topic_audience_index(profile_job(spark, folder).tfidf_picks)


def user_topic_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert yesterday's then today's TF-IDF picks into a profile table."""
    today = profile_job(spark, folder)
    yesterday = profile_job(spark, folder, today.as_of - dt.timedelta(days=1))
    table = work_folder(spark, "profiles")
    upsert_profiles(yesterday.tfidf_picks, table, MODEL_TFIDF, yesterday.as_of)
    upsert_profiles(today.tfidf_picks, table, MODEL_TFIDF, today.as_of)
    return read_profiles(spark, table).select("user_id", "model", "names", "scores", "updated_on")


# ---------------------------------------------------------------- factor model
def als_topics(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    root = work_folder(spark, "als-topics")
    publish_model(job, MODEL_ALS, root)
    return read_published(spark, root, job.as_of, MODEL_ALS)


def dense_id_index(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).id_index


def als_training_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).training_ratings


def fit_als(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted factors, decoded: ``(kind, id, features)``."""
    job = profile_job(spark, folder)
    model = job.als_model
    index = job.id_index
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").alias("idx"), "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").alias("idx"), "features")
    return users.unionByName(items).join(index, ["kind", "idx"]).select("kind", "id", "features")


def recommend_items(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).recommendations


def standin_item_scores(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).standin_scores


def rollup_scores(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    return factor.rollup_scores(job.standin_scores, job.item_topics)


def collapse_ties(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    return factor.collapse_ties(factor.rollup_scores(job.standin_scores, job.item_topics))


def rollup_topics(spark: SparkSession, folder: str) -> DataFrame:
    return profile_job(spark, folder).rollup_topics


def sort_topics(spark: SparkSession, folder: str) -> DataFrame:
    return factor.sort_topics(profile_job(spark, folder).standin_picks)


def jitter_scores(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    return factor.jitter_scores(factor.rollup_scores(job.standin_scores, job.item_topics), seed=0)


def als_holdout_recall(spark: SparkSession, folder: str) -> DataFrame:
    from tasteprint.plans.evaluation import als_holdout_recall as recall

    return recall(profile_job(spark, folder))


# ---------------------------------------------------------------- monitoring and quality
def idf_drift(spark: SparkSession, folder: str) -> DataFrame:
    from tasteprint.plans.evaluation import idf_drift as drift

    return drift(profile_job(spark, folder))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per stage; those of the history and of the frequencies are observed while later stages are built."""
    job = ProfileJob(spark, TablePaths.in_folder(folder), DEFAULT_AS_OF)
    history_rows = job.history_rows()
    frequencies = job.frequency_rows()
    return quality.count_rows(
        {
            "published_tags": job.bridge.tags,
            "known_people": job.bridge.people,
            "bridge_rows": job.bridge.pairs(),
            "interactions_90": job.interactions,
            "interactions_15": job.recent_interactions,
            "eligible_users": job.eligible,
            "tfidf_picks": job.tfidf_picks,
            "recency_picks": job.recency_picks,
            "tfidf_output": job.tfidf_topics,
            "recency_output": job.recency_topics,
        },
        {"history_rows": history_rows, "tag_frequency_90": frequencies["tags"], "people_frequency": frequencies["people"]},
    )


def coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    e = job.eligible.agg(
        F.count(F.lit(1)).alias("eligible"), F.count_if(F.col("n_recent") == 0).alias("without_recent")
    )
    return e.select(
        "eligible",
        "without_recent",
        job.tfidf_picks.select(F.count_distinct("user_id")).scalar().alias("tfidf_users"),
        job.recency_picks.select(F.count_distinct("user_id")).scalar().alias("recency_users"),
        job.active.select(F.count_distinct("user_id")).scalar().alias("active_users"),
    )


def topic_name_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return quality.topic_name_fanout(profile_job(spark, folder).topics)


def unknown_watched_items(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    return quality.unknown_watched_items(job.interactions, job.catalog)


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    return quality.catalog_coverage(job.catalog, job.bridge.row_counts())


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    return audience.late_arrival_report(_all_history(spark, folder))


def hash_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hash_id_collisions(_all_history(spark, folder))


def people_both_roles(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    return quality.people_both_roles(job.topics, job.catalog)


# ---------------------------------------------------------------- audience
def history_daily_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact every day and write it partitioned by day; read the result back."""
    from tasteprint.plans.daily import compact_history

    out = work_folder(spark, "history-compact")
    compact_history(_all_history(spark, folder), out)
    return spark.read.parquet(out).select("user_id", "day", "item_ids", "n_batches", "last_ingested_at")


def item_audience(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    return audience.item_audience(job.history, job.catalog)


def tag_daily_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return audience.tag_daily_viewers(_all_history(spark, folder), profile_job(spark, folder).item_topics)


def user_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return audience.user_daily_activity(_all_history(spark, folder))


def platform_daily_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return audience.platform_daily_viewers(_all_history(spark, folder))


def people_audience(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    return audience.people_audience(job.interactions, job.item_topics)


def tag_trend(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    lo, _ = hist.window_bounds(job.as_of, job.cfg.recent_days)
    return audience.tag_trend(job.interactions, job.item_topics, lo)


def user_tag_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.user_tag_vectors(profile_job(spark, folder).scores_long)


def audience_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment the viewers by their tag vectors; a table beside the result describes each segment."""
    vectors = user_tag_vectors(spark, folder)
    root = work_folder(spark, "segments")
    found = replace_table(segments.segment_viewers(vectors), f"{root}/viewers")
    replace_table(segments.describe_segments(found, vectors), f"{root}/segments")
    return found


def sliding_interactions(spark: SparkSession, folder: str, moves: int = 5) -> DataFrame:
    """Build the window's table of some days ago, move it on to the default day, and list all changes."""
    root = work_folder(spark, "sliding")
    history, last = _all_history(spark, folder), hist.as_date(DEFAULT_AS_OF)
    start_window(history, root, last - dt.timedelta(days=moves))
    changes = [advance_window(history, root, last - dt.timedelta(days=n)) for n in reversed(range(moves))]
    return reduce(DataFrame.unionByName, changes)


# ---------------------------------------------------------------- approximate
def approx_tag_reach(spark: SparkSession, folder: str) -> DataFrame:
    job = profile_job(spark, folder)
    tags = job.item_topics.where(F.col("kind") == "tag").select("item_id", F.col("name").alias("tag"))
    # Repeated views change no sketch, so the views need not be made distinct first.
    pairs = interactions.exploded_views(job.history).join(tags, "item_id").select("tag", "user_id")
    return sketches.approx_reach(pairs, "tag", rsd=0.01)


def approx_item_audience(spark: SparkSession, folder: str) -> DataFrame:
    """The shared interactions hold each pair once, so one count is exact and cheaper than a sketch."""
    pairs = profile_job(spark, folder).interactions
    return pairs.groupBy("item_id").agg(F.count("user_id").alias("approx_users"))


def approx_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_activity_quantiles(interactions.user_activity(profile_job(spark, folder).interactions))


def heavy_hitter_items(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_items(profile_job(spark, folder).history)


def similar_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.similar_users_approx(interactions.merge_histories(profile_job(spark, folder).interactions))


def sampled_users_history(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.sampled_users(_all_history(spark, folder), fraction=0.01, seed=0)
