"""A hand-checkable example of all three models on tables built here.

Five items, six topic tags and three people; the expected picks follow from
the definitions by hand (the tables are made up for the test).
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tasteprint import schemas
from tasteprint.plans.models import ProfileJob, TablePaths

AS_OF = "2024-03-31"
REL, NOT_REL = "Relevant", "Not Relevant"


def _item(item_id, tags, actors, directors):
    return (item_id, f"title {item_id}", {"l2_tags": [{"tag": t, "relevance": r} for t, r in tags], "l1_genre": None},
            actors, directors, 2020, "en", dt.datetime(2024, 1, 1))


@pytest.fixture(scope="module")
def job(spark):
    root = tempfile.mkdtemp(prefix="worked-example-")
    movies = [
        _item("A", [("Heist", REL), ("Noir", "Highly Relevant"), ("Kids", NOT_REL)], ["ann", "bob"], ["dee"]),
        _item("B", [("Heist", REL), ("Space", "Extremely Relevant")], ["ann"], ["ann"]),
        _item("C", [("Noir", REL)], ["bob"], None),
        _item("D", [("Space", REL)], ["x1", "x2", "x3", "x4", "x5", "ann"], []),
        _item("E", [("Space", REL), ("Rare", REL), ("Myth", REL)], ["bob"], []),
    ]
    spark.createDataFrame(movies, schemas.RAW_CATALOG).write.parquet(os.path.join(root, "movies"))
    spark.createDataFrame([], schemas.RAW_CATALOG).write.parquet(os.path.join(root, "tv"))
    created = dt.datetime(2023, 1, 1)
    topics = [
        (f"t{i}", name, "L2-tag", "theme", None, n, created)
        for i, (name, n) in enumerate([("Heist", 20), ("Noir", 11), ("Space", 30), ("Myth", 12), ("Rare", 10), ("Kids", 50)])
    ] + [
        ("p1", "ann", "Actor", "person", None, 0, created),
        ("p2", "ann", "Director", "person", None, 0, created),
        ("p3", "bob", "Actor", "person", None, 0, created),
        ("p4", "dee", "Director", "person", None, 0, created),
    ]
    spark.createDataFrame(topics, schemas.RAW_TOPICS).write.parquet(os.path.join(root, "topics"))
    idf = [("Heist", 0.5, dt.date(2024, 3, 31)), ("Noir", 1.25, dt.date(2024, 3, 31)), ("Space", 2.0, dt.date(2024, 3, 31))]
    spark.createDataFrame(idf, schemas.IDF).write.parquet(os.path.join(root, "idf"))
    at = dt.datetime(2024, 4, 1, 1, 0)
    history = [
        ("u1", dt.date(2024, 3, 31), ["A", "A"], at, "web"),
        ("u1", dt.date(2024, 3, 16), ["E"], at, "web"),
        ("u1", dt.date(2024, 1, 2), ["B"], at, "web"),
        ("u2", dt.date(2024, 2, 10), ["A", "B"], at, "ios"),
        ("u2", dt.date(2024, 1, 1), ["E"], at, "ios"),
        ("u3", dt.date(2024, 3, 17), ["A", "C", "D"], at, "android"),
    ]
    spark.createDataFrame(history, schemas.HISTORY).write.partitionBy("day").parquet(os.path.join(root, "history"))
    paths = TablePaths(
        history=os.path.join(root, "history"),
        movies=os.path.join(root, "movies"),
        tv=os.path.join(root, "tv"),
        topics=os.path.join(root, "topics"),
        idf=os.path.join(root, "idf"),
    )
    return ProfileJob(spark, paths, AS_OF)


def picks_of(df):
    return sorted((r.user_id, r.slot, r.tag_name, r.tag_score) for r in df.collect())


def test_tfidf_picks(job):
    assert picks_of(job.tfidf_picks) == sorted(
        [
            ("u1", "tag", "Space", 4.0), ("u1", "tag", "Noir", 3.75), ("u1", "tag", "Heist", 2.0),
            ("u1", "tag", "Myth", 0.0), ("u1", "person", "ann", 1.0), ("u1", "person", "bob", 1.0),
            ("u2", "tag", "Noir", 3.75), ("u2", "tag", "Heist", 2.0), ("u2", "tag", "Space", 2.0),
            ("u2", "person", "ann", 1.0), ("u2", "person", "bob", 1.0),
        ]
    )


def test_recency_picks(job):
    assert picks_of(job.recency_picks) == sorted(
        [
            ("u1", "recent", "Noir", 3.75), ("u1", "recent", "Heist", 1.5),
            ("u1", "backfill", "Space", 4.0), ("u1", "backfill", "Myth", 0.0),
            ("u1", "person", "ann", 4.0), ("u1", "person", "bob", 4.0),
        ]
    )


def test_rollup_on_fixed_scores(job, spark):
    scores = spark.createDataFrame(
        [("u1", "A", 0.5), ("u1", "B", 0.25), ("u1", "C", 0.125), ("u3", "A", 0.5)],
        "user_id string, item_id string, rating double",
    )
    assert picks_of(job.rollup(scores)) == sorted(
        [
            ("u1", "tag", "Heist", 0.75), ("u1", "tag", "Noir", 0.5), ("u1", "tag", "Space", 0.25),
            ("u1", "person", "ann", 0.75), ("u1", "person", "bob", 0.5),
            ("u3", "tag", "Heist", 0.5), ("u3", "person", "ann", 0.5),
        ]
    )
    assert job.publishable(job.rollup(scores), "ALS").count() == 9


def test_enrichment_doubles_people_with_two_roles(job):
    assert job.tfidf_topics.count() == 13
    assert job.recency_topics.count() == 7
    ann = job.tfidf_topics.where((F.col("user_id") == "u1") & (F.col("tag_name") == "ann"))
    assert sorted(r.type for r in ann.collect()) == ["Actor", "Director"]


def test_activity_gate_and_history_window(job):
    assert sorted(r.user_id for r in job.active.select("user_id").distinct().collect()) == ["u1", "u3"]
    assert sorted(r.user_id for r in job.eligible.collect()) == ["u1", "u2"]
    # u2's 2024-01-01 row lies one day before the window.
    assert job.history.where(F.col("day") < F.lit(dt.date(2024, 1, 2))).count() == 0


# ---------------------------------------------------------------- named options
def _variant(job, **changes):
    from dataclasses import replace

    from tasteprint.plans.models import ProfileJob

    return ProfileJob(job.spark, job.paths, job.as_of, replace(job.cfg, **changes), job.als_cfg)


def test_items_mode_counts_each_item_once(job):
    j = _variant(job, tf_mode="items")
    got = [p for p in picks_of(j.tfidf_picks) if p[0] == "u1" and p[1] == "tag"]
    assert got == sorted([("u1", "tag", "Space", 4.0), ("u1", "tag", "Noir", 1.25), ("u1", "tag", "Heist", 1.0),
                          ("u1", "tag", "Myth", 0.0)])


def test_without_require_both_tag_only_items_count(job):
    j = _variant(job, require_both=False)
    assert sorted(r.user_id for r in j.eligible.collect()) == ["u1", "u2", "u3"]


def test_one_row_per_topic(job):
    j = _variant(job, one_row_per_topic=True)
    rows = j.tfidf_topics.collect()
    assert len(rows) == 11
    assert {r.type for r in rows if r.tag_name == "ann"} == {"Actor"}


def test_without_require_recent_every_eligible_user_gets_rows(job):
    j = _variant(job, require_recent=False)
    u2 = [p for p in picks_of(j.recency_picks) if p[0] == "u2"]
    assert u2 == sorted([("u2", "backfill", "Noir", 3.75), ("u2", "backfill", "Heist", 2.0),
                         ("u2", "backfill", "Space", 2.0), ("u2", "person", "ann", 4.0), ("u2", "person", "bob", 2.0)])


def test_without_tie_collapse(job, spark):
    j = _variant(job, collapse_ties=False)
    scores = spark.createDataFrame([("u3", "A", 0.5)], "user_id string, item_id string, rating double")
    assert picks_of(j.rollup(scores)) == sorted(
        [("u3", "tag", "Heist", 0.5), ("u3", "tag", "Noir", 0.5), ("u3", "person", "ann", 0.5),
         ("u3", "person", "bob", 0.5)]
    )


def test_hashed_ids_train_and_decode(job):
    from dataclasses import replace

    from tasteprint.plans.models import ProfileJob

    j = ProfileJob(job.spark, job.paths, job.as_of, job.cfg, replace(job.als_cfg, id_method="hash", rank=4, max_iter=2))
    recs = j.recommendations.collect()
    assert {r.user_id for r in recs} == {"u1", "u3"}


def test_positional_idf_vector(job, spark):
    import numpy as np

    from tasteprint.operators.catalog import tag_vocabulary_index
    from tasteprint.sources.topics import read_positional_idf

    vocab = tag_vocabulary_index(job.bridge.tags)
    assert [(r.tag, r.position) for r in vocab.orderBy("position").collect()] == [
        ("Heist", 0), ("Kids", 1), ("Myth", 2), ("Noir", 3), ("Space", 4)
    ]
    path = os.path.join(tempfile.mkdtemp(prefix="idf-vector-"), "idf_vector.npy")
    np.save(path, np.array([0.5, 0.0, 0.0, 1.25]))  # shorter than the vocabulary: Space gets none
    got = {r.tag: r.idf for r in read_positional_idf(spark, path, vocab).collect()}
    assert got == {"Heist": 0.5, "Kids": 0.0, "Myth": 0.0, "Noir": 1.25}
