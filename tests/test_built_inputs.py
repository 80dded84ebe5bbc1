"""Jobs run on small tables built here, with odd rows (nulls, repeats, re-deliveries).

All ids and rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tasteprint import schemas
from tasteprint.config import ProfileConfig
from tasteprint.operators.factor import rollup_picks
from tasteprint.operators.sketches import heavy_hitter_items
from tasteprint.sources.topics import named_weights

AT = dt.datetime(2026, 12, 31, 8, 0)
DAY = dt.date(2026, 12, 30)


def _history(spark, rows):
    return spark.createDataFrame(rows, schemas.HISTORY)


def test_heavy_hitters_on_built_rows(spark):
    rows = []
    for i in range(300):
        items = ["hot"] * 3 + [f"tail{i % 97}", None] + (["warm"] if i % 3 == 0 else [])
        rows.append((f"u{i % 40}", DAY, items, AT, "web"))
    rows += [(None, DAY, ["hot"] * 50, AT, "web"), ("u1", DAY, None, AT, None), ("u2", DAY, [], AT, "ios")]
    rows += rows[:20]  # repeated deliveries count as views
    df = _history(spark, rows).repartition(5)
    views = Counter(x for r in rows if r[0] is not None and r[2] for x in r[2] if x is not None)
    n = sum(views.values())
    got = {r.item_id: r.approx_views for r in heavy_hitter_items(df).collect()}
    for item, v in views.items():
        if v >= 0.005 * n:
            assert item in got
    for item, approx in got.items():
        assert views[item] >= 0.004 * n and views[item] <= approx <= views[item] + 0.001 * n


def test_an_empty_result_replaces_older_rows_of_its_model_only(spark):
    from tasteprint.schemas import OUTPUT
    from tasteprint.sources.sinks import append_topics, clear_topics, read_published

    def row(model):  # made up for the test
        return tuple({"tag_score": 1.0, "model": model}.get(f.name) for f in OUTPUT.fields)

    root = tempfile.mkdtemp(prefix="cleared-")
    append_topics(spark.createDataFrame([row("TF-IDF"), row("Recency TF-IDF")], OUTPUT), root, "2026-12-31")
    clear_topics(spark, root, "2026-12-31", "Recency TF-IDF")
    assert [r.model for r in read_published(spark, root, "2026-12-31").collect()] == ["TF-IDF"]


def test_dense_index_on_built_ids(spark):
    from tasteprint.operators.indexing import dense_index

    ids = ["b", "a", "a", "é", "Z", "z", None, "ab", "☃", "a b"]
    df = spark.createDataFrame([(x,) for x in ids], "id string").repartition(3)
    got = {r.id: r.idx for r in dense_index(df, partitions=4).collect()}
    # Binary UTF-8 order equals code-point order.
    want = {x: i for i, x in enumerate(sorted({x for x in ids if x is not None}))}
    assert got == want
    assert sorted(dense_index(df, partitions=64).select("idx").toPandas()["idx"]) == list(range(len(want)))


def test_weight_vectors_of_any_length_name_every_tag(spark):
    vocabulary = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "tag string, position int")
    rows = [(dt.date(2026, 12, 1), [1.0]), (dt.date(2026, 12, 2), [float("nan"), None, 3.0, 4.0]), (dt.date(2026, 12, 3), []), (dt.date(2026, 12, 4), None)]
    found = named_weights(spark.createDataFrame(rows, "day date, weights array<double>"), vocabulary)
    by_day = {(r.day.day, r.tag): r.idf for r in found.collect()}
    first, second, third = (dict(zip("abc", w)) for w in ([1.0, 0.0, 0.0], [0.0, 0.0, 3.0], [0.0, 0.0, 0.0]))
    assert by_day == {(d, t): w for d, day in ((1, first), (2, second), (3, third)) for t, w in day.items()}


def test_a_profile_is_capped_at_the_best_of_all_its_topics(spark):
    rows = [("u", "tag", f"t{n}", float(20 - n)) for n in range(9)] + [("u", "person", "p1", 17.5), ("u", "person", "p2", 3.0), ("v", "tag", "t1", 1.0)]
    scores = spark.createDataFrame(rows, "user_id string, kind string, name string, score double")
    picks = rollup_picks(scores, ProfileConfig(max_picks=5)).collect()
    assert {(r.user_id, r.slot, r.rank, r.tag_name) for r in picks} == {
        ("u", "tag", 1, "t0"),
        ("u", "tag", 2, "t1"),
        ("u", "tag", 3, "t2"),
        ("u", "person", 1, "p1"),
        ("u", "tag", 4, "t3"),
        ("v", "tag", 1, "t1"),
    }
