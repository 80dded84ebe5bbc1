"""Topic documents, erasure, the sliding window, shelves, segments and backfill on small inputs.

All ids, names and rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasteprint import cli, schemas
from tasteprint.operators.segments import describe_segments, segment_viewers
from tasteprint.plans import erasure, jobs, sliding
from tasteprint.plans.models import ProfileJob, TablePaths
from tasteprint.session import work_folder
from tasteprint.sources.documents import parsed_topics
from tasteprint.sources.sinks import replace_partitions
from tests.conftest import folder

AT = dt.datetime(2026, 12, 31, 8, 0)


# ---------------------------------------------------------------- topic documents
def plain_topic(text: str | None):
    """The topic that a document states, or nothing."""
    try:
        doc = json.loads(text)
    except (TypeError, ValueError):
        return None

    def inner(value, key):
        return value[key] if isinstance(value, dict) and list(value) == [key] else value

    if not isinstance(doc, dict):
        return None
    tag, parent = inner(doc.get("_id"), "$oid"), inner(doc.get("parent_id"), "$oid")
    count = doc.get("published_count")
    if isinstance(count, dict):
        digits = inner(count, "$numberLong")
        count = int(digits) if isinstance(digits, str) and re.fullmatch("[0-9]+", digits) else "bad"
    texts = [tag, doc.get("name"), doc.get("type")]
    optional = [doc.get("category"), parent]
    whole = count is None or (isinstance(count, int) and not isinstance(count, bool))
    if not all(isinstance(t, str) for t in texts) or not all(t is None or isinstance(t, str) for t in optional) or not whole:
        return None
    return (*texts, *optional, count)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_refreshed_topics_equal_plain_parsing(spark, data):
    documents = spark.read.parquet(f"{folder(data)}/topic_documents.parquet").orderBy("line").collect()
    new = {topic[0]: topic for topic in map(plain_topic, (r.document for r in documents)) if topic}
    columns = ("tag_id", "tag_name", "type", "category", "parent_id", "published_count")
    old = {r.tag_id: tuple(r[c] for c in columns) for r in jobs.read_topics(spark, folder(data)).collect()}
    want = set()
    for tag in old.keys() | new.keys():
        change = "missing" if tag not in new else "added" if tag not in old else "same" if old[tag] == new[tag] else "changed"
        want.add((*new.get(tag, old.get(tag)), change))
    got = jobs.topic_refresh(spark, folder(data)).select(*columns, "change").collect()
    assert {tuple(r) for r in got} == want
    assert len(got) == len(want)


def test_documents_of_another_form_are_set_aside(spark):
    good = '{"_id": "a", "name": "N", "type": "T", "published_count": 3, "extra": [1]}'
    cases = {
        good: None,
        '{"_id": {"$oid": "a"}, "name": "", "type": "T", "parent_id": {"$oid": "p"}, "published_count": {"$numberLong": "12"}}': None,
        None: "not_json",
        "": "not_json",
        "[1]": "not_json",
        good[:30]: "not_json",
        good + " x": "not_json",
        good.replace('"a"', "7"): "bad_id",
        good.replace('"a"', '{"$oid": "a", "b": 1}'): "bad_id",
        good.replace("_id", "_ID"): "bad_id",
        good.replace('"N"', "null"): "bad_name",
        good.replace('"T"', "1"): "bad_type",
        good.replace('"extra"', '"category"'): "bad_category",
        good.replace('"extra"', '"parent_id"'): "bad_parent",
        good.replace("3", "3.5"): "bad_count",
        good.replace("3", '"3"'): "bad_count",
        good.replace("3", '{"$numberLong": "-3"}'): "bad_count",
    }
    rows = spark.createDataFrame([*enumerate(cases)], schemas.TOPIC_DOCUMENTS)
    assert {r.document: r.reason for r in parsed_topics(rows).collect()} == cases


def test_models_are_the_same_from_documents_and_vectors(spark, tmp_path):
    paths = TablePaths.in_folder(folder("sf0.01"))
    job = ProfileJob(spark, paths)
    rows = spark.read.parquet(paths.topics).select(F.col("topic_id").alias("_id"), "name", "type", "category", "parent_id", "published_count")
    documents = rows.select(F.monotonically_increasing_id().alias("line"), F.to_json(F.struct(*rows.columns)).alias("document"))
    documents.write.parquet(f"{tmp_path}/documents")
    weights = [r.idf for r in job.weights.orderBy("tag").collect()]
    np.save(tmp_path / "weights.npy", np.array(weights))
    args = ["--as-of", "2026-12-31", "--out", "x", "--tables", folder("sf0.01"), "--topics", f"{tmp_path}/documents"]
    args += ["--topics-format", "documents", "--idf", f"{tmp_path}/weights.npy", "--idf-format", "vector"]
    other = ProfileJob(spark, cli.paths_of(cli.parse_args(args)))
    assert Counter(map(tuple, other.tfidf_topics.collect())) == Counter(map(tuple, job.tfidf_topics.collect()))
    plain = replace(paths, topics_format="parquet", topics_options={"mergeSchema": "true"})
    assert ProfileJob(spark, plain).topics.count() == job.topics.count()


# ---------------------------------------------------------------- erasure
def history_rows() -> list[tuple]:
    rows = [(f"u{i % 7}", dt.date(2026, 12, 1 + i % 4), [f"i{i}", None], AT, "web") for i in range(60)]
    rows += [(None, dt.date(2026, 12, 1), ["x"], AT, None)] * 2 + [("gone", dt.date(2026, 12, 9), None, AT, "tv")] * 2
    return rows + rows[:9]


@pytest.mark.parametrize("stop", [None, "stage_second", "replace", "second_table", "empty_folder"])
def test_a_stopped_erasure_loses_no_other_row(spark, monkeypatch, stop):
    root = work_folder(spark, "erase")
    rows = history_rows()
    table = spark.createDataFrame(rows, schemas.HISTORY)
    tables = {}
    for name in ("first", "second"):
        replace_partitions(table, f"{root}/{name}", "day")
        tables[name] = erasure.KeptTable(f"{root}/{name}", schemas.HISTORY, ("day",))
    requests = spark.createDataFrame([("u1",), ("gone",), ("gone",), ("never seen",), (None,)], "user_id string")

    class Stopped(Exception):
        pass

    write, parts = erasure.replace_table, erasure.replace_partitions

    def stopping_write(df, path):
        if (stop == "stage_second" and path.endswith("second/kept")) or (stop == "empty_folder" and "day=" in path):
            raise Stopped
        return write(df, path)

    def stopping_parts(df, path, *columns):
        if stop == "replace" or (stop == "second_table" and path.endswith("second")):
            # A folder is already gone, its new files aren't there yet.
            write(spark.createDataFrame([], "user_id string"), f"{path}/day=2026-12-02")
            raise Stopped
        parts(df, path, *columns)

    if stop:
        monkeypatch.setattr(erasure, "replace_table", stopping_write)
        monkeypatch.setattr(erasure, "replace_partitions", stopping_parts)
        with pytest.raises(Stopped):
            erasure.erase_viewers(requests, tables, f"{root}/journal")
        monkeypatch.undo()
    receipts = {r.user_id: tuple(r)[1:] for r in erasure.erase_viewers(requests, tables, f"{root}/journal").collect()}
    own = [r for r in rows if r[0] == "u1"]
    mine = (len(own), len({r[1] for r in own}))
    assert receipts == {"u1": mine * 2, "gone": (2, 1, 2, 1), "never seen": (0, 0, 0, 0)}
    want = Counter(str(r) for r in rows if r[0] not in ("u1", "gone"))
    for kept in tables.values():
        assert Counter(str(tuple(r)) for r in kept.read(spark).select(*schemas.HISTORY.names).collect()) == want


# ---------------------------------------------------------------- sliding window
def test_each_move_equals_a_rebuild_and_can_be_repeated(spark):
    days = [dt.date(2026, 12, 1) + dt.timedelta(days=n) for n in range(9)]
    rows = [(f"u{i % 5}", days[i * i % 9], [f"i{i % 4}", f"i{i % 3}"], AT, "web") for i in range(40) if days[i * i % 9] != days[7]]
    rows += [(None, days[5], ["i1"], AT, "web"), ("u1", days[6], None, AT, "web")]
    history = spark.createDataFrame(rows, schemas.HISTORY)
    root = work_folder(spark, "slide")
    sliding.start_window(history, root, days[3], days=4)
    for day in days[4:]:
        changes = [sliding.advance_window(history, root, day, days=4).collect() for _ in range(2)]
        assert Counter(changes[0]) == Counter(changes[1])
        table = spark.read.parquet(f"{root}/run_day={day}").collect()
        assert Counter(table) == Counter(sliding.watched_window(history, day, 4).collect())


def _named(row):
    """A row whose list can be reached: ``items`` is a method of rows."""
    from pyspark.sql import Row

    return Row("user_id", "slot", "rank", "tag_name", "items_list")(*row)


def test_segments_fit_their_users(spark):
    rows = []
    for user in range(600):
        main = user % 12
        weights = {f"t{main}": 0.9, f"t{(main + user % 3) % 15}": 0.4 + (user % 5) / 20}
        length = sum(w * w for w in weights.values()) ** 0.5
        rows += [(f"u{user}", tag, w / length) for tag, w in weights.items()]
    vectors = spark.createDataFrame(rows, "user_id string, tag string, weight double")
    segments = segment_viewers(vectors, k=8).persist()
    own = dict(map(tuple, segments.collect()))
    assert segments.count() == len(own) == 600
    assert set(own.values()) == set(range(8))
    points, tags = defaultdict(lambda: np.zeros(15)), [f"t{n}" for n in range(15)]
    for user, tag, weight in rows:
        points[user][tags.index(tag)] = weight
    by_point = defaultdict(set)
    for user, point in points.items():
        by_point[tuple(point)].add(own[user])
    assert all(len(found) == 1 for found in by_point.values())
    centres = np.array([np.mean([points[u] for u in own if own[u] == s], axis=0) for s in range(8)])
    near = [np.linalg.norm(centres - points[u], axis=1) for u in own]
    assert np.mean([d[s] <= d.min() + 1e-9 for d, s in zip(near, own.values())]) >= 0.95
    assert describe_segments(segments, vectors).agg(F.sum("users")).first()[0] == 600


def test_few_different_vectors_have_a_segment_each(spark):
    rows = [(f"u{n}", "ab"[n % 2], 1.0) for n in range(9)]
    vectors = spark.createDataFrame(rows, "user_id string, tag string, weight double")
    found = dict(map(tuple, segment_viewers(vectors, k=5).collect()))
    assert found["u0"] != found["u1"]
    assert {found[f"u{n}"] for n in range(0, 9, 2)} == {found["u0"]}
    assert segment_viewers(vectors.limit(0)).count() == 0
