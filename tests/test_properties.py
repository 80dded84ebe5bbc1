"""Checks for jobs whose result is not fixed to the row: laws, brute force, round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tasteprint import schemas
from tasteprint.config import MODEL_TFIDF
from tasteprint.plans import jobs
from tasteprint.sources.history import EmptyHistoryWindow, read_history_window
from tasteprint.sources.sinks import append_topics, read_published
from tests.compare import duck
from tests.conftest import folder

SF = "sf0.01"


@pytest.fixture(scope="module")
def job(spark):
    return jobs.profile_job(spark, folder(SF))


# ---------------------------------------------------------------- factor model
def test_als_topics_laws(spark, job):
    out = job.als_picks
    active = job.active.groupBy("user_id").count()
    users = out.select("user_id").distinct()
    assert users.join(active.where("count >= 3"), "user_id", "left_anti").count() == 0
    per_user = out.groupBy("user_id", "slot").count()
    assert per_user.where("(slot = 'tag' AND count > 8) OR (slot = 'person' AND count > 2)").count() == 0
    tags = out.where("slot = 'tag'").select(F.col("tag_name").alias("name"))
    assert tags.join(job.bridge.tags, "name", "left_anti").count() == 0
    people = out.where("slot = 'person'").select(F.col("tag_name").alias("name"))
    assert people.join(job.bridge.people, "name", "left_anti").count() == 0
    assert out.where("tag_score < 0").count() == 0
    assert out.groupBy("user_id", "slot", "tag_score").count().where("count > 1").count() == 0


def test_recommendations_laws(spark, job):
    recs = job.recommendations
    n_items = job.active.select("item_id").distinct().count()
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank").alias("m"), F.min("rank").alias("lo"))
    expected = min(100, n_items)
    assert per_user.where(f"n != {expected} OR m != {expected} OR lo != 1").count() == 0
    assert recs.where("rating < 0").count() == 0
    assert recs.groupBy("user_id", "item_id").count().where("count > 1").count() == 0
    assert per_user.count() == job.active.select("user_id").distinct().count()


def test_fit_is_repeatable(spark, job):
    from tasteprint.operators.factor import fit_als

    a = fit_als(job.training_ratings, job.als_cfg).userFactors.orderBy("id").limit(20).collect()
    b = fit_als(job.training_ratings, job.als_cfg).userFactors.orderBy("id").limit(20).collect()
    # Same seed, same data: equal up to the order of floating-point additions.
    for ra, rb in zip(a, b):
        assert ra.id == rb.id
        assert all(abs(x - y) <= 1e-3 * max(1.0, abs(x)) for x, y in zip(ra.features, rb.features))
    assert all(x >= 0 for r in a for x in r.features)


# ---------------------------------------------------------------- sketches against brute force
def _exact_views(f):
    return duck(f).execute(
        """
        SELECT item_id, count(*) AS views FROM (
          SELECT unnest(item_ids) AS item_id FROM watch_history
          WHERE user_id IS NOT NULL AND day BETWEEN DATE '2026-10-03' AND DATE '2026-12-31')
        WHERE item_id IS NOT NULL GROUP BY 1"""
    ).fetchall()


@pytest.mark.parametrize("data", [SF, "odd"])
def test_heavy_hitters_against_exact_counts(spark, data):
    exact = dict(_exact_views(folder(data)))
    n = sum(exact.values())
    got = {r.item_id: r.approx_views for r in jobs.heavy_hitter_items(spark, folder(data)).collect()}
    for item, views in exact.items():
        if views >= 0.005 * n:
            assert item in got
    for item, approx in got.items():
        assert exact[item] >= 0.004 * n
        assert exact[item] <= approx <= exact[item] + 0.001 * n


def test_approx_item_audience(spark):
    f = folder(SF)
    exact = dict(
        duck(f).execute(
            """SELECT item_id, count(DISTINCT user_id) FROM (
                 SELECT user_id, unnest(item_ids) AS item_id FROM watch_history
                 WHERE user_id IS NOT NULL AND day BETWEEN DATE '2026-10-03' AND DATE '2026-12-31')
               WHERE item_id IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    got = {r.item_id: r.approx_users for r in jobs.approx_item_audience(spark, f).collect()}
    assert set(got) == set(exact)
    for item, users in exact.items():
        if users < 100:
            assert got[item] == users
        else:
            assert abs(got[item] - users) <= 0.05 * users


def test_approx_tag_reach(spark, job):
    exact = {r.tag: r.users for r in jobs.tag_trend(spark, folder(SF)).select("tag", F.col("users_90").alias("users")).collect()}
    got = {r.tag: r.approx_users for r in jobs.approx_tag_reach(spark, folder(SF)).collect()}
    assert set(got) == set(exact)
    off = [t for t in exact if abs(got[t] - exact[t]) > 0.05 * exact[t]]
    assert len(off) <= 0.05 * len(exact)
    assert all(abs(got[t] - exact[t]) <= 0.15 * exact[t] for t in exact)


def test_activity_quantiles(spark, job):
    values = sorted(r.n_items for r in jobs.user_activity(spark, folder(SF)).collect())
    n = len(values)
    for r in jobs.approx_activity_quantiles(spark, folder(SF)).collect():
        lo = sum(1 for v in values if v < r.value)
        hi = sum(1 for v in values if v <= r.value)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_similar_users_against_brute_force(spark):
    f = folder(SF)
    con = duck(f)
    brute = con.execute(
        """
        WITH p AS (SELECT DISTINCT user_id, item_id FROM (
                     SELECT user_id, unnest(item_ids) AS item_id FROM watch_history
                     WHERE user_id IS NOT NULL AND day BETWEEN DATE '2026-10-03' AND DATE '2026-12-31')
                   WHERE item_id IS NOT NULL),
             n AS (SELECT user_id, count(*) AS k FROM p GROUP BY 1 HAVING count(*) >= 3),
             q AS (SELECT p.* FROM p JOIN n USING (user_id)),
             i AS (SELECT a.user_id AS ua, b.user_id AS ub, count(*) AS c
                   FROM q a JOIN q b ON a.item_id = b.item_id AND a.user_id < b.user_id GROUP BY 1, 2)
        SELECT ua, ub, c / (na.k + nb.k - c) AS j FROM i
        JOIN n na ON na.user_id = ua JOIN n nb ON nb.user_id = ub
        WHERE c / (na.k + nb.k - c) >= 0.6"""
    ).fetchall()
    got = {(r.user_a, r.user_b): r.jaccard for r in jobs.similar_users_approx(spark, f).collect()}
    exact = {(a, b): j for a, b, j in brute}
    assert all(pair in exact and abs(exact[pair] - j) < 1e-12 for pair, j in got.items())
    strong = [p for p, j in exact.items() if j >= 0.8]
    if strong:
        assert sum(1 for p in strong if p in got) >= 0.9 * len(strong)


def test_sample_is_repeatable_and_keeps_whole_users(spark):
    f = folder(SF)
    a = jobs.sampled_users_history(spark, f)
    b = jobs.sampled_users_history(spark, f).repartition(7)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    users = a.select("user_id").distinct()
    all_rows = jobs._all_history(spark, f).join(users, "user_id", "left_semi")
    assert all_rows.count() == a.count()
    assert a.where("user_id IS NULL").count() == 0


def test_jitter_bounds_and_repeatability(spark):
    f = folder(SF)
    a = jobs.jitter_scores(spark, f)
    d = a.select((F.col("jittered") - F.col("score")).alias("d"))
    assert d.where("d < 0.01 OR d >= 0.10").count() == 0
    b = jobs.jitter_scores(spark, f).repartition(5)
    key = ["user_id", "kind", "name"]
    joined = a.alias("a").join(b.alias("b"), key)
    assert joined.where(F.col("a.jittered") != F.col("b.jittered")).count() == 0


# ---------------------------------------------------------------- hashing
def reference_hash(data: bytes, seed: int = 42) -> int:
    """The 32-bit id hash, written independently for the test.

    MurmurHash3 (x86), but each byte after the last whole block is mixed in like a block of its own.
    """

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF

    whole = len(data) // 4 * 4
    blocks = [int.from_bytes(data[i : i + 4], "little") for i in range(0, whole, 4)]
    blocks += [(b - 256 if b > 127 else b) & 0xFFFFFFFF for b in data[whole:]]
    h = seed
    for k in blocks:
        k = rotl((k * 0xCC9E2D51) & 0xFFFFFFFF, 15) * 0x1B873593 & 0xFFFFFFFF
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


# ---------------------------------------------------------------- readers and sinks
def test_empty_window_fails_clearly(spark):
    with pytest.raises(EmptyHistoryWindow, match="2020-01-01"):
        read_history_window(spark, os.path.join(folder(SF), "watch_history.parquet"), "2020-01-01", 1)


def test_day_folders_with_missing_days(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="history-days-"), "history")
    rows = [
        ("u1", dt.date(2026, 12, 31), ["a"], dt.datetime(2027, 1, 1), "web"),
        ("u1", dt.date(2026, 12, 29), ["b"], dt.datetime(2027, 1, 1), "web"),
        ("u2", dt.date(2026, 9, 1), ["c"], dt.datetime(2026, 9, 2), "web"),
    ]
    spark.createDataFrame(rows, schemas.HISTORY).write.partitionBy("day").parquet(root)
    df = read_history_window(spark, root, "2026-12-31", 15)
    assert sorted(r.item_ids[0] for r in df.collect()) == ["a", "b"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    with pytest.raises(EmptyHistoryWindow):
        read_history_window(spark, root, "2026-12-20", 5)


def test_pack_topics_order(spark):
    f = folder(SF)
    packed = {r.user_id: r for r in jobs.pack_topics(spark, f).collect()}
    picks = jobs.tfidf_picks(spark, f).collect()
    order = {"tag": 0, "person": 1}
    by_user: dict[str, list] = {}
    for p in sorted(picks, key=lambda p: (p.user_id, order[p.slot], p.rank)):
        by_user.setdefault(p.user_id, []).append((p.tag_name, p.tag_score))
    assert set(packed) == set(by_user)
    for u, lst in by_user.items():
        assert [tuple(t) for t in packed[u].topics] == lst
        assert list(packed[u].names) == [n for n, _ in lst]


def test_profile_upsert(spark):
    f = folder(SF)
    out = {r.user_id: r for r in jobs.user_topic_profile_upsert(spark, f).collect()}
    today = jobs.profile_job(spark, f)
    yesterday = jobs.profile_job(spark, f, today.as_of - dt.timedelta(days=1))
    t_users = {r.user_id for r in today.tfidf_picks.select("user_id").distinct().collect()}
    y_users = {r.user_id for r in yesterday.tfidf_picks.select("user_id").distinct().collect()}
    assert set(out) == t_users | y_users
    for u, r in out.items():
        assert r.updated_on == (today.as_of if u in t_users else yesterday.as_of)
        assert len(r.names) == len(r.scores) <= 10


# ---------------------------------------------------------------- invariants of the TF-IDF models
def test_repeats_and_partitioning_do_not_change_picks(spark):
    from tasteprint.plans.models import ProfileJob, TablePaths

    paths = TablePaths.in_folder(folder(SF))
    base = ProfileJob(spark, paths, persist=False)
    noisy = ProfileJob(spark, paths, persist=False)
    h = base.history
    # Every row delivered twice, one copy with a rewatch appended, in a new partitioning.
    rewatched = h.withColumn("item_ids", F.concat("item_ids", F.slice("item_ids", 1, 1)))
    noisy.__dict__["history"] = h.unionByName(rewatched).repartition(13)
    for name in ("tfidf_picks", "recency_picks"):
        a = sorted(map(repr, getattr(base, name).collect()))
        b = sorted(map(repr, getattr(noisy, name).collect()))
        assert a == b, name


def test_recent_and_backfill_never_overlap(job):
    picks = job.recency_picks
    recent = picks.where("slot = 'recent'").select("user_id", "tag_name")
    backfill = picks.where("slot = 'backfill'").select("user_id", "tag_name")
    assert recent.join(backfill, ["user_id", "tag_name"]).count() == 0
    for df in (job.tfidf_picks, job.recency_picks):
        assert df.groupBy("user_id").count().where("count > 10").count() == 0


def test_command_line_run(spark):
    from tasteprint.cli import parse_args, run

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "topics")
    args = parse_args(["--as-of", "2026-12-31", "--out", out, "--tables", folder("sf0.001"), "--models", "tfidf"])
    run(spark, args)
    published = read_published(spark, out, "2026-12-31")
    assert {r.model for r in published.select("model").distinct().collect()} == {MODEL_TFIDF}
    with pytest.raises(SystemExit):
        parse_args(["--as-of", "2026-12-31", "--out", out, "--tables", "x", "--models", "nope"])


def test_topics_from_json_with_all_null_parents(spark):
    from tasteprint.sources.topics import read_topics

    root = os.path.join(tempfile.mkdtemp(prefix="topics-json-"), "topics")
    raw = spark.read.parquet(os.path.join(folder(SF), "topics.parquet")).withColumn("parent_id", F.lit(None))
    raw.write.json(root)  # null fields are dropped from the JSON lines entirely
    topics = read_topics(spark, root, fmt="json")
    assert dict(topics.dtypes)["parent_id"] == "string"
    assert topics.count() == raw.count()
    assert topics.where("parent_id IS NOT NULL").count() == 0
