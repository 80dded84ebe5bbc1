"""Physical-plan checks: pruning, pushdown, top-k limits and no Python in the hot path."""

from __future__ import annotations

import pytest

from tasteprint.operators.interactions import pair_day_counts
from tasteprint.plans.models import ProfileJob, TablePaths
from tests.conftest import folder


@pytest.fixture(scope="module")
def job(spark):
    return ProfileJob(spark, TablePaths.in_folder(folder("sf0.01")), persist=False)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_scan_is_pruned_and_filtered(job):
    lines = [ln for ln in plan_of(job.tfidf_picks).split("\n") if "watch_history" in ln]
    assert lines
    for ln in lines:
        assert "GreaterThanOrEqual(day" in ln and "LessThanOrEqual(day" in ln
        assert "ingested_at" not in ln.split("ReadSchema:")[1]


@pytest.mark.parametrize("name", ["tfidf_picks", "recency_picks", "tfidf_topics", "recency_topics"])
def test_scoring_stays_in_the_jvm(job, name):
    plan = plan_of(getattr(job, name))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_limited_before_the_shuffle(job):
    assert "WindowGroupLimit" in plan_of(job.tfidf_picks)


def test_interactions_shuffle_on_the_pair_after_partial_aggregation(job):
    plan = plan_of(job.interactions)
    assert "hashpartitioning(user_id#" in plan and "item_id#" in plan.split("hashpartitioning(user_id#")[1].split(")")[0]
    # A partial aggregate sits below the exchange, so rewatches are removed map-side.
    assert plan.count("HashAggregate") >= 2


def test_frequencies_are_partially_aggregated_before_the_shuffle(job):
    plan = plan_of(job.frequencies)
    exchange = [ln for ln in plan.split("\n") if "Exchange hashpartitioning(user_id" in ln]
    assert exchange and "tag" in exchange[0]
    assert "partial_sum" in plan


def test_people_are_counted_and_ranked_after_one_shuffle_by_user(job):
    exchanges = [ln for ln in plan_of(job.people_ranking).split("\n") if "Exchange hashpartitioning(user_id" in ln]
    # The other one makes the interactions distinct.
    assert len([ln for ln in exchanges if "item_id" not in ln]) == 1
    assert not any("person" in ln for ln in exchanges)


def test_picks_shuffle_tags_and_people_together(job):
    exchanges = [ln for ln in plan_of(job.tfidf_picks).split("\n") if "Exchange hashpartitioning(user_id" in ln]
    assert exchanges and not any("tag#" in ln or "person#" in ln or "name#" in ln for ln in exchanges)


def test_frequencies_are_counted_while_the_picks_are_built(spark):
    job = ProfileJob(spark, TablePaths.in_folder(folder("sf0.001")))
    try:
        rows = job.frequency_rows()
        assert "frequencies" not in job.__dict__ and "people_frequency" not in job.__dict__
        assert rows == {"tags": job.frequencies.count(), "people": job.people_frequency.count()}
    finally:
        job.release()


def test_viewing_days_are_counted_in_one_shuffle(job):
    assert plan_of(pair_day_counts(job.history)).count("Exchange hashpartitioning") == 1


def test_picks_are_worked_out_once_for_all_readers(spark):
    job = ProfileJob(spark, TablePaths.in_folder(folder("sf0.001")))
    try:
        assert job.tfidf_picks.is_cached and job.recency_picks.is_cached
    finally:
        job.release()
    assert not job.tfidf_picks.is_cached and not job.recency_picks.is_cached
