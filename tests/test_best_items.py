"""The search for users' best items, on factors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tasteprint.operators import factor


@pytest.mark.parametrize("count", [0, 7, 900])
def test_best_items_equal_brute_force(spark, monkeypatch, count):
    monkeypatch.setattr(factor, "BLOCK_ITEMS", 64)
    rnd = np.random.default_rng(3)
    # Small whole numbers, so that ratings are exact and often equal.
    users = rnd.integers(0, 4, (300, 6)).astype(np.float32)
    users[:2] = 0
    items = (rnd.integers(0, 4, (count, 6)) * rnd.integers(0, 5, (count, 1))).astype(np.float32)

    def table(rows):
        return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "id int, features array<float>")

    found = factor.best_items(table(users), table(items), 10, part_items=200).collect()
    assert sorted(r.id for r in found) == list(range(300))
    for row in found:
        every = items @ users[row.id]
        held = [i for i in row["items"] if i >= 0]
        assert len({*held}) == len(held) == min(10, count)
        assert [every[i] for i in held] == row.ratings[: len(held)] == sorted(every, reverse=True)[:10]


def test_most_users_need_only_the_longest_items():
    rnd = np.random.default_rng(4)
    users = rnd.random((50, 8), dtype=np.float32)
    factors = rnd.random((500, 8), dtype=np.float32)
    lengths = np.linalg.norm(factors, axis=1)
    order = np.argsort(-lengths)
    none = np.full((50, 5), -1, np.int32), np.full((50, 5), -np.inf, np.float32)
    _, ratings, needed = factor.search_block(users, *none, order, factors[order], lengths[order])
    assert (needed > 0).all()
    assert (needed <= ratings[:, -1] / np.linalg.norm(users, axis=1)).all()
