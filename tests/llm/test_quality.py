"""The quality classifier on small texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tasteprint.llm import quality


def made_up_texts(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Sentences of invented words; every fourth text has signs stuck to its words or repeats one word."""
    rnd = random.Random(seed)
    parts = ["ba", "re", "no", "til", "mar", "su", "ke", "lo"]
    rows = []
    for i in range(n):
        words = ["".join(rnd.choices(parts, k=rnd.randrange(1, 4))) for _ in range(rnd.randrange(5, 60))]
        if i % 8 == 0:
            words = [w + rnd.choice(["$$$", "###", "%%%"]) for w in words]
        elif i % 8 == 4:
            words = [words[0]] * len(words)
        rows.append((i, " ".join(words), int(i % 4 != 0)))
    return rows


def test_held_out_texts_are_judged_right(spark):
    rows = made_up_texts(1200, 3)
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = table.where("doc_id < 900").select("doc_id", "quality")
    model = quality.fit_quality(table.select("doc_id", "text"), labels)
    scores = np.concatenate([*model.scores([text for _, text, _ in rows[900:]])])
    right = (scores >= quality.ACCEPT_FROM) == np.array([label == 1 for *_, label in rows[900:]])
    assert right.mean() > 0.97


def test_features_equal_a_plain_count():
    texts = ["", "a", "ab  ab\tcd", "Größe 漢字漢字漢字", "x " * 50, "end"]
    kinds = [*quality.Features()(texts)]
    for i, text in enumerate(texts):
        words = text.split()
        padded = " ".join(["", *words, ""])
        runs = [[padded[a : a + n] for a in range(len(padded) - n + 1)] for n in (3, 4)]
        want = [len(words), max(0, len(words) - 1), *(sum(" " not in r[1:-1] for r in some) for some in runs)]
        assert [int(bounds[i + 1] - bounds[i]) for _, bounds in kinds] == want
    alone = [quality.Features()([t]) for t in texts]
    for i, own in enumerate(alone):
        for (places, bounds), (single, _) in zip(kinds, own, strict=True):
            assert np.array_equal(places[bounds[i] : bounds[i + 1]], single)


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, None), (2, "", 0), (3, " \t\n", 1), (4, "word " * 200_000, 1), (4, "word", 0), (None, "x y", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("score", F.lit("kept"))
    for labels in (table.select("doc_id", "quality"), table.limit(0).select("doc_id", "quality")):
        model = quality.fit_quality(table, labels)
        got = table.select("text", quality.quality_score(model, table).alias("s")).collect()
        assert len(got) == len(rows)
        assert all(0 <= r.s <= 1 for r in got)
        assert {r.s for r in got if not (r.text or "").strip()} == {0.5}
    assert table.limit(0).select(quality.quality_score(model, table)).count() == 0
