"""Phrase mining against a plain count of all phrases, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tasteprint.llm import collocations


def by_hand(rows: list[tuple], phrases: int, min_count: int) -> set[tuple]:
    counts, totals, out = defaultdict(Counter), Counter(), set()
    for lang, text in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, own in counts.items():
        n, frequent = totals[lang], {p: a for p, a in own.items() if " " in p and a >= min_count}
        kept = []
        for p, a in frequent.items():
            if any(f" {p} " in f" {q} " and b >= a for q, b in frequent.items() if len(q) > len(p)):
                continue
            words = p.split(" ")
            parts = [(own[" ".join(words[:k])], own[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (l, r) = min((1000 * a * n // (l * r), k, (l, r)) for k, (l, r) in enumerate(parts))
            kept.append((-score, -a, p.encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:phrases], 1):
            out.add((lang, rank, p.decode(), -a, l, r, n, -score))
    return out


def made_up(seed: int) -> list[tuple]:
    """Texts in which some words like to follow each other."""
    rnd = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in "bdfgklmnß" for b in ("a", "e", "io", "É")]
    fixed = ["new york city", "a b c d e f g", "of the", "in front of the house", "la la la la la la", "x\ty  z"]
    rows = []
    for _ in range(500):
        words = rnd.choices(vocabulary + fixed, weights=[1000 // (i + 1) for i in range(len(vocabulary))] + [60, 30, 200, 20, 10, 40], k=rnd.randrange(40))
        rows.append((rnd.choice(["xx", "xx", "yy", None]), "".join(w + rnd.choice([" ", " ", " ", "  ", ", ", ".\n"]) for w in words)))
    return rows + [("xx", None), ("zz", ""), ("zz", "too rare to count"), ("xx", "Of THE of the. " * 200)]


@pytest.mark.parametrize("phrases", [3, 25, 2000])
def test_equals_plain_count(spark, phrases):
    rows = made_up(phrases)
    table = spark.createDataFrame(rows, "lang string, text string")
    got = [tuple(r) for r in collocations.collocations(table, phrases, min_count=10).collect()]
    want = by_hand(rows, phrases, 10)
    assert len(got) == len(want)
    assert set(got) == want


def test_empty_table(spark):
    table = spark.createDataFrame([], "lang string, text string, phrase int")
    assert collocations.collocations(table).count() == 0
