"""The divergence audit against a plain computation over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tasteprint.llm import divergence


def by_hand(rows: list[tuple], min_documents: int = 3, top: int = 200) -> set[tuple]:
    """The audit of ``(lang, source, text)`` rows with whole numbers of any size."""
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        lowered = "".join(c.lower() if c.isascii() else c for c in text)
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang].add(source)
        counts[lang, source].update(words)
        held[lang].update(set(words))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= min_documents]
        use = {s: {t: counts[lang, s][t] for t in kept} for s in sources}
        whole = {t: sum(u[t] for u in use.values()) for t in kept}

        def share(own: dict) -> dict:
            return {t: 1 + 10**9 * (n + 1) // (sum(own.values()) + len(kept)) for t, n in own.items()}

        shares, common = {s: share(u) for s, u in use.items()}, share(whole)
        for s, p in shares.items():
            far = sorted((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in shares.items() if o != s)
            out |= {(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(far, 1)}
            own = sorted((-((p[t] - common[t]) ** 2 // common[t]), t.encode()) for t in kept if use[s][t] and p[t] > common[t])
            out |= {(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(own[:top], 1)}
    return out


def audit(spark, rows: list[tuple]) -> set[tuple]:
    table = spark.createDataFrame(rows, "lang string, source string, text string")
    got = [tuple(r) for r in divergence.divergence_audit(table).collect()]
    assert len(set(got)) == len(got)
    return set(got)


def test_equals_plain_computation(spark):
    rnd = random.Random(4)
    words = [f"{a}{b}" for a in "klmnéß漢" for b in ("a", "E", "io", "U", "ü")]
    rows = []
    for i in range(500):
        lang, source = rnd.choice(["xx", "yy", None]), rnd.choice(["big", "big", "big", "a", "b", "É", None])
        rows.append((lang, source, " ".join(rnd.choices(words, weights=range(1, len(words) + 1), k=rnd.randrange(40)))))
    rows += [("xx", "big", "the-one. The 1one!")] * 300
    rows += [("xx", "silent", None), ("xx", "silent", "123 !?"), ("zz", "a", "rare words"), ("zz", "b", ""), ("zz", "b", None)]
    assert audit(spark, rows) == by_hand(rows)


def test_blocks_of_any_width_give_the_same_sums():
    import numpy as np

    rnd = np.random.default_rng(2)
    levels = rnd.zipf(1.4, (700, 9)).clip(0, 10**6) - 1
    totals = levels.sum(axis=0) + len(levels)
    shares = np.array([[1 + 10**9 * (int(n) + 1) // int(t) for n, t in zip(row, totals)] for row in levels], dtype=object)
    got = divergence.level_products(levels, totals)
    for a in range(9):
        for b in range(9):
            assert got[a, b] == sum((p - q) ** 2 // q for p, q in zip(shares[:, a], shares[:, b]))


def test_empty_table_and_one_source(spark):
    assert audit(spark, [(None, None, None)]) == set()
    table = spark.createDataFrame([], "lang string, source string, text string, term string, uses string")
    assert divergence.divergence_audit(table).count() == 0
