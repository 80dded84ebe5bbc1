"""Document operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
import xxhash

from tasteprint.llm import components, decontaminate, packing, simhash, substrings
from tasteprint.llm.components import connected_components
from tasteprint.llm.text import plain_words

SCHEMA = "doc_id long, text string, fingerprint string"
WORDS = [f"w{i}" for i in range(400)]


def made_up(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


LONG = made_up(1, 300)
#: Nulls, empties, repeats, near copies, shared passages, one word, an id used twice and a row without id.
ROWS = [
    (1, LONG, "x"),
    (2, LONG, None),
    (3, LONG + " tail", None),
    (4, made_up(2, 60) + "\n" + made_up(3, 50), "x"),
    (5, "Before. " + made_up(3, 50) + " after\n\nOther  line", "x"),
    (6, None, None),
    (7, "", "x"),
    (8, " \n\t", "x"),
    (9, "one", "x"),
    (10, "the " * 120, "x"),
    (11, made_up(4, 80), "x"),
    (11, made_up(5, 80), "x"),
    (None, made_up(6, 40), "x"),
    (1, LONG, "x"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def simhash_by_definition(text: str | None) -> str:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_near_duplicate_groups(documents, empty):
    got = simhash.near_duplicate_groups(documents).collect()
    assert sorted((r.doc_id or 0, r.fingerprint) for r in got) == sorted((i or 0, simhash_by_definition(t)) for i, t, _ in ROWS)
    prints = {simhash_by_definition(t) for _, t, _ in ROWS}
    for r in got:
        near, size = {r.fingerprint}, 0
        while len(near) != size:
            size = len(near)
            near |= {p for p in prints if any((int(p, 16) ^ int(q, 16)).bit_count() <= 2 for q in near)}
        ids = [i for i, t, _ in ROWS if i is not None and simhash_by_definition(t) in near]
        assert r.component_id == min(ids, default=None)
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert kept.count() == len({(r.component) for r in got})
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_close_fingerprints_are_all_found(spark):
    rnd = random.Random(3)
    base = [rnd.getrandbits(64) for _ in range(40)]
    values = {b ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) for b in base for _ in range(8)} | set(base)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).distinct().count()
    ordered = sorted(values)
    assert pairs == sum((a ^ b).bit_count() <= 2 for i, a in enumerate(ordered) for b in ordered[:i])


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 120), 100), 200: 200, 201: 200}


def test_links_of_components_never_pass_through_the_driver(spark):
    down = spark.createDataFrame([(2, 1), (3, 2), (9, 8)], "hi long, lo long")
    for step in (components._large_star, components._small_star):
        assert "Broadcast" not in step(down)._jdf.queryExecution().executedPlan().toString()


def test_repeated_passages(documents, empty):
    texts = [(i, (t or "").split()) for i, t, _ in ROWS]
    seen: dict[tuple, int] = {}
    for _, words in texts:
        for k in range(len(words) - 34):
            seen[tuple(words[k : k + 35])] = seen.get(tuple(words[k : k + 35]), 0) + 1
    want = []
    for i, words in texts:
        gone = {j for k in range(len(words) - 34) if seen[tuple(words[k : k + 35])] > 1 for j in range(k, k + 35)}
        want.append((i or 0, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    got = [(r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeats(documents).collect()]
    assert sorted(got) == sorted(want)
    assert substrings.remove_repeats(empty).count() == 0


def test_quotations(spark, documents, empty):
    items = [(1, made_up(3, 30)), (2, "ONE"), (3, None), (4, ""), (5, made_up(3, 14)), (6, "the the the")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = plain_words(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k : k + 13]), set()).add(str(item))
    want = []
    for i, text, _ in ROWS:
        words, hit, found = plain_words(text), set(), set()
        for window, of in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= of
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want.append((i or 0, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)))
    got = decontaminate.quotation_report(documents, benchmark).collect()
    assert sorted((r[0] or 0, *r[1:]) for r in got) == sorted(want)
    kept = decontaminate.remove_quotations(documents, benchmark)
    assert kept.columns == documents.columns
    assert kept.count() == sum(not w[-1] for w in want)
    assert decontaminate.quotation_report(empty, benchmark).count() == 0
    assert decontaminate.quotation_report(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_cut_removes_whole_words_only():
    assert decontaminate.cut("One, two-three; four!", [(1, 3)]) == "One, ; four!"


def test_packing_keeps_every_token_once(spark, documents, empty):
    tokenizers = pytest.importorskip("tokenizers")
    import os

    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = [(20, "a  b   c \n \n d"), (21, "<|endoftext|> it's ½ 🎉"), (23, "one <|endoftext|><|endoftext|>two  <|endoftext|>\n"), (22, made_up(9, 3000))]
    documents = documents.where("doc_id > 2 AND doc_id <> 11").unionByName(spark.createDataFrame([(*r, "x") for r in odd], SCHEMA))
    pieces = packing.pack_documents(documents, packing.default_vocabulary(), pool_tokens=5000).collect()
    for doc_id, text, _ in documents.collect():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert b"".join(bytes(p.ids) for p in own) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert {p.doc_tokens for p in own} == {len(ids)}
    for sequence in {p.sequence_id for p in pieces}:
        end = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end == 2048 or end.bit_count() == 1 and end < 2048
    assert packing.pack_documents(empty, packing.default_vocabulary()).count() == 0
