"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two documents are linked when their 64-bit fingerprints differ in at most
``MAX_BITS`` bits, and linked documents form one group.

How links are found without comparing all documents: fingerprints are made
distinct first, and for each one a table of its Hamming distances to fixed
reference fingerprints (the pivots) is kept.  Two fingerprints within 2 bits of
each other agree on at least six of their eight bytes, so only fingerprints
that share six bytes meet.  By the triangle inequality their distances to any
pivot then differ by at most 2; pairs with a larger coordinate difference are
discarded, and the survivors are verified bit by bit.  No link is lost, and at
most 65,536 distinct fingerprints can share six bytes, whatever the corpus.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteprint.llm.components import connected_components
from tasteprint.llm.text import spaced_words, utf8
from tasteprint.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 2
PIVOTS = 16
HASH_SEED = 42
#: Shingles whose bits are unpacked at once.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a whole text; 0 for a text without words.

    Shingles are runs of words joined by one space, with A-Z in lower case and
    repeats counted; a shorter text is one shingle.  A bit is set if over half
    of the shingles' XXH64 values have it.
    """
    words = spaced_words(utf8(text).lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at : at + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def with_fingerprint(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` of every row; ``text_key`` tells rows that share an id apart."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), simhash("text").alias("fingerprint"))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, text_key, fingerprint, component_id)``, one row for each row of ``documents``.

    ``fingerprint`` is written as 16 lower-case hexadecimal digits and
    ``component_id`` is the smallest ``doc_id`` in the group.  Null and empty
    texts have fingerprint zero and are linked like any others.  Ids may repeat
    or be null (a group of rows without ids has no ``component_id``).  An empty
    table gives an empty result; other columns are ignored.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("fingerprints are matched on six of eight bytes, which finds at most 2 differing bits")
    checkpoint_root(documents.sparkSession)
    rows = with_fingerprint(documents, shingle_words).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    classes = connected_components(close_pairs(prints.select("fingerprint"), max_bits))
    # Sort-merge joins: these tables grow with the corpus and never pass through the driver.
    named = prints.join(classes.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(ids.hint("merge"), "component").select("fingerprint", "component_id", "component")
    return rows.join(groups.hint("merge"), "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "text_key",
        "component",
    )


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that differ in at most ``max_bits`` bits."""
    pivots = [F.xxhash64(F.lit(i)) for i in range(PIVOTS)]
    table = F.array(*[F.bit_count(F.col("fingerprint").bitwiseXOR(p)).cast("byte") for p in pivots])
    six_bytes = np.array([~(0xFF << 8 * i | 0xFF << 8 * j) % 2**64 for i, j in combinations(range(8), 2)], np.uint64)
    keys = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in six_bytes.view(np.int64).tolist()]))
    keyed = prints.select("fingerprint", table.alias("distances")).select("*", keys.alias("mask", "key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    apart = F.array_max(F.zip_with("a.distances", "b.distances", lambda x, y: F.abs(x - y)))
    return a.join(
        b.hint("merge"),
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.mask") == F.col("b.mask"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (apart <= max_bits)
        & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits),
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``documents`` with one row of each group: the one with the smallest id (ties: any one text of that id).

    All columns stay as they are.  A row without an id stays only if no row of its group has one.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    kept = groups.groupBy("component").agg(first.alias("first")).select("first.doc_id", "first.text_key").alias("kept")
    rows = documents.withColumn("_text_key", F.xxhash64("text"))
    same = F.col("kept.doc_id").eqNullSafe(rows["doc_id"]) & (F.col("kept.text_key") == rows["_text_key"])
    return rows.join(kept.hint("merge"), same, "left_semi").dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")


def near_duplicates(spark, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", "fingerprint", "component_id")
