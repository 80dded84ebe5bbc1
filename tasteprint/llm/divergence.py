"""How far the vocabularies of a language's sources lie apart.

Each source gives every term of its language a smoothed share, in whole
billionths.  Two sources diverge by the sum of ``(p - q)^2 / q`` over all terms.
A share depends only on how often the source uses the term (its *level*), so the
sum needs no term twice: it needs, for two sources, how many terms stand at each
pair of levels.  With one indicator column for each source and level, the product
of that matrix with its transpose holds all those joint tables at once.  The
matrix is multiplied in blocks of terms, each priced where it is made.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasteprint.llm.text import utf8
from tasteprint.session import checkpoint_root

#: A term counts in a language if so many of its documents hold it.
MIN_DOCUMENTS = 3
#: Shares are whole parts of this number.
SCALE = 1_000_000_000
TOP_TERMS = 200
#: Shares in which a source's terms are first ranked.
SPREAD = 32
#: Indicator columns of a block, unless one term alone needs more.
COLUMNS = 256

#: ASCII letters in lower case and all bytes of other characters; the rest to spaces.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def term_counts(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(lang, term, uses)``: each term that enough of the language's documents hold.

    ``uses`` lists the sources that use it as ``(source, n)``.  Each task adds up
    what it reads batch by batch, so a source or term with very many rows arrives
    as one row from each batch.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = defaultdict(list)
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                texts[lang, source].append(text)
            # Source by source, so that the counters in use stay few.
            for (lang, source), own in texts.items():
                occurrences, holders = Counter(), Counter()
                for text in own:
                    terms = utf8(text).translate(LETTERS).split()
                    occurrences.update(terms)
                    holders.update(set(terms))
                names = [pa.repeat(name, len(occurrences)) for name in (lang, source)]
                counts = [pa.array(c, pa.int64()) for c in (occurrences.values(), map(holders.__getitem__, occurrences))]
                yield pa.record_batch([*names, pa.array(occurrences, pa.binary()), *counts], [*"lang source term n documents".split()])

    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    rows = documents.select(*named, "text").mapInArrow(counted, "lang string, source string, term binary, n long, documents long")
    # One exchange serves both groupings.
    totals = rows.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    terms = totals.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("uses"))
    return terms.where(F.col("documents") >= min_documents).select("lang", F.col("term").cast("string").alias("term"), "uses")


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Smoothed shares in whole parts of ``SCALE``."""
    if counts.size and int(counts.max()) >= 2**62 // SCALE:
        counts = counts.astype(object)  # whole numbers of any size
    return (1 + SCALE * (counts + 1) // totals).astype(np.int64)


def gaps(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far shares ``p`` lie from ``q``."""
    return (p - q) ** 2 // q


def level_products(levels: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The divergence of each source (row) from each other (column), over some terms.

    ``levels`` holds how often each source (column) uses each term (row).
    ``totals`` is what each source's smoothed counts are divided by.
    """
    n_terms, n_sources = levels.shape
    sums = np.zeros((n_sources, n_sources), dtype=np.int64)
    # Terms of like frequency share levels, so their blocks need few columns.
    levels = levels[np.argsort(levels.max(axis=1), kind="stable")]
    start = 0
    while start < n_terms:
        size = n_terms - start
        while True:
            block = levels[start : start + size]
            # Columns in order of source, then level.
            ordered = np.sort(block, axis=0)
            new = np.ones(block.shape, dtype=bool)
            new[1:] = ordered[1:] != ordered[:-1]
            if size == 1 or new.sum() <= COLUMNS:
                break
            size = max(1, size // 4)
        source, place = np.nonzero(new.T)
        level = ordered[place, source]
        indicators = (block[:, source] == level).astype(np.float64)  # products are exact below 2^53
        joint = (indicators.T @ indicators).astype(np.int64)
        share = shares(level, totals[source])
        priced = joint * gaps(share[:, None], share[None, :])
        first = np.flatnonzero(np.diff(source, prepend=-1))
        sums += np.add.reduceat(np.add.reduceat(priced, first, axis=0), first, axis=1)
        start += size
    return sums


def source_sizes(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """``(lang, source, size, vocabulary)`` for every source with a document: how many uses of how many kept terms."""
    named = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    used = terms.select("lang", F.explode("uses").alias("use")).groupBy("lang", F.col("use.source").alias("source")).agg(F.sum("use.n").alias("size"))
    known = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"))
    sizes = named.join(used, ["lang", "source"], "left").join(known, "lang", "left")
    return sizes.select("lang", "source", F.coalesce("size", F.lit(0)).alias("size"), F.coalesce("vocabulary", F.lit(0)).alias("vocabulary"))


def compared(terms: DataFrame, sizes: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value)``: partial results of each task.

    Part ``pair`` has the task's share of the divergence from each source of the
    language, part ``term`` its ``top_terms`` most typical terms of each source.
    A task holds one number for each pair of sources, as the result does.
    """
    known: dict[str, tuple[list[str], np.ndarray]] = {}
    rows = sizes.where("vocabulary > 0").orderBy("lang", "source").toArrow().to_pylist()
    for lang, own in groupby(rows, lambda row: row["lang"]):
        own = [*own]
        known[lang] = [r["source"] for r in own], np.array([r["size"] + r["vocabulary"] for r in own])
    shared = terms.sparkSession.sparkContext.broadcast(known)

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                names, totals = shared.value[lang]
                place = {name: i for i, name in enumerate(names)}
                used = own["uses"].map(len).to_numpy()
                column = [place[use["source"]] for uses in own["uses"] for use in uses]
                levels = np.zeros((len(own), len(names)), dtype=np.int64)
                levels[np.repeat(np.arange(len(own)), used), column] = [use["n"] for uses in own["uses"] for use in uses]
                sums[lang] = sums.get(lang, 0) + level_products(levels, totals)
                # All sources together have every use, and each kept term once for smoothing.
                vocabulary = own["vocabulary"].iloc[0]
                q = shares(levels.sum(axis=1), (totals - vocabulary).sum() + vocabulary)
                terms = own["term"].to_numpy()
                for name, level, total in zip(names, levels.T, totals, strict=True):
                    p = shares(level, total)
                    typical = np.flatnonzero((level > 0) & (p > q))
                    value = gaps(p[typical], q[typical])
                    best = np.lexsort((terms[typical], -value))[:top_terms]
                    yield pd.DataFrame({"lang": lang, "source": name, "part": "term", "item": terms[typical][best], "value": value[best]})
        for lang, values in sums.items():
            names = shared.value[lang][0]
            for name, row in zip(names, values, strict=True):
                yield pd.DataFrame({"lang": lang, "source": name, "part": "pair", "item": names, "value": row})

    known_terms = terms.join(sizes.select("lang", "vocabulary").distinct(), "lang")
    return known_terms.mapInPandas(work, "lang string, source string, part string, item string, value long")


def divergence_audit(documents: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every language and source that ``documents`` names.

    Part ``pair`` ranks all other sources of the language by their divergence,
    part ``term`` the ``top_terms`` terms that the source uses most beyond its
    language's share; equal values rank by name.  Null languages, sources and
    texts count as empty strings.  A source without terms diverges from others by
    what smoothing gives it; where a language has no kept term, all divergences
    are 0.
    """
    checkpoint_root(documents.sparkSession)
    terms = term_counts(documents).checkpoint()
    sizes = source_sizes(documents, terms).checkpoint()
    parts = compared(terms, sizes, top_terms).checkpoint()
    # Pairs in languages without a kept term have no other row.
    named = sizes.select("lang", "source").join(sizes.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    sums = parts.where("part = 'pair' AND source <> item").select("lang", "source", "item", "value")
    pairs = named.withColumn("value", F.lit(0)).unionByName(sums).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    # The best of each share of the terms first: one source's terms from very many tasks never meet in one place.
    best = parts.where("part = 'term'").withColumn("share", F.pmod(F.xxhash64("item"), F.lit(SPREAD)))
    best = best.withColumn("rank", ranked("lang", "source", "share")).where(F.col("rank") <= top_terms)
    best = best.withColumn("rank", ranked("lang", "source")).where(F.col("rank") <= top_terms)
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked("lang", "source").alias("rank"))
    return pairs.unionByName(best.select(*pairs.columns))


def ranked(*group: str) -> Column:
    return F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("value"), "item"))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents."""
    return divergence_audit(spark.read.parquet(f"{folder}/documents.parquet"))
