"""Toxicity scores from the nearest labelled examples.

Texts are compared by the exact cosine of their TF-IDF vectors over all their
terms: words and the first few bytes of words (so that inflected forms of a
term still meet).  Every labelled example, toxic or clean, can be a
neighbour.

The examples lie in a block-max inverted index.  Alike examples stand together
in blocks, and each common term keeps its highest weight in every block.  With
the few postings of rarer terms these bound the cosines within a block; blocks
whose bound is below the kth cosine found so far are skipped, which loses no
neighbour.

The nearest examples vote by similarity.  What a vote is worth is learnt by
letting the examples vote on each other, so that a score is a probability.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasteprint.llm.substrings import Rolling
from tasteprint.llm.text import PLAIN, utf8
from tasteprint.session import checkpoint_root

#: Lengths in bytes of the word beginnings that are terms beside the whole word.
STEMS = (4, 5, 6, 8)
#: The classifier is fitted on this many labelled texts at most, taken by a hash of the id,
MAX_EXAMPLES = 4_000
#: and on this many characters of text, taken by a hash of the text.
MAX_CHARACTERS = 50_000_000
NEIGHBOURS = 100
#: The nearest of them that are named as evidence.
EVIDENCE = 5
#: Examples in a block, and blocks that are searched before any is skipped.
BLOCK = 32
FIRST_BLOCKS = 2
#: Terms that are held as dense blocks; the others have few postings and are added up in full.
COMMON = 1024
#: Texts that are compared with a block at a time.
TOGETHER = 32
#: Examples that the others are grouped around.
PIVOTS = 64
#: Texts, and characters but for the last text, that are read at a time.
BATCH, BATCH_CHARACTERS = 256, 1 << 18
REJECT_FROM = 0.7
#: Cosine, short of 1 by rounding, from which on two texts have the same words.
SAME = 1 - 1e-5

_WORD, _STEM = Rolling(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def term_counts(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's terms, as sorted 64-bit hashes, and how often it has them."""
    plain = [utf8(t).translate(PLAIN) for t in texts]
    data = np.frombuffer(b" " + b" ".join(plain) + b" ", dtype=np.uint8)
    inside = data != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    values = data.astype(np.uint64) + np.uint64(1)
    words = _WORD(values, starts, stops)
    parts = [(words, starts)]
    for n in STEMS:
        held = starts[stops - starts >= n]
        parts.append((_WORD(values, held, held + n) * _STEM, held))
    ends = np.cumsum([len(t) + 1 for t in plain]) + 1
    bounds = [np.concatenate([[0], np.searchsorted(at, ends)]) for _, at in parts]
    return [
        np.unique(np.concatenate([terms[b[i] : b[i + 1]] for (terms, _), b in zip(parts, bounds, strict=True)]), return_counts=True)
        for i in range(len(texts))
    ]


def _portions(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """The texts in turn, in lists whose size does not grow with the longest texts."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text or "")
        if len(some) == BATCH or size >= BATCH_CHARACTERS:
            yield some
            some, size = [], 0
    if some:
        yield some


def unit(times: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weights of terms that occur so many times, of length 1 together."""
    weight = (1 + np.log(times)) * idf
    length = np.sqrt((weight**2).sum())
    return weight / length if length else weight


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


@dataclass
class ExampleIndex:
    """Unit vectors by term, the ``COMMON`` most frequent terms also as dense blocks of examples."""

    #: The postings of term t are those from ``first[t]`` to ``first[t + 1]``.
    first: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    n_blocks: int

    @classmethod
    def build(cls, term: np.ndarray, example: np.ndarray, weight: np.ndarray, n_terms: int, n_examples: int) -> ExampleIndex:
        """From the weight of each term in each example."""
        order = np.lexsort((example, term))
        first = np.searchsorted(term[order], np.arange(n_terms + 1)).astype(np.int32)
        example = example[order].astype(np.min_scalar_type(n_examples))
        return cls(first, example, weight[order].astype(np.float32), -(-n_examples // BLOCK))

    @cached_property
    def column(self) -> np.ndarray:
        """The place of each common term in a block, -1 for the others."""
        held = np.diff(self.first)
        common = np.argsort(-held, kind="stable")[:COMMON]
        column = np.full(len(held), -1)
        column[common] = np.arange(len(common))
        return column

    @cached_property
    def blocks(self) -> np.ndarray:
        """Weights of common terms by block, example and term; made where texts are scored."""
        common = np.flatnonzero(self.column >= 0)
        blocks = np.zeros((self.n_blocks * BLOCK, len(common)), dtype=np.float32)
        for term in common:
            own = slice(self.first[term], self.first[term + 1])
            blocks[self.example[own], self.column[term]] = self.weight[own]
        return blocks.reshape(self.n_blocks, BLOCK, len(common))

    @cached_property
    def highest(self) -> np.ndarray:
        """The highest weight of each common term in each block."""
        return self.blocks.max(axis=1, initial=0)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector the k examples of highest cosine above 0 (ties: the earlier), and their cosines."""
        if not self.n_blocks:
            return [(np.empty(0, int), np.empty(0))] * len(vectors)
        common = np.zeros((len(vectors), self.blocks.shape[2]), dtype=np.float32)
        cosines = np.zeros((len(vectors), self.n_blocks, BLOCK), dtype=np.float32)
        for i, (at, weight) in enumerate(vectors):
            column = self.column[at]
            rare = column < 0
            common[i, column[~rare]] = weight[~rare]
            at, weight = at[rare], weight[rare]
            size = self.first[at + 1] - self.first[at]
            own = _ranges(self.first[at], size)
            products = np.repeat(weight, size) * self.weight[own]
            cosines[i] = np.bincount(self.example[own], products, self.n_blocks * BLOCK).reshape(-1, BLOCK)
        # Rounding must not hide an example that equals the kth.
        bounds = (common @ self.highest.T + cosines.max(axis=2)) * (1 + 1e-5)
        out: list = [None] * len(vectors)
        # Texts that resemble the same examples need the same blocks.
        for some in batched(np.argsort(bounds.argmax(axis=1), kind="stable"), TOGETHER):
            some = np.array(some)
            own, bound = cosines[some], bounds[some]
            searched = np.zeros(self.n_blocks, dtype=bool)
            searched[np.argsort(-bound, axis=1)[:, :FIRST_BLOCKS]] = True
            self._add(own, common[some], searched)
            # What is known of the other examples so far is at most their cosine, so the floor is never too high.
            known = own.reshape(len(some), -1)
            floor = np.partition(known, -k, axis=1)[:, -k] if known.shape[1] > k else np.zeros(len(some))
            self._add(own, common[some], (bound >= floor[:, None]).any(axis=0) & ~searched)
            for i, found in zip(some, known, strict=True):
                out[i] = highest(found, k)
        return out

    def _add(self, cosines: np.ndarray, common: np.ndarray, chosen: np.ndarray) -> None:
        """Add the common terms' part in the chosen blocks."""
        blocks = self.blocks[chosen]
        cosines[:, chosen] += (common @ blocks.reshape(-1, common.shape[1]).T).reshape(len(common), -1, BLOCK)


def highest(cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the k highest above 0; of equal ones the earlier."""
    least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0
    best = np.flatnonzero((cosines >= least) & (cosines > 0))
    best = best[np.argsort(-cosines[best], kind="stable")][:k]
    return best, cosines[best]


@dataclass
class ToxicityModel:
    """Labelled examples, and what their votes are worth."""

    #: Sorted hashes of the terms that examples hold.
    terms: np.ndarray
    idf: np.ndarray
    index: ExampleIndex
    #: Labels and ids by example.
    toxic: np.ndarray
    ids: np.ndarray
    #: Score of a vote v: the logistic function of ``worth[0] + worth[1] * v``.
    worth: tuple[float, float] = (0.0, 0.0)

    @classmethod
    def fit(cls, counts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, ids: np.ndarray) -> ToxicityModel:
        """From each example's terms and how often it has them; votes are worth nothing yet."""
        terms = np.unique(np.concatenate([np.empty(0, np.uint64), *(t for t, _ in counts)]))
        # Text by text, so that no further table as long as all texts' terms is made.
        at = np.concatenate([np.empty(0, np.int32), *(np.searchsorted(terms, t).astype(np.int32) for t, _ in counts)])
        held = np.bincount(at, minlength=len(terms))
        idf = (1 + np.log((1 + len(counts)) / held)).astype(np.float32)
        sizes = np.array([len(t) for t, _ in counts], dtype=np.int64)
        ends = np.cumsum(sizes)
        weight = [unit(n, idf[at[end - len(n) : end]]).astype(np.float32) for (_, n), end in zip(counts, ends, strict=True)]
        weight = np.concatenate([np.empty(0, np.float32), *weight])

        pivots = np.unique(np.linspace(0, max(0, len(counts) - 1), PIVOTS).astype(int))[: len(counts)]
        own = _ranges((ends - sizes)[pivots], sizes[pivots])
        around = ExampleIndex.build(at[own], np.repeat(np.arange(len(pivots)), sizes[pivots]), weight[own], len(terms), len(pivots))
        vectors = [(at[end - n : end], weight[end - n : end]) for n, end in zip(sizes, ends, strict=True)]
        near = [found for some in batched(vectors, BATCH) for found in around.nearest([*some], 1)]
        order = np.lexsort(([-c[0] if len(c) else 0 for _, c in near], [p[0] if len(p) else -1 for p, _ in near])).astype(int)
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        index = ExampleIndex.build(at, np.repeat(place, sizes), weight, len(terms), len(counts))
        return cls(terms, idf, index, toxic[order].astype(float), ids[order])

    def vector(self, terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The terms that examples hold, and their weights in the text's unit vector over all its terms."""
        at = np.searchsorted(self.terms, terms)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == terms[known]
        idf = np.full(len(terms), 1 + np.log(1 + len(self.toxic)))
        idf[known] = self.idf[at[known]]
        return at[known], unit(times, idf)[known]

    def neighbours(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The nearest examples of each text and their cosines."""
        for some in _portions(texts):
            yield from self.index.nearest([self.vector(*counts) for counts in term_counts(some)])

    def vote(self, best: np.ndarray, near: np.ndarray) -> float:
        """The toxic share of the neighbours' votes, weighted by similarity; without any the share of all labels."""
        if not len(best):
            return float(self.toxic.mean()) if len(self.toxic) else 0.0
        return float(near @ self.toxic[best] / near.sum())

    def vote_of_others(self, best: np.ndarray, near: np.ndarray) -> float:
        """The vote without examples that have the same words."""
        return self.vote(best[near < SAME], near[near < SAME])

    def score(self, best: np.ndarray, near: np.ndarray) -> float:
        """The probability, from 0 to 1, that the text is toxic; a text with the words of examples takes their label."""
        if len(near) and near[0] > SAME:
            return float(self.toxic[best[near > SAME]].mean())
        return float(1 / (1 + np.exp(-self.worth[0] - self.worth[1] * self.vote(best, near))))

    def scores(self, texts: Iterable[str | None]) -> Iterator[float]:
        """The score of each text."""
        return (self.score(*found) for found in self.neighbours(texts))


def worth_of_votes(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of labels on votes by Newton's method; nothing to learn gives (0, 0)."""
    if not len(votes):
        return 0.0, 0.0
    middle, spread = votes.mean(), votes.std() or 1.0
    x = np.stack([np.ones(len(votes)), (votes - middle) / spread], axis=1)
    # Targets short of 0 and 1 keep the curve finite where votes separate the labels.
    yes = toxic.sum()
    target = np.where(toxic > 0, (yes + 1) / (yes + 2), 1 / (len(votes) - yes + 2))
    worth = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ worth).clip(-30, 30)))
        slope = x.T @ (target - p) - 1e-3 * worth
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        worth = worth + step / max(1.0, float(np.abs(step).max()))
    return float(worth[0] - worth[1] * middle / spread), float(worth[1] / spread)


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Fit on the texts of ``documents`` that ``labels(doc_id, toxic)`` marks 0 or 1.

    More than ``max_examples`` labels are thinned by a hash of ``doc_id``.  An id
    or text labelled twice counts as toxic if either label says so.  Without
    labels every text scores 0.5.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    labels = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = labels.where(_share(F.col("doc_id"), max_examples, labels.count()))
    examples = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # Copies of a text would outvote its other neighbours.
    examples = examples.groupBy("text").agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("id")).checkpoint()
    examples = examples.where(_share(F.col("text"), MAX_CHARACTERS, examples.agg(F.sum(F.length("text"))).first()[0] or 0))

    @F.pandas_udf("struct<terms: binary, times: binary>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        found = (counts for some in _portions(texts) for counts in term_counts(some))
        rows = [(t.tobytes(), n.astype(np.int32).tobytes()) for t, n in found]
        return pd.DataFrame(rows, columns=["terms", "times"])

    def fitted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["terms", "times", "toxic", "id"]), *(part for part in parts if len(part))])
        pairs = zip(rows["terms"], rows["times"], strict=True)
        counts = [(np.frombuffer(t, np.uint64), np.frombuffer(n, np.int32)) for t, n in pairs]
        model = ToxicityModel.fit(counts, rows["toxic"].to_numpy(int), rows["id"].to_numpy())
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    # The examples are bounded, so one task can fit them; the driver only gets the finished index.
    rows = examples.select(counted("text").alias("c"), "toxic", "id").select("c.*", "toxic", "id")
    found = rows.repartition(1).sortWithinPartitions("id").mapInPandas(fitted, "model binary").toArrow()["model"]
    none = np.empty(0, int)
    model = pickle.loads(found[0].as_buffer()) if len(found) else ToxicityModel.fit([], none, none)
    del found
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def voted(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.vote_of_others(*found) for found in shared.value.neighbours(texts)], dtype="float64")

    votes = examples.select(voted("text").alias("vote"), "toxic").toPandas()
    shared.destroy()
    model.worth = worth_of_votes(votes["vote"].to_numpy(), votes["toxic"].to_numpy())
    return model


def _share(key: Column, wanted: int, there: int) -> Column:
    """Whether a key is among the ``wanted`` of ``there``, about, that a hash chooses."""
    return F.pmod(F.xxhash64(key), F.lit(1_000_000)) < min(1.0, wanted / max(1, there)) * 1_000_000


def toxicity(model: ToxicityModel, documents: DataFrame) -> Column:
    """A column ``(score, nearest, similarity)`` for ``text``.

    ``score`` goes from 0 to 1.  ``nearest`` holds the ids of the labelled
    examples that resemble the text most, and ``similarity`` their cosines.
    Null and empty texts have no such examples and are scored by the share of
    toxic labels.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kind = documents.schema["doc_id"].dataType.simpleString()

    @F.pandas_udf(f"struct<score: double, nearest: array<{kind}>, similarity: array<double>>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        rows = [
            (model.score(best, near), model.ids[best[:EVIDENCE]], near[:EVIDENCE].astype(float))
            for best, near in model.neighbours(texts)
        ]
        return pd.DataFrame(rows, columns=["score", "nearest", "similarity"])

    return judged("text")


def drop_toxic(documents: DataFrame, labels: DataFrame, reject_from: float = REJECT_FROM) -> DataFrame:
    """``documents`` without the rows that score ``reject_from`` or more; the rest stay as they are."""
    model = fit_toxicity(documents, labels)
    return documents.where(toxicity(model, documents)["score"] < reject_from)


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Every document's toxicity, from labels outside a held-out third, and the labelled examples nearest to it.

    A document is held out if the CRC-32 of its id, as text, leaves 1 when divided by 3.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    judged = toxicity(fit_toxicity(documents, labels), documents)
    scored = documents.select("doc_id", held_out.alias("held_out"), judged.alias("judged"))
    predicted = (F.col("judged.score") >= REJECT_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "judged.score", predicted, "judged.nearest", "judged.similarity")
