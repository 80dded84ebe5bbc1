"""Text quality by supervised subword embeddings.

A text is the average of learnt vectors, one for each of its words, pairs of
neighbouring words, and runs of a few characters inside words.  The vectors lie
in a table of fixed size in which features share places by a hash, so words
that no example holds still get vectors from their parts.  A softmax over the
average gives the probability of good quality.  Vectors and output weights are
learnt together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasteprint.llm.substrings import Rolling, _mixed

#: Places in the table of vectors, as a power of two.
BITS = 16
DIMENSIONS = 8
#: The classifier is fitted on this many labelled texts at most, taken by a hash of the id.
MAX_EXAMPLES = 4_000
EPOCHS = 5
RATE = 1.0
ACCEPT_FROM = 0.7
#: Characters whose features are worked out together in a task.
CHUNK = 1 << 19

_WORD_BASE, _PAIR, _RUN = 0x9E3779B97F4A7C15, np.uint64(0xA0761D6478BD642F), np.uint64(0xD6E8FEB86659FD93)
#: Stands for any pair of equal words.
_REPEAT = np.uint64(1)


class Features:
    """Finds the features of texts and their places in the table of vectors.

    Features are words, pairs of neighbouring words, and runs of three and four
    characters that may begin or end with the white space around a word.
    """

    def __init__(self) -> None:
        self.word = Rolling(_WORD_BASE)

    def __call__(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each kind of feature: the places in order of the texts, and where each text's begin (and the last one's end)."""
        data = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        first = np.cumsum([1, *(len(t) + 1 for t in texts)])
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        data = np.where(blank, 32, data).astype(np.uint64)
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        starts = edges[::2]
        words = _mixed(self.word(data + np.uint64(1), starts, edges[1::2]))
        bounds = np.searchsorted(starts, first)
        yield _places(words), bounds

        pairs = np.where(words[1:] == words[:-1], _REPEAT, words[:-1] * _PAIR + words[1:])
        within = np.ones(len(pairs), dtype=bool)
        within[bounds[(bounds > 0) & (bounds <= len(pairs))] - 1] = False
        kept = np.flatnonzero(within)
        yield _places(_mixed(pairs[kept])), np.searchsorted(kept, bounds)

        run = (data[:-1] * _RUN + data[1:]) * _RUN
        whole = ~blank[1:-1]
        run, begins = run[:-1] + data[2:], np.flatnonzero(whole)
        yield _places(_mixed(run[begins])), np.searchsorted(begins + 1, first)
        run, begins = run[:-1] * _RUN + data[3:], np.flatnonzero(whole[:-1] & whole[1:])
        yield _places(_mixed(run[begins])), np.searchsorted(begins + 1, first)


def _places(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int32)


def _chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in order, as many at a time as ``CHUNK`` characters hold, but one at least."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


@dataclass
class QualityModel:
    """What each place in the table adds to the log odds of good quality, before averaging."""

    evidence: np.ndarray

    @classmethod
    def fit(cls, examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS, rate: float = RATE) -> QualityModel:
        """From each example's places, how often each occurs, and the label 0 or 1.

        The step size falls to zero over all epochs.  Examples come in an order
        that only depends on their number.
        """
        order = np.random.default_rng(1)
        vectors = order.uniform(-1, 1, (1 << BITS, DIMENSIONS)) / DIMENSIONS
        output = np.zeros((DIMENSIONS, 2))
        examples = [(at, times / times.sum(), label) for at, times, label in examples if len(at)]
        steps = epochs * len(examples)
        for epoch in range(epochs):
            for done, i in enumerate(order.permutation(len(examples)), epoch * len(examples)):
                at, share, label = examples[i]
                mean = share @ vectors[at]
                error = -_softmax(mean @ output)
                error[label] += 1
                step = rate * (1 - done / steps)
                back = output @ error
                output += step * np.outer(mean, error)
                vectors[at] += step * np.outer(share, back)
        return cls(vectors @ (output[:, 1] - output[:, 0]))

    def scores(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The probability of good quality of each text, some texts at a time; 0.5 without words."""
        features = Features()
        for some in _chunks(texts):
            total, count = np.zeros(len(some)), np.zeros(len(some))
            for places, bounds in features(some):
                held = np.diff(bounds)
                filled = held > 0
                if len(places):
                    total[filled] += np.add.reduceat(self.evidence[places], bounds[:-1][filled])
                count += held
            yield 1 / (1 + np.exp(-total / np.maximum(count, 1)))


def _softmax(x: np.ndarray) -> np.ndarray:
    powers = np.exp(x - x.max())
    return powers / powers.sum()


def _counted(texts: pd.Series) -> pd.DataFrame:
    """Each text's places in ascending order as 16-bit numbers, and how often each occurs as 32-bit numbers."""
    features, rows = Features(), []
    for text in texts:
        at, times = np.unique(np.concatenate([places for places, _ in features([text or ""])]), return_counts=True)
        rows.append((at.astype(np.uint16).tobytes(), times.astype(np.uint32).tobytes()))
    return pd.DataFrame(rows, columns=["at", "times"])


def fit_quality(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> QualityModel:
    """Fit on the texts of ``documents`` that ``labels(doc_id, quality)`` marks 0 or 1.

    Of more than ``max_examples`` labels, those with the smallest hashes of
    ``doc_id`` are taken.  An id labelled twice is good only if both labels say
    so; copies of a text count once.  What reaches Spark's driver is a table of
    at most 65,536 counts for each example, however long its text.  Without
    labels every text scores 0.5.
    """
    marked = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    examples = examples.groupBy("text").agg(F.min("quality").alias("quality"))
    counted = F.pandas_udf(_counted, "struct<at: binary, times: binary>")
    rows = examples.orderBy(F.xxhash64("text")).select(counted("text").alias("c"), "quality").select("c.*", "quality").toArrow()
    return QualityModel.fit(
        [
            (np.frombuffer(at.as_buffer(), np.uint16), np.frombuffer(times.as_buffer(), np.uint32), label.as_py())
            for at, times, label in zip(*rows.columns, strict=True)
        ]
    )


def quality_score(model: QualityModel, documents: DataFrame) -> Column:
    """A column expression scoring ``text`` from 0 to 1; null and empty texts get 0.5."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.empty(0), *shared.value.scores(texts)]))

    return scored("text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, from labels outside a held-out quarter.

    A document is held out if the CRC-32 of its id, as text, leaves 2 when divided by 4.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    scored = documents.select(
        "doc_id",
        held_out.alias("held_out"),
        quality_score(fit_quality(documents, labels), documents).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))
