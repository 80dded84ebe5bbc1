"""Remove passages that occur more than once in a corpus, with a count-min prefilter.

A passage is a window of ``WINDOW_WORDS`` words.  Every word covered by a window
whose word sequence also starts anywhere else is removed.

1. Each task sketches what it reads.  A window is represented by its smallest
   hash among runs of ``RUN_WORDS`` words inside it; equal windows have equal
   representatives, at different places, and only about one run in fifteen
   represents a window.  The tasks' count-min counters are merged by summing.
2. Counters only overestimate, so a window whose representative is counted once
   is unique.  Only the other windows are grouped, by the hash of all their
   words; what really occurs twice is removed.  None is lost.

Before windows are shuffled, each task counts those it has read, so a passage
that a third of all documents share arrives once from each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasteprint.llm.text import spaced_words, utf8

WINDOW_WORDS = 35
RUN_WORDS = 8
#: Counters in each of the sketch's two rows.  One bit of each is sent to all tasks: 32 MB.
COUNTERS = 1 << 27
#: Bytes of text that are hashed together in a task.
CHUNK = 1 << 21

_BYTE_BASE, _RUN_BASE, _BASE_1, _BASE_2 = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Rolling:
    """Hashes of stretches of a sequence of numbers: polynomials modulo 2^64."""

    def __init__(self, base: int):
        self.steps = (np.uint64(base), np.uint64(pow(base, -1, 1 << 64)))
        self.powers = [np.ones(1, dtype=np.uint64)] * 2

    def __call__(self, values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        if len(values) >= len(self.powers[0]):
            ones = [np.full(len(values) + len(values) // 4 + 2, step) for step in self.steps]
            for x in ones:
                x[0] = 1
            self.powers = [np.cumprod(x) for x in ones]
        up, down = self.powers
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[: len(values)], out=sums[1:])
        return (sums[stops] - sums[starts]) * down[starts]


class Hasher:
    """Hashes of the words, runs and windows of many texts at once."""

    def __init__(self, window: int, run: int):
        self.window, self.run = window, run
        self.word, self.runs, self.first, self.second = map(Rolling, (_BYTE_BASE, _RUN_BASE, _BASE_1, _BASE_2))

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A hash for each word of all texts, and how many words each text has."""
        data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
        inside = (data != 32) & ((data < 9) | (data > 13))
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, stops = edges[::2], edges[1::2]
        ends = np.cumsum([len(t) + 1 for t in texts])
        counts = np.diff(np.searchsorted(starts, ends + 1), prepend=0)
        return _mixed(self.word(data.astype(np.uint64) + np.uint64(1), starts, stops)), counts

    def representatives(self, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of all windows, the representative of each, and all runs that represent a window."""
        wide = self.window - self.run + 1
        at = np.arange(max(0, len(words) - self.run + 1))
        runs = _mixed(self.runs(words, at, at + self.run))
        if len(runs) < wide:
            return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
        least = _extreme(runs, wide, np.minimum)
        stops = np.repeat(np.cumsum(counts), counts)[: len(least)]
        whole = np.arange(len(least)) + self.window <= stops
        # A run represents a window if no window around it that lies in one text has a smaller one.
        bounds = np.where(whole, least, 0)
        padded = np.concatenate([np.zeros(wide - 1, np.uint64), bounds, np.zeros(wide - 1, np.uint64)])
        represent = runs == _extreme(padded, wide, np.maximum)
        return np.flatnonzero(whole), least[whole], runs[represent]


def _extreme(values: np.ndarray, wide: int, of: np.ufunc) -> np.ndarray:
    """Smallest or largest of each ``wide`` neighbouring values."""
    reach, out = 1, values
    while 2 * reach <= wide:
        out = of(out[:-reach], out[reach:])
        reach *= 2
    rest = wide - reach
    return of(out[: len(out) - rest], out[rest:]) if rest else out


def _cells(runs: np.ndarray, counters: int) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each run in either row of the sketch."""
    low, high = runs % np.uint64(counters), (runs >> np.uint64(32)) % np.uint64(counters)
    return low.astype(np.int64), high.astype(np.int64) + counters


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct texts with their key and number, at most about ``CHUNK`` bytes at a time."""
    held, size = {}, 0
    for batch in batches:
        for key, text in zip(batch["text_key"], batch["text"], strict=True):
            if key in held:
                held[key][1] += 1
                continue
            held[key] = [utf8(text), 1]
            size += len(held[key][0])
            if size >= CHUNK:
                yield held
                held, size = {}, 0
    if held:
        yield held


def repeated_stretches(
    documents: DataFrame, window: int = WINDOW_WORDS, run: int = RUN_WORDS, counters: int = COUNTERS
) -> DataFrame:
    """``(text_key, start, stop)``: stretches of words, by the XXH64 of their text, that occur more than once."""
    texts = documents.where("text IS NOT NULL").select(F.xxhash64("text").alias("text_key"), "text")

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher(window, run)
        for held in _chunks(batches):
            words, counts = hasher.words([t for t, _ in held.values()])
            *_, runs = hasher.representatives(words, counts)
            twice = [n for _, n in held.values() if n > 1]
            if twice:  # all runs of a text that was read twice
                again, sizes = hasher.words([t for t, n in held.values() if n > 1])
                runs = np.concatenate([runs, hasher.representatives(again, sizes)[2]])
            cells, n = np.unique(np.concatenate(_cells(runs, counters)), return_counts=True)
            yield pd.DataFrame({"cell": cells, "n": np.minimum(n, 2).astype(np.int32)})

    counted = texts.mapInPandas(sketched, "cell long, n int").groupBy("cell").agg(F.sum("n").alias("n"))
    bits = (
        counted.where("n > 1")
        .groupBy(F.shiftright("cell", 15).alias("page"))
        .agg(F.bitmap_construct_agg(F.col("cell").bitwiseAND(F.lit(32767))).alias("bits"))
    )
    sketch = np.zeros((2 * counters) // 8, dtype=np.uint8)
    for page, data in bits.toLocalIterator():  # at most 2 x counters bits
        sketch[page * 4096 : (page + 1) * 4096] = np.frombuffer(data, dtype=np.uint8)[: len(sketch) - page * 4096]
    shared = documents.sparkSession.sparkContext.broadcast(sketch)

    def suspected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, sketch = Hasher(window, run), shared.value
        for held in _chunks(batches):
            words, counts = hasher.words([t for t, _ in held.values()])
            at, runs, _ = hasher.representatives(words, counts)
            low, high = _cells(runs, counters)
            at = at[(sketch[low >> 3] >> (low & 7) & sketch[high >> 3] >> (high & 7) & 1).astype(bool)]
            if not len(at):
                continue
            first, second = (h(words, at, at + window) for h in (hasher.first, hasher.second))
            second = (second >> np.uint64(32)).astype(np.uint32)
            begins = np.concatenate([[0], np.cumsum(counts)[:-1]])
            text = np.repeat(np.arange(len(counts)), counts)[at]
            keys = np.fromiter(held, dtype=np.int64, count=len(held))
            times = np.array([n for _, n in held.values()])[text]
            order = np.lexsort((second, first))
            new = np.ones(len(order), dtype=bool)
            new[1:] = (np.diff(first[order]) != 0) | (np.diff(second[order]) != 0)
            group = np.cumsum(new) - 1
            n = np.minimum(np.bincount(group, times[order]), 2).astype(np.int32)
            head = order[new]
            once = n == 1
            yield pd.DataFrame(
                {
                    "first": first[head].view(np.int64),
                    "second": second[head].view(np.int32),
                    "n": n,
                    "text_key": keys[text[head]],
                    "start": np.where(once, at[head] - begins[text[head]], -1).astype(np.int32),
                    "stop": np.where(once, at[head] - begins[text[head]] + window, -1).astype(np.int32),
                }
            )
            # Windows already met twice here: their stretches are certain, and get keys of their own.
            sure = np.sort(order[~once[group]])
            if len(sure):
                breaks = np.flatnonzero((np.diff(at[sure]) != 1) | (np.diff(text[sure]) != 0)) + 1
                a, b = sure[np.concatenate([[0], breaks])], sure[np.concatenate([breaks, [len(sure)]]) - 1]
                start = at[a] - begins[text[a]]
                own = _mixed(keys[text[a]].view(np.uint64) + start.astype(np.uint64))
                yield pd.DataFrame(
                    {
                        "first": own.view(np.int64),
                        "second": np.int32(0),
                        "n": np.int32(2),
                        "text_key": keys[text[a]],
                        "start": start.astype(np.int32),
                        "stop": (at[b] - begins[text[b]] + window).astype(np.int32),
                    }
                )

    schema = "first long, second int, n int, text_key long, start int, stop int"
    same = Window.partitionBy("first", "second")
    counted = texts.mapInPandas(suspected, schema).withColumn("total", F.sum("n").over(same))
    return counted.where("total > 1 AND start >= 0").select("text_key", "start", "stop")


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``documents``.

    Words are what stands between ASCII white space, unchanged; ``kept`` joins
    those that stay by one space.  All copies of a passage go, the first one
    too.  Null and empty texts have no words, and texts shorter than a window
    lose none.  Rows may repeat and ids may be null; extra columns are ignored.
    """
    stretches = repeated_stretches(documents, window).groupBy("text_key")
    stretches = stretches.agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, stops in batch[["doc_id", "text", "starts", "stops"]].itertuples(index=False):
                words = spaced_words(utf8(text))
                n = len(words)
                if starts is not None:
                    depth = np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:n] == 0)]
                rows.append((doc_id, n, n - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return keyed.join(stretches, "text_key", "left").mapInPandas(
        removed, f"doc_id {kind}, n_words long, n_removed long, kept string"
    )


def repeated_passages(spark, folder: str) -> DataFrame:
    """What is left of every document once passages that occur elsewhere are gone, as a digest."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
