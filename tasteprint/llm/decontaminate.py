"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton accepts every run of words that occurs in some item.  A
document's words are streamed through it once, and at each word it knows the
longest run ending there that also occurs in an item.  A run of ``WINDOW``
words, or a whole item that is shorter, counts as a quotation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasteprint.llm.text import PLAIN, plain_words, utf8

WINDOW = 13
#: A document is contaminated when at least this share of its words is quoted (as a whole number of parts).
COVERAGE_PARTS = 20
#: A single quotation of this many words is cut out, however long the document.
LONGEST_SPAN = 200
#: The automaton is built on the driver and sent to every task; each word takes about 1 KB there.
MAX_BENCHMARK_WORDS = 500_000


class BenchmarkTooLarge(ValueError):
    """The test items exceed what one automaton may hold."""


@dataclass
class Automaton:
    """States are numbers; 0 is the start.  ``add`` takes an item's words, ``finish`` must follow the last item."""

    window: int = WINDOW
    step: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    #: Items that hold a state's runs; kept for states whose longest run fills a window.
    items: dict[int, set] = field(default_factory=dict)
    #: Items shorter than a window: (words, item) by the state of the whole item.
    short: dict[int, list[tuple[int, object]]] = field(default_factory=dict)

    #: Items added so far, until they are noted at their states.
    added: list[tuple[object, list[bytes]]] = field(default_factory=list)

    def add(self, item: object, words: list[bytes]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)
        self.added.append((item, words))

    def _new(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the runs of ``target`` that extend ``state`` by ``word`` a state of their own."""
        twin = self._new(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = twin
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, word: bytes) -> int:
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._new(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.step[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def finish(self) -> Automaton:
        """Note at each state which items its window or whole short run stands for."""
        for item, words in self.added:
            for state in self._windows(words):
                self.items.setdefault(state, set()).add(item)
            if 0 < len(words) < self.window:
                state = 0
                for word in words:
                    state = self.step[state][word]
                self.short.setdefault(state, []).append((len(words), item))
        self.added = []
        # States whose suffixes include a short item, so that most words need one look-up.
        self.ends = [False] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.ends[state] = state in self.short or self.ends[self.link[state]]
        return self

    def _windows(self, words: list[bytes]) -> Iterator[int]:
        """The state of every whole window of an item."""
        state = 0
        for place, word in enumerate(words, 1):
            state = self.step[state][word]
            while self.length[self.link[state]] >= self.window:
                state = self.link[state]
            if place >= self.window:
                yield state

    def quotations(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Quoted stretches as (start, stop) in word positions, merged and in order, and the items quoted."""
        step, link, length, window, ends = self.step, self.link, self.length, self.window, self.ends
        spans: list[tuple[int, int]] = []
        found: set = set()
        state = matched = 0
        for end, word in enumerate(words, 1):
            following = step[state].get(word)
            while following is None and state:
                state = link[state]
                matched = length[state]
                following = step[state].get(word)
            if following is None:
                continue
            state = following
            matched += 1
            if matched < window and not ends[state]:
                continue
            covered = 0
            at = state
            if matched >= window:
                while length[link[at]] >= window:
                    at = link[at]
                found |= self.items.get(at, set())
                covered = window
            at = state
            while at and ends[at]:
                for size, item in self.short.get(at, ()):
                    if size <= matched:
                        found.add(item)
                        covered = max(covered, size)
                at = link[at]
            if covered:
                start = end - covered
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, found


def build_automaton(benchmark: DataFrame, window: int = WINDOW, max_words: int = MAX_BENCHMARK_WORDS) -> Automaton:
    """The automaton of ``benchmark(item_id, text)``; items without words match nothing.

    The items are read to the driver only once their number of words is known to be within ``max_words``.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    pieces = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    size = items.agg(F.sum(pieces)).first()[0] or 0
    if size > max_words:
        raise BenchmarkTooLarge(f"{size} words of test items; give at most {max_words} at a time")
    automaton = Automaton(window)
    for item, text in items.collect():
        automaton.add(item, plain_words(text))
    return automaton.finish()


def quotation_report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row for each document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    ``n_hit`` counts the words inside quotations, ``n_items`` the items quoted.
    ``items_sha256`` digests their ids, sorted as strings and joined by commas.
    A document is contaminated if at least a twentieth of its words is quoted.
    A null or empty text has no words; repeated documents are reported once each.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(build_automaton(benchmark, window))

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = plain_words(text)
                spans, items = automaton.quotations(words)
                hit = sum(b - a for a, b in spans)
                digest = hashlib.sha256(",".join(sorted(x or "" for x in items)).encode()).hexdigest()
                rows.append((doc_id, len(words), hit, len(items), digest, 0 < len(words) <= COVERAGE_PARTS * hit))
            yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
    return documents.select("doc_id", "text").mapInPandas(report, schema)


def remove_quotations(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, longest_span: int = LONGEST_SPAN
) -> DataFrame:
    """``documents`` without contaminated rows, and without very long quotations in the others.

    A row goes if at least a twentieth of its words is quoted (the coverage
    limit).  In the rows that stay, a quotation of ``longest_span`` words or
    more (the length limit) is cut out of the text; nothing else changes.
    """
    shared = documents.sparkSession.sparkContext.broadcast(build_automaton(benchmark, window))

    @F.pandas_udf("struct<keep: boolean, text: string>")
    def cleaned(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = plain_words(text)
            spans, _ = shared.value.quotations(words)
            hit = sum(b - a for a, b in spans)
            long_spans = [s for s in spans if s[1] - s[0] >= longest_span]
            rows.append((hit == 0 or COVERAGE_PARTS * hit < len(words), cut(text, long_spans) if long_spans else text))
        return pd.DataFrame(rows, columns=["keep", "text"])

    names = documents.columns
    judged = documents.withColumn("_cleaned", cleaned("text")).where("_cleaned.keep")
    return judged.withColumn("text", F.col("_cleaned.text")).select(*[F.col(f"`{c}`") for c in names])


def cut(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given stretches of words; punctuation around them stays."""
    data = utf8(text)
    plain = data.translate(PLAIN)
    bounds, at = [], 0
    for word in plain.split():
        at = plain.index(word, at)
        bounds.append((at, at + len(word)))
        at += len(word)
    out, done = [], 0
    for a, b in spans:
        out.append(data[done : bounds[a][0]])
        done = bounds[b - 1][1]
    return b"".join([*out, data[done:]]).decode("utf-8", "surrogatepass")


def benchmark_quotations(spark, folder: str) -> DataFrame:
    """How much of every document is quoted from the benchmark's test items."""
    read = spark.read.parquet
    return quotation_report(read(f"{folder}/documents.parquet"), read(f"{folder}/benchmark.parquet"))
