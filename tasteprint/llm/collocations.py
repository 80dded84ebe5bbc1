"""Phrases whose words occur together far more often than apart, best first.

A phrase scores by how much more often it occurs than its two parts would by
chance, at the cut where that is least surprising.  A part that a phrase begins
with occurs at least as often as the phrase, so whatever follows its first word,
a phrase scores at most ``1000 * n / f(first word)``.  Phrases are therefore grown
from the words with the highest bounds first.  Once a language has enough phrases
that score no less than the bound of every word not yet grown, it is settled and
the rest of the text is never counted.

Each reading of the text counts the next longer phrases.  Which stretches of it a task counts is
decided by bit tables of phrase hashes.  They let a few needless stretches
through, never lose one, and all counts are taken from the words themselves.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasteprint.llm.substrings import Rolling, _mixed
from tasteprint.llm.text import utf8
from tasteprint.session import checkpoint_root

MIN_COUNT = 100
LONGEST = 5
PHRASES = 2000
#: Phrases are first grown from so many words for each phrase wanted, or from the rarest that make up this part of the text
#: if they are more: reading the text again costs more than counting more of it.
FIRST_WORDS, FIRST_PART = 2, 2
#: Bits in a table for each phrase, and the most bits: 64 MB.
BITS_EACH, MOST_BITS = 16, 1 << 29
#: Bytes of text hashed together in a task.
CHUNK = 1 << 18
#: Phrases of a language that a task counts before it passes them on.
HELD = 150_000
UNLIMITED = (1 << 63) - 1

#: A-Z in lower case, a tab to a space, what ends a piece to a line end.
PIECES = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else 10 if c in b".,;:!?\n\v\f\r" else c for c in range(256))
_WORD_BASE, _PHRASE_BASE = 0x9E3779B97F4A7C15, 0xA0761D6478BD642F


class Stretches:
    """The words of a chunk of text in one language, and hashes of any stretches of them."""

    def __init__(self, lang: str | None) -> None:
        self.seed = np.uint64(int.from_bytes(hashlib.blake2b((lang or "").encode(), digest_size=8).digest()))
        self.word, self.phrase = Rolling(_WORD_BASE), Rolling(_PHRASE_BASE)

    def read(self, text: bytes) -> None:
        """Take up text whose pieces end with line ends."""
        data = np.frombuffer(b"\n" + text + b"\n", dtype=np.uint8)
        inside = (data != 32) & (data != 10)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.stops = edges[::2], edges[1::2]
        self.words = _mixed(self.word(data + np.uint64(1), self.starts, self.stops))
        self.piece = np.cumsum(data == 10)[self.starts]

    def whole(self, length: int) -> np.ndarray:
        """Where stretches of so many words begin that lie in one piece."""
        at = np.arange(max(0, len(self.words) - length + 1))
        return at[self.piece[at] == self.piece[at + length - 1]]

    def hashes(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return _mixed(self.phrase(self.words, starts, starts + length) ^ self.seed)


@dataclass
class PhraseTable:
    """A bit for each phrase's hash: those set may hold the phrase, the others don't."""

    bits: np.ndarray

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64(8 * len(self.bits) - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


#: Words ``(first, number)`` of a stretch that must be in a table.
Test = tuple[Broadcast, int, int]


def phrase_table(phrases: DataFrame) -> Broadcast:
    """The bits of all rows of ``phrases(lang, phrase)``: more than ``MOST_BITS`` allow share bits, and more gets through."""
    wanted = max(1 << 16, BITS_EACH * phrases.count())
    bits = min(MOST_BITS, 1 << (wanted - 1).bit_length())

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = defaultdict(list)
            for lang, phrase in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                own[lang].append(phrase)
            for lang, some in own.items():
                text = Stretches(lang)
                text.read(b"\n".join(some))
                lengths = np.array([phrase.count(b" ") + 1 for phrase in some])
                hashes = text.hashes(np.cumsum(lengths) - lengths, lengths)
                yield pa.record_batch([pa.array((hashes & np.uint64(bits - 1)).astype(np.int64))], ["bit"])

    pages = (
        phrases.select("lang", "phrase")
        .mapInArrow(placed, "bit long")
        .groupBy(F.shiftright("bit", 15).alias("page"))
        .agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit(32767))).alias("bits"))
    )
    table = np.zeros(bits // 8, dtype=np.uint8)
    for page, data in pages.toLocalIterator():  # at most ``bits`` bits
        table[page * 4096 : (page + 1) * 4096] = np.frombuffer(data, dtype=np.uint8)
    return phrases.sparkSession.sparkContext.broadcast(PhraseTable(table))


def phrase_counts(documents: DataFrame, choices: dict[int, list[list[Test]]]) -> DataFrame:
    """``(lang, phrase, n)``: how often each stretch of words occurs that passes all tests of any choice for its length.

    Single words need no test.  A row with an empty phrase holds the number of
    all stretches counted.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers, counts = {}, defaultdict(Counter)
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                texts[lang].append(text)
            for lang, own in texts.items():
                reader = readers.setdefault(lang, Stretches(lang))
                for text in _joined(own):
                    for found in _chosen(reader, text, choices):
                        counts[lang].update(found)
                        counts[lang][b""] += len(found)
                    if len(counts[lang]) >= HELD:
                        yield _counts(lang, counts.pop(lang))
        for lang, own in counts.items():
            yield _counts(lang, own)

    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(counted, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _joined(texts: list[str | None]) -> Iterator[bytes]:
    """Texts put together, line by line, to about ``CHUNK`` bytes."""
    held, size = [], 0
    for text in texts:
        held.append(utf8(text).translate(PIECES))
        size += len(held[-1])
        if size >= CHUNK:
            yield b"\n".join(held)
            held, size = [], 0
    if held:
        yield b"\n".join(held)


def _chosen(reader: Stretches, text: bytes, choices: dict[int, list[list[Test]]]) -> Iterator[list[bytes]]:
    """The chosen stretches of the text, their words one space apart, for each length."""
    if choices.keys() == {1}:
        yield text.split()
        return
    reader.read(text)
    spaced = b"  " in text
    for length, options in choices.items():
        chosen = []
        for tests in options:
            at = reader.whole(length)
            for table, first, number in tests:
                at = at[table.value.has(reader.hashes(at + first, number))]
            chosen.append(at)
        at = np.unique(np.concatenate(chosen)) if len(chosen) > 1 else chosen[0]
        # The reader puts one byte before the text.
        bounds = zip((reader.starts[at] - 1).tolist(), (reader.stops[at + length - 1] - 1).tolist(), strict=True)
        found = [text[a:b] for a, b in bounds]
        yield [b" ".join(x.split()) for x in found] if spaced else found


def _counts(lang: str, counts: Counter) -> pa.RecordBatch:
    columns = [pa.repeat(lang, len(counts)), pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())]
    return pa.record_batch(columns, ["lang", "phrase", "n"])


def _part(first: str, number: str) -> F.Column:
    return F.expr(f"CAST(array_join(slice(split(CAST(phrase AS string), ' '), {first}, {number}), ' ') AS binary)")


def grown_phrases(documents: DataFrame, words: DataFrame, frontier: DataFrame, min_count: int) -> DataFrame:
    """``(lang, phrase, length, n)``: all that is needed to judge the phrases that begin with a word of the frontier.

    ``frontier(lang, upto)`` opens each language's words that occur at most ``upto`` times.
    """

    def frequent(choices: dict[int, list[list[Test]]]) -> DataFrame:
        counts = phrase_counts(documents, choices).where((F.col("n") >= min_count) & (F.col("phrase") != b""))
        return counts.withColumn("length", F.size(F.split(F.col("phrase").cast("string"), " "))).checkpoint()

    words = words.join(frontier, "lang")
    known = words.select("lang", "phrase", "n", F.lit(1).alias("length"))
    last, heads = phrase_table(words), phrase_table(words.where("n <= upto"))
    for lengths in ((2,), (3,), (4, 5)):  # few phrases of three words are frequent, so what follows them needs one reading
        head = lengths[0] - 1
        longer = frequent({n: [[(last, n - 1, 1), (heads, 0, head)]] for n in lengths})
        known = known.unionByName(longer)
        heads = phrase_table(longer)
    # Phrases that begin with other words matter too: as second parts, and where a phrase is always preceded by one word.
    partly = frontier.where(F.col("upto") < UNLIMITED).select("lang")
    grown = known.where("length > 1").join(partly, "lang", "left_semi")
    if grown.isEmpty():
        return known
    seconds = grown.where("length > 2").withColumn("first", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
    seconds = phrase_table(seconds.select("lang", _part("first", "length").alias("phrase")).distinct())
    tails = phrase_table(grown)
    others = {n: [[(seconds, 0, n)], [(tails, 1, n - 1)]] for n in range(3, LONGEST)}
    others |= {2: [[(seconds, 0, 2)]], LONGEST: [[(tails, 1, LONGEST - 1)]]}
    return known.unionByName(frequent(others)).dropDuplicates(["lang", "phrase"])


def scored_phrases(known: DataFrame, totals: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` of the phrases whose parts are all known and that no longer one replaces.

    A phrase is replaced if a longer one around it occurs as often: then every one
    does that has a single word more and lies between them.
    """
    phrases = known.where("length > 1")
    around = phrases.where("length > 2").select("lang", F.explode(F.array(_part("1", "length - 1"), _part("2", "length"))).alias("phrase"), "n")
    around = around.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = phrases.join(around, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n").drop("longer")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.withColumn("left", _part("1", "k")).withColumn("right", _part("k + 1", "length"))
    parts = known.select("lang", "phrase", "n")
    cuts = cuts.withColumnRenamed("n", "a")
    cuts = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"], "left").join(parts.toDF("lang", "right", "r"), ["lang", "right"], "left")
    cuts = cuts.join(totals, "lang")
    whole = "CAST({} AS decimal(18, 0))".format
    score = F.expr(f"1000BD * {whole('a')} * {whole('n')} div ({whole('l')} * {whole('r')})")
    least = cuts.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.count("r").alias("found"), F.max("length").alias("length")
    )
    return least.where("found = length - 1").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(documents: DataFrame, phrases: int = PHRASES, min_count: int = MIN_COUNT) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the best ``phrases`` phrases of two to five words of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the lowest-scoring cut,
    ``n`` all words of the language.  Phrases that occur fewer than ``min_count``
    times, or always inside a longer one, are left out.  Equal scores rank by
    ``a``, then by the phrase.  A null language is ``und``; null texts are empty.
    """
    checkpoint_root(documents.sparkSession)
    counted = phrase_counts(documents, {1: []}).where(F.col("n") >= min_count).checkpoint()
    totals = counted.where(F.col("phrase") == b"").select("lang", "n")
    words = counted.where(F.col("phrase") != b"")
    rising = Window.partitionBy("lang").orderBy("n")
    kinds = words.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("kinds"))
    kinds = kinds.select("lang", "n", F.sum("kinds").over(rising).alias("kinds"), F.sum(F.col("kinds") * F.col("n")).over(rising).alias("uses"))
    first = (F.col("kinds") <= FIRST_WORDS * phrases) | (F.col("uses") * FIRST_PART <= F.col("total"))
    opened = kinds.join(totals.withColumnRenamed("n", "total"), "lang").groupBy("lang").agg(F.max(F.when(first, F.col("n"))).alias("upto"), F.max("n").alias("most"))
    upto = F.when(F.col("upto") == F.col("most"), UNLIMITED).otherwise(F.coalesce("upto", F.lit(min_count)))
    frontier = opened.select("lang", upto.cast("long").alias("upto")).checkpoint()

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    settled = None
    while not frontier.isEmpty():  # twice at most
        scored = scored_phrases(grown_phrases(documents, words, frontier, min_count), totals)
        ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= phrases).checkpoint()
        # A word that occurs more often than this can't begin a phrase that scores as high as the last one.
        last = ranked.where((F.col("rank") == phrases) & (F.col("score") > 0))
        last = last.select("lang", F.expr("CAST(1000BD * n div score AS long)").alias("needed"))
        reached = frontier.join(last, "lang", "left").withColumn("needed", F.coalesce("needed", F.lit(UNLIMITED))).checkpoint()
        done = ranked.join(reached.where("needed <= upto"), "lang", "left_semi")
        settled = done if settled is None else settled.unionByName(done)
        frontier = reached.where("needed > upto").select("lang", F.col("needed").alias("upto"))
    columns = ("a", "l", "r", "n", "score")
    if settled is None:
        settled = words.limit(0).select("lang", F.lit(0).alias("rank"), "phrase", *[F.lit(0).cast("long").alias(c) for c in columns])
    return settled.select("lang", F.col("rank").cast("long").alias("rank"), F.col("phrase").cast("string").alias("phrase"), *columns)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
