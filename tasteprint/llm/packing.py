"""Pack tokenised documents into training sequences of balanced cost.

The cost of a piece of n tokens is taken as linear (projections) plus quadratic
(attention within the piece).  Documents are cut into pieces no longer than a
sequence; then, in descending order, each piece goes to the cheapest sequence
that has room.  What fits nowhere whole is cut over the room that is left.

Each task packs the documents it reads, pool by pool, so no text or token is
shuffled and memory is bounded by the pool.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Tokens packed together in a task.
POOL_TOKENS = 1 << 21
#: Word pieces whose ids a task remembers.
MEMO = 1 << 18
#: Cost of a token, and of a pair of tokens in one piece: they are equal at 6 x 1024 tokens.
TOKEN_COST, PAIR_COST = 6 * 1024, 1
#: A token that the vocabulary adds to its merges: it has one id wherever it stands in a text.
SEPARATOR, SEPARATOR_ID = "<|endoftext|>", 50256
#: How the vocabulary splits text into pieces; merges never cross them.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A piece always begins at a space that something other than white space follows.
WORD_START = re.compile(r" (?=\S)")


class Encoder:
    """Ids of whole texts under a byte-level BPE vocabulary, encoding each word once and remembering it."""

    def __init__(self, ranks: str):
        import tiktoken

        lines = (line.split() for line in ranks.splitlines())
        merges = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.bpe = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=merges, special_tokens={})
        self.size = np.zeros(max(merges.values()) + 1, dtype=np.int64)
        self.size[[*merges.values()]] = [*map(len, merges)]
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        """The text's ids, then the end id; a null text has only that."""
        ids = SEPARATOR_ID.to_bytes(4, "little").join(map(self._plain, (text or "").split(SEPARATOR)))
        return np.frombuffer(ids + END_ID.to_bytes(4, "little"), dtype="<u4")

    def _plain(self, text: str) -> bytes:
        """The ids of text without separators."""
        first, *words = WORD_START.split(text)
        if len(self.known) > MEMO:
            self.known.clear()
        if new := [*{w for w in words if w not in self.known}]:
            self._learn(new)
        head = array("I", self.bpe.encode_ordinary(first)).tobytes()
        return b"".join([head, *map(self.known.__getitem__, words)])

    def _learn(self, words: list[str]) -> None:
        """Encode words in one call and tell their ids apart by the bytes they stand for."""
        ids = np.array(self.bpe.encode_ordinary(" " + " ".join(words)), dtype="<u4")
        ends = np.cumsum([len(w.encode("utf-8", "replace")) + 1 for w in words])
        stops = 4 * (np.searchsorted(np.cumsum(self.size[ids]), ends) + 1)
        data, start = ids.tobytes(), 0
        for word, stop in zip(words, stops.tolist(), strict=True):
            self.known[word] = data[start:stop]
            start = stop


@lru_cache(maxsize=1)
def encoder(ranks: str) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(ranks)


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every token of documents of these lengths once.

    All sequences but the last few are full.  The tokens left over at the end
    fill sequences whose lengths are powers of two, which need no padding.
    """
    pieces, rest = [], []
    sequence = 0
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if length > whole:
            rest.append((length - whole, doc, whole))
    whole_rooms, left = divmod(sum(r[0] for r in rest), capacity)
    powers = [1 << bit for bit in reversed(range(left.bit_length())) if left >> bit & 1]
    room = np.array([capacity] * whole_rooms + powers, dtype=np.int64)
    size, cost = room.copy(), np.zeros(len(room))
    for length, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            fits = room >= length
            i = int(np.where(fits, cost, np.inf).argmin() if fits.any() else room.argmax())
            part = min(length, int(room[i]))
            pieces.append((doc, start, part, sequence + i, int(size[i] - room[i])))
            room[i] -= part
            cost[i] += TOKEN_COST * part + PAIR_COST * part * part
            start += part
            length -= part
    return pieces


def pack_documents(
    documents: DataFrame,
    ranks: str,
    capacity: int = SEQUENCE_TOKENS,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """The pieces of all documents, one row each, with their token ids.

    ``doc_id``; ``start``: the document's tokens before the piece; ``length``;
    ``ids``: the piece's token ids as little-endian unsigned 32-bit numbers;
    ``doc_tokens``: all tokens of the document, its end id included;
    ``sequence_id`` and ``offset``: where the piece lies.  Offsets leave no gaps.
    Sequences hold ``capacity`` tokens, or fewer by a power of two.  A null or
    empty text still has its end id.  Rows that share an id are packed as
    separate documents.  An empty table gives no rows.
    ``ranks`` is the text of a byte-level BPE vocabulary: a line for each token, in base 64, with its id.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(shared.value)
        first = TaskContext.get().partitionId() << 33
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_ids.append(doc_id)
                ids.append(encode(text))
                held += len(ids[-1])
                if held >= pool_tokens:
                    yield (rows := pool(doc_ids, ids, first))
                    first = int(rows["sequence_id"].max()) + 1
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield pool(doc_ids, ids, first)
        # The worker stays for other tasks, which need the memory.
        encode.known.clear()

    def pool(doc_ids: list, ids: list[np.ndarray], first: int) -> pd.DataFrame:
        rows = [
            (doc_ids[doc], start, length, ids[doc][start : start + length].tobytes(), len(ids[doc]), first + seq, offset)
            for doc, start, length, seq, offset in pack([len(x) for x in ids], capacity)
        ]
        return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    return documents.select("doc_id", "text").mapInPandas(packed, schema)


def default_vocabulary() -> str:
    """The vocabulary file ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


def packed_sequences(spark, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), default_vocabulary())
    checked = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return checked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
