"""Exact top-k search by inner product: ball trees over shards, with branch and bound.

Each shard of vectors is put in a ball tree.  For a query q and a ball with
centre c and radius r, no vector inside scores above q.c + |q| r, so balls are
opened in the order of that bound until it falls below the query's current kth
score.  That score is shared: it starts from the queries' own scores among each
other and is carried from one shard of a task to the next.

Queries are taken in blocks of bounded size, each sent to all shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
K = 10
LEAF = 128
#: Vectors of a shard, which a task holds at once.
SHARD = 1 << 15
#: Queries sent to all tasks at once.
QUERY_BLOCK = 1 << 14


class BallTree:
    """Balls over the rows of ``vectors``; children of ball i are in ``children[i]``, leaves have rows instead."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        self.vectors, self.leaf = vectors, leaf
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray | None] = []
        self._ball(np.arange(len(vectors)))
        self.centre, self.radius = np.array(self.centres), np.array(self.radii)

    def _ball(self, rows: np.ndarray) -> int:
        me, own = len(self.centres), self.vectors[rows]
        centre = own.mean(axis=0)
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        self.centres.append(centre)
        self.radii.append(float(away.max()))
        self.children.append(None)
        self.rows.append(rows if len(rows) <= self.leaf else None)
        if len(rows) > self.leaf:
            # Along the line between two far points, cut in the middle: equal vectors cannot make a split empty.
            far = own[away.argmax()]
            along = own @ (own[((own - far) ** 2).sum(axis=1).argmax()] - far)
            order = np.argsort(along, kind="stable")
            half = len(rows) // 2
            self.children[me] = self._ball(rows[order[:half]]), self._ball(rows[order[half:]])
        return me

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that any vector of a ball can score, by query and ball, rounded up."""
        length = np.sqrt((queries**2).sum(axis=1))[:, None]
        reach = np.sqrt((self.centre**2).sum(axis=1)) + self.radius
        return queries @ self.centre.T + length * self.radius + 1e-9 * length * reach + 0.5


class Best:
    """The k best (score, smaller id) of each query so far."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.ids, self.k = queries, ids, k
        self.scores = [np.empty(0, dtype=np.int64) for _ in ids]
        self.found = [np.empty(0, dtype=np.int64) for _ in ids]
        #: Scores known to be reached by k vectors, here or elsewhere.
        self.floor = np.full(len(ids), -np.inf)

    def share(self) -> None:
        """Take the kth score among the queries themselves, which are vectors of the table, as a first floor."""
        for at in range(0, len(self.ids), 1024):
            scores = exact_scores(self.queries[at : at + 1024], self.queries).astype(float)
            scores[self.ids[at : at + 1024, None] == self.ids[None, :]] = -np.inf
            if len(self.ids) > self.k:
                self.floor[at : at + 1024] = np.partition(scores, -self.k, axis=1)[:, -self.k]

    def search(self, tree: BallTree, vec_ids: np.ndarray) -> None:
        """Bring in the vectors of a shard."""
        for at in range(0, len(self.ids), 1024):
            for q, bound in enumerate(tree.bounds(self.queries[at : at + 1024]), at):
                balls = [(-bound[0], 0)]
                while balls and -balls[0][0] >= self.floor[q]:
                    _, ball = heapq.heappop(balls)
                    if tree.children[ball]:
                        for child in tree.children[ball]:
                            heapq.heappush(balls, (-bound[child], child))
                    else:
                        rows = tree.rows[ball]
                        self._add(q, exact_scores(self.queries[q : q + 1], tree.vectors[rows])[0], vec_ids[rows])

    def _add(self, q: int, scores: np.ndarray, ids: np.ndarray) -> None:
        new = (scores >= self.floor[q]) & (ids != self.ids[q])
        if new.any():
            scores, ids = np.concatenate([self.scores[q], scores[new]]), np.concatenate([self.found[q], ids[new]])
            order = np.lexsort((ids, -scores))[: self.k]
            self.scores[q], self.found[q] = scores[order], ids[order]
            if len(order) == self.k:
                self.floor[q] = max(self.floor[q], scores[order[-1]])


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of rows; floats serve while every partial sum fits their 53 bits."""
    most = (np.abs(a).max(initial=0)) * (np.abs(b).max(initial=0)) * a.shape[1]
    return (a @ b.T).astype(np.int64) if most < 2**53 else a.astype(np.int64) @ b.astype(np.int64).T


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, vector)`` with components floor(scale * x); rows with a null or non-finite component are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return vectors.where(usable & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K, block: int = QUERY_BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query its k best vectors by inner product, ties to the smaller id.

    Both tables hold ``(vec_id, vector)`` with whole-number components.  A
    vector is no answer to a query of the same id, and only vectors of equal
    length are compared.  Rows without an id take no part; a query with fewer
    than k candidates gets all of them.
    """
    spark = vectors.sparkSession
    vectors, queries = vectors.where("vec_id IS NOT NULL"), queries.where("vec_id IS NOT NULL")
    blocks = -(-queries.count() // block)
    number = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))
    found = []
    for i in range(blocks):
        rows = queries.where(number == i).toPandas()  # about one block
        by_size = {n: x.drop_duplicates("vec_id") for n, x in rows.groupby(rows["vector"].map(len))}
        shared = spark.sparkContext.broadcast(
            {n: (np.stack(x["vector"].to_list()), x["vec_id"].to_numpy()) for n, x in by_size.items()}
        )
        found.append(vectors.mapInPandas(_searcher(shared, k), "query_id long, vec_id long, score long"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _searcher(shared, k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, Best] = {}
        for shard in _shards(batches):
            for n, rows in shard.groupby(shard["vector"].map(len)):
                if n not in shared.value:
                    continue
                if n not in best:
                    best[n] = Best(*shared.value[n], k)
                    best[n].share()
                best[n].search(BallTree(np.stack(rows["vector"].to_list())), rows["vec_id"].to_numpy())
        for b in best.values():
            yield pd.DataFrame(
                {
                    "query_id": np.repeat(b.ids, [len(x) for x in b.found]),
                    "vec_id": np.concatenate(b.found),
                    "score": np.concatenate(b.scores),
                }
            )

    return search


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= SHARD:
            yield pd.concat(held, ignore_index=True)
            held, n = [], 0
    if n:
        yield pd.concat(held, ignore_index=True)


def nearest_vectors(spark, folder: str) -> DataFrame:
    """The ten vectors that score highest with each hundredth vector."""
    vectors = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
