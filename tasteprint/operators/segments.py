"""Viewer segments: k-means over tag vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEED = 7


def segment_viewers(vectors: DataFrame, k: int = 20, rounds: int = 60) -> DataFrame:
    """``(user_id, segment)`` for every user of ``vectors(user_id, tag, weight)``, with segments from 0 to k - 1.

    Users with equal vectors share a segment.  All ``k`` segments have users if
    there are as many different vectors; with fewer, each vector has its own.
    """
    tags = [r["tag"] for r in vectors.select("tag").distinct().orderBy("tag").collect()]  # the editorial vocabulary
    if not tags:
        return vectors.select("user_id", F.lit(0).alias("segment"))
    columns = [f"w{i}" for i in range(len(tags))]
    numbered = vectors.withColumn("place", F.array_position(F.lit(tags), F.col("tag")))
    wide = numbered.groupBy("user_id").pivot("place", [*range(1, len(tags) + 1)]).agg(F.first("weight"))
    wide = wide.toDF("user_id", *columns).na.fill(0.0)
    # The assembler stores sparse vectors where they are smaller.
    points = VectorAssembler(inputCols=columns, outputCol="features").transform(wide).select("user_id", "features").persist()
    model = KMeans(k=max(2, k), maxIter=rounds, tol=1e-5, seed=SEED).fit(points)
    found = model.transform(points).select("user_id", F.col("prediction").alias("segment"), F.col("features").cast("string").alias("point"))
    if k == 1:
        found = found.withColumn("segment", F.lit(0))
    return _fill_empty(found, k)


def _fill_empty(found: DataFrame, k: int) -> DataFrame:
    """Give each segment without users a vector from a segment that has several."""
    taken = {r["segment"] for r in found.select("segment").distinct().collect()}
    empty = sorted(set(range(k)) - taken)
    if not empty:
        return found.select("user_id", "segment")
    largest = Window.partitionBy("segment").orderBy("point")
    spare = found.select("segment", "point").distinct().withColumn("place", F.row_number().over(largest)).where("place > 1")
    spare = spare.orderBy(F.desc("place"), "point").limit(len(empty)).select("point").collect()
    moved = found.sparkSession.createDataFrame([(r["point"], s) for r, s in zip(spare, empty)], "point string, own int")
    return found.join(F.broadcast(moved), "point", "left").select("user_id", F.coalesce("own", "segment").alias("segment"))


def describe_segments(segments: DataFrame, vectors: DataFrame, tags: int = 5) -> DataFrame:
    """``(segment, users, leading_tags)``: each segment's size and the tags with the highest mean weight."""
    sizes = segments.groupBy("segment").agg(F.count("user_id").alias("users"))
    weights = vectors.join(segments, "user_id").groupBy("segment", "tag").agg(F.sum("weight").alias("weight"))
    order = Window.partitionBy("segment").orderBy(F.desc("weight"), "tag")
    leading = weights.withColumn("place", F.row_number().over(order)).where(F.col("place") <= tags)
    listed = F.transform(F.array_sort(F.collect_list(F.struct("place", "tag"))), lambda x: x["tag"])
    return sizes.join(leading.groupBy("segment").agg(listed.alias("leading_tags")), "segment", "left")
