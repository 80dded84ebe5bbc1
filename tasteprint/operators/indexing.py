"""Dense, gap-free numbering of ids in binary string order, without a single task.

Ids are range-partitioned, numbered inside each partition, and shifted by
the sizes of the partitions before them.  Only one row per partition (its
size) is ever combined in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tasteprint.session import checkpoint_root


def dense_index(ids: DataFrame, partitions: int | None = None) -> DataFrame:
    """``(id, idx)``: idx = number of distinct ids sorting before ``id`` (binary order).

    Range bounds come from a sample, so two evaluations of the range
    partitioning may cut the ids differently.  The numbered partitions are
    therefore checkpointed once, and both the partition sizes and the final
    numbering are read from that one materialisation.
    """
    spark = ids.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = ids.select("id").where(F.col("id").isNotNull()).distinct().repartitionByRange(n, "id")
    local = (
        ranged.withColumn("pid", F.spark_partition_id())
        .withColumn("pos", F.row_number().over(Window.partitionBy("pid").orderBy("id")) - 1)
        .checkpoint(eager=True)
    )
    sizes = local.groupBy("pid").agg(F.count(F.lit(1)).alias("size"))
    # One row per partition: a tiny ordered running sum.
    offsets = sizes.select(
        "pid",
        (
            F.sum("size").over(Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, Window.currentRow))
            - F.col("size")
        ).alias("offset"),
    )
    return local.join(F.broadcast(offsets), "pid").select("id", (F.col("offset") + F.col("pos")).cast("int").alias("idx"))
