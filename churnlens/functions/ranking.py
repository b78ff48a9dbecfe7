"""Consecutive ranks over a whole DataFrame without moving it into one partition.

A window ordered over the whole table would put every row into one task. Instead the
table is range-partitioned and sorted; each partition's row count (one row per
partition) gives the offset of its first row, and a row's rank is that offset plus its
position inside the partition. The sorted rows are written once, so both uses see the same
partitions whatever the planner does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import cut_lineage


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in ``order`` (which must be a total order)."""
    positioned = cut_lineage(df.sort(*order)
                             .withColumn("_part", F.spark_partition_id())
                             .withColumn("_pos", F.monotonically_increasing_id()))
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    ranked = positioned.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    return (ranked.withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int"))
            .drop("_part", "_pos", "_first", "_offset"))
