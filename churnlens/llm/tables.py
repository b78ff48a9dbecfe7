"""Intermediate tables in the cluster's shared folder, and row numbers without one big task."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.session import new_workspace

# Rows that one task numbers at a time.
ROWS_PER_BUCKET = 50_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder and read back.

    A table that feeds several jobs is computed once, and a lost executor re-reads files
    instead of repeating the work behind them.
    """
    folder = new_workspace(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_table(spark: SparkSession, rows: list[tuple], fields: dict[str, str]) -> DataFrame:
    """A few rows known to the driver as a table of these names and types, without Python tasks."""
    kind = ", ".join(f"{name}: {kind}" for name, kind in fields.items())
    text = json.dumps([dict(zip(fields, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{kind}>>")))


def numbered(df: DataFrame, groups: list[str], key: Column, name: str,
             rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``df`` with ``name`` = 0, 1, ... within each group, in a repeatable random order of ``key``.

    A group of any size is dealt over buckets by the hash of ``key``. Each bucket is numbered
    alone and starts where the buckets before it end. Rows with equal keys get
    neighbouring numbers in any order. NULL groups count as one group.
    """
    names = [f"_group{i}" for i in range(len(groups))]
    bits = max(0, math.ceil(math.log2(max(1, df.count()) / rows_per_bucket)))
    dealt = (df.withColumn("_order", F.xxhash64(key))
             .withColumns({n: F.struct(g) for n, g in zip(names, groups)})
             .withColumn("_bucket", F.shiftrightunsigned("_order", 64 - bits) if bits else F.lit(0).cast("bigint")))
    before = Window.partitionBy(*names).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*names, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
              .select(*names, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*names, "_bucket").orderBy("_order", key)
    return (dealt.join(starts, [*names, "_bucket"])
            .withColumn(name, F.col("_start") + F.row_number().over(inside) - 1)
            .drop(*names, "_order", "_bucket", "_start"))
