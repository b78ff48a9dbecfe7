"""Shards of equal bytes from a k-d tree over document metadata.

The corpus is cut in two at the weighted median of its widest metadata dimension, and each
part again, until every leaf holds about the wanted bytes. Documents of one shard are thus
alike in source, language and length. Equal texts always share a shard.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.tables import small_table, stored
from churnlens.session import cut_lineage

# A position along a dimension has 15 bits of value and 15 bits that tell equal values apart.
VALUE_BITS, TIE_BITS, STEP_BITS = 15, 15, 10
# Texts whose copies weigh over this share of a leaf are placed before the rest of a part.
HEAVY_SHARE = 0.05
# Once this many parts are open, each part of at most so many texts is split to the end by one task.
OPEN_PARTS, TASK_TEXTS = 256, 1_000_000


def text_bytes(text: str | Column) -> Column:
    """UTF-8 bytes of the text plus 1 for its end; 1 for NULL."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint")


def _place(column: str, kind: str) -> Column:
    """A value's place along its dimension, 0 to 32767: numbers by size, all else by hash."""
    top = (1 << VALUE_BITS) - 1
    if kind in ("tinyint", "smallint", "int", "bigint", "float", "double"):
        return F.least(F.lit(top), F.coalesce(F.log2(F.greatest(F.col(column), F.lit(0)) + 1) * (top / 40), F.lit(0))
                       .cast("int"))
    return F.shiftrightunsigned(F.xxhash64(column), 64 - VALUE_BITS).cast("int")


def _key(axis: Column, axes: list[str]) -> Column:
    """Place on the part's own axis, ties told apart by the text; heavy texts come first."""
    value = F.coalesce(*[F.when(axis == i, F.col(a)) for i, a in enumerate(axes)])
    key = F.shiftleft(value.cast("bigint"), TIE_BITS) + F.col("tie")
    return F.when(F.col("heavy"), F.shiftright(key, 12)).otherwise((1 << (VALUE_BITS + TIE_BITS - 12)) + key)


def _open_parts(units: DataFrame, axes: list[str]) -> dict[int, dict]:
    """The parts that still hold several leaves and texts, each with its widest axis and the bytes wanted on its left."""
    spreads = [(F.max(a) - F.min(a)).alias(f"s{i}") for i, a in enumerate(axes)]
    sums = units.where("leaves > 1").groupBy("part", "leaves").agg(
        F.sum("bytes").alias("bytes"), F.count("part").alias("texts"), *spreads).where("texts > 1")
    parts = {}
    for r in sums.collect():
        left = r["leaves"] // 2
        parts[r["part"]] = {"axis": max(range(len(axes)), key=lambda i: r[f"s{i}"]), "left": left, "texts": r["texts"],
                            "want": r["bytes"] * left / r["leaves"], "below": 0, "prefix": 0}
    return parts


def _cuts(spark: SparkSession, units: DataFrame, axes: list[str], parts: dict[int, dict]) -> list[tuple[int, int, int, int]]:
    """(part, axis, cut, leaves on the left) for each of these parts.

    The median is found by histograms, each over the bin that holds the middle of the bytes. Only
    that bin comes back to the driver.
    """
    bits = VALUE_BITS + TIE_BITS + 1
    for step in range(math.ceil(bits / STEP_BITS)):
        shift = max(0, bits - STEP_BITS * (step + 1))
        width = min(STEP_BITS, bits - STEP_BITS * step)
        known = small_table(spark, [(p, s["axis"], s["prefix"], s["want"] - s["below"]) for p, s in parts.items()],
                            {"part": "int", "axis": "int", "prefix": "bigint", "want": "double"})
        so_far = Window.partitionBy("part").orderBy("bin")
        bins = (units.join(F.broadcast(known), "part").withColumn("key", _key(F.col("axis"), axes))
                .where(F.shiftright("key", shift + width) == F.col("prefix"))
                .groupBy("part", "want", F.shiftright("key", shift).alias("bin")).agg(F.sum("bytes").alias("weight"))
                .withColumn("upto", F.sum("weight").over(so_far)).withColumn("last", F.lead("bin").over(so_far).isNull())
                .where("upto >= want or last").groupBy("part").agg(F.min_by(F.struct("bin", "weight", "upto"), "bin").alias("x")))
        for r in bins.select("part", "x.*").collect():
            state = parts[r["part"]]
            state.update(prefix=r["bin"], below=state["below"] + r["upto"] - r["weight"], weight=r["weight"])
    return [(p, s["axis"], s["prefix"] + (s["want"] - s["below"] > s["below"] + s["weight"] - s["want"]), s["left"])
            for p, s in parts.items()]


def _leaves_of(part: pd.DataFrame, axes: list[str]) -> pd.DataFrame:
    """Split one part down to its leaves, by the same medians as the parts that are too large for a task."""
    values, weights = part[axes].to_numpy(np.int64), part["bytes"].to_numpy(np.int64)
    tie, heavy = part["tie"].to_numpy(np.int64), part["heavy"].to_numpy(bool)
    leaf = part["part"].to_numpy(np.int32).copy()
    todo = [(np.arange(len(part)), int(leaf[0]), int(part["leaves"].iloc[0]))]
    while todo:
        rows, number, leaves = todo.pop()
        leaf[rows] = number
        if leaves < 2 or len(rows) < 2:
            continue
        axis, left = np.ptp(values[rows], axis=0).argmax(), leaves // 2
        key = (values[rows, axis] << TIE_BITS) + tie[rows]
        key = np.where(heavy[rows], key >> 12, (1 << (VALUE_BITS + TIE_BITS - 12)) + key)
        order = np.argsort(key, kind="stable")
        keys, starts = np.unique(key[order], return_index=True)
        upto = np.cumsum(np.add.reduceat(weights[rows][order], starts))
        want = int(upto[-1]) * left / leaves
        at = int(np.searchsorted(upto, want))
        below = int(upto[at - 1]) if at else 0
        right = key >= keys[at] + (want - below > int(upto[at]) - want)
        todo += [(rows[~right], number, left), (rows[right], number + left, leaves - left)]
    return pd.DataFrame({"text_id": part["text_id"], "part": leaf})


def shard_documents(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None,
                    text_col: str = "text", dimensions: tuple[str, ...] = ("source", "lang"),
                    name: str = "shard") -> DataFrame:
    """``docs`` with the column ``name``, 0 to shards - 1, near equal in bytes.

    Give ``target_bytes`` per leaf, or the number of ``shards``. Dimensions are the named
    columns and the text's size; equal texts take the smallest of their values. NULL texts
    count as empty ones. A text whose copies outweigh a whole leaf makes its shard larger and
    leaves other numbers unused. An empty table gives no rows.

    The driver keeps one row per open part. Small parts are finished by tasks, so their number grows with
    the texts that exceed a task, not with the shards.
    """
    spark, kinds = docs.sparkSession, dict(docs.dtypes)
    keyed = docs.withColumn("_copies", F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")))))
    units = stored(keyed.groupBy(F.col("_copies").alias("text_id"))
                   .agg(F.sum(text_bytes(text_col)).alias("bytes"), F.max(text_bytes(text_col)).alias("size"),
                        *[F.min(d).alias(f"_{i}") for i, d in enumerate(dimensions)]), "shard-units")
    total = units.agg(F.sum("bytes")).first()[0] or 0
    shards = shards or max(1, math.ceil(total / target_bytes))
    axes = [*[f"d{i}" for i in range(len(dimensions))], "d_size"]
    units = units.select(
        "text_id", "bytes", *[_place(f"_{i}", kinds[d]).alias(f"d{i}") for i, d in enumerate(dimensions)],
        _place("size", "bigint").alias("d_size"),
        F.shiftrightunsigned(F.xxhash64("text_id"), 64 - TIE_BITS).cast("int").alias("tie"),
        (F.col("bytes") > HEAVY_SHARE * total / shards).alias("heavy"),
        F.lit(0).alias("part"), F.lit(shards).alias("leaves"))
    while parts := _open_parts(units, axes):
        large = {p: s for p, s in parts.items() if len(parts) < OPEN_PARTS or s["texts"] > TASK_TEXTS}
        if not large:
            rest = units.where("leaves > 1").groupBy("part").applyInPandas(
                lambda part: _leaves_of(part, axes), "text_id binary, part int")
            units = units.where("leaves = 1").select("text_id", "part").union(rest)
            break
        table = small_table(spark, _cuts(spark, units, axes, large), {"part": "int", "axis": "int", "cut": "bigint", "n_left": "int"})
        right = F.col("cut").isNotNull() & (_key(F.col("axis"), axes) >= F.col("cut"))
        units = cut_lineage(units.join(F.broadcast(table), "part", "left").select(
            "text_id", "bytes", *axes, "tie", "heavy",
            F.when(right, F.col("part") + F.col("n_left")).otherwise(F.col("part")).alias("part"),
            F.when(right, F.col("leaves") - F.col("n_left")).otherwise(F.coalesce("n_left", "leaves")).alias("leaves")))
    leaf = units.select(F.col("text_id").alias("_copies"), F.col("part").alias(name))
    return keyed.drop(name).join(leaf, "_copies").drop("_copies")
