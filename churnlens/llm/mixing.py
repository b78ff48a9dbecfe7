"""Mixing sources to target weights, never a block away from the wanted shares.

Each source is cut into blocks of equal row counts. While all sources last, block i of a source with
weight w (of 1 in all) may be placed from slot i / w on and is due by slot (i + 1) / w. Placing the
released block with the earliest due slot first keeps every source within one block of its share at
every moment (proportionate-fair scheduling). The driver plans blocks, not rows: large corpora have
larger blocks, so that the plan's size is bounded and every row finds its place by a join.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.tables import numbered

# Rows of a block in a small corpus, and full blocks that a plan may hold.
BLOCK_ROWS = 16
MAX_BLOCKS = 250_000
MAX_SOURCES = 250_000
ROWS_PER_FILE = 50_000


def fair_order(blocks: dict, weights: dict) -> list[tuple]:
    """(source, block) of every slot, earliest due block first among those released.

    Time is counted in blocks per unit of weight. It runs faster once a source has run out, as the others
    then share its slots, and is set so that they also share what that source was ahead or behind.
    """
    time, total = 0.0, float(sum(weights[s] for s in blocks))
    waiting = [(0.0, n, s, 0) for n, s in enumerate(blocks)]
    ready: list[tuple] = []
    order = []
    while waiting or ready:
        # A time that was set back leaves blocks in ``ready`` that are not released yet.
        while ready and ready[0][4] > time + 1e-9 / total:
            _, n, s, i, release = heapq.heappop(ready)
            heapq.heappush(waiting, (release, n, s, i))
        while waiting and (waiting[0][0] <= time + 1e-9 / total or not ready):
            release, n, s, i = heapq.heappop(waiting)
            heapq.heappush(ready, ((i + 1) / weights[s], n, s, i, release))
        _, n, s, i, _ = heapq.heappop(ready)
        order.append((s, i))
        time += 1 / total
        if i + 1 < blocks[s]:
            heapq.heappush(waiting, ((i + 1) / weights[s], n, s, i + 1))
        elif waiting or ready:
            behind = weights[s] * time - blocks[s]
            total -= weights[s]
            time += behind / total
    return order


def plan_blocks(rows: dict, weights: dict, block_rows: int) -> pd.DataFrame:
    """The slot of every block and the place of its first row in the mix."""
    blocks = {s: -(-n // block_rows) for s, n in rows.items() if n}
    plan, place = [], 0
    for slot, (s, i) in enumerate(fair_order(blocks, weights)):
        plan.append((s, i, slot, place))
        place += min(block_rows, rows[s] - i * block_rows)
    return pd.DataFrame(plan, columns=["_source", "_block", "slot", "_place"])


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, source_col: str = "source",
                key_col: str = "doc_id", block_rows: int = BLOCK_ROWS, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """``docs`` with ``block`` (within its source), ``slot`` and ``position`` (0, 1, ... in the mix).

    Every row is kept. Without ``weights`` a source weighs the square root of its rows, which
    lifts small sources; a source that runs out leaves the mix and the rest share its slots.
    NULL is a source of its own. A corpus of more than ``max_blocks`` blocks has blocks of more rows.
    Rows of a source come in a repeatable random order. There may be up to 250,000 sources.
    """
    docs = docs.drop("block", "slot", "position")
    counts = docs.groupBy(source_col).count().limit(MAX_SOURCES + 1).collect()
    if len(counts) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    rows = {r[0]: r[1] for r in counts}
    weights = weights or {s: n ** 0.5 for s, n in rows.items()}
    if absent := [s for s in rows if weights.get(s, 0) <= 0]:
        raise ValueError(f"sources without a positive weight: {absent[:5]}")
    block_rows = max(block_rows, -(-sum(rows.values()) // max_blocks))
    kind = docs.schema[source_col].dataType.simpleString()
    plan = docs.sparkSession.createDataFrame(plan_blocks(rows, weights, block_rows).astype({"_source": object}),
                                             f"_source {kind}, _block bigint, slot bigint, _place bigint")
    placed = numbered(docs, [source_col], F.col(key_col), "_row").withColumn("block", F.floor(F.col("_row") / block_rows))
    same = placed[source_col].eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    return (placed.join(F.broadcast(plan), same)
            .withColumn("position", F.col("_place") + F.col("_row") % block_rows)
            .drop("_row", "_source", "_block", "_place"))


def in_mixed_order(mixed: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rows of ``mix_sources`` laid out so that files, read in order, give the mix."""
    last = mixed.select("position").agg(F.max("position")).first()[0]
    files = (last or 0) // rows_per_file + 1
    return (mixed.withColumn("_file", F.floor(F.col("position") / rows_per_file).cast("int"))
            .repartitionById(files, "_file").drop("_file").sortWithinPartitions("position"))


def place_in_files(rows: DataFrame) -> F.Column:
    """A number that grows in the order of the files ``rows`` are read from; NULL if they come from no files."""
    if not rows.inputFiles():
        return F.lit(None).cast("bigint")
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("bigint")
    return F.shiftleft(part, 33) + F.col("_metadata.row_index")
