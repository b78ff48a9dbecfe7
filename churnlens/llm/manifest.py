"""Merkle manifests: one digest vouches for a dataset, and a short proof for each of its rows.

Rows of a group, in order, are the leaves of a tree whose nodes hash up to three children each. A
run of nodes that are left over is hashed as it is, even if it is one node. Only every few levels
are stored. The levels between are worked out again, one aligned subtree at a time, when
proofs are made: a row's proof is the siblings inside its own subtree plus the proof of that
subtree's top among the stored nodes above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.sizing import broadcast_if_small
from churnlens.llm.tables import stored

CHILDREN = 3
# Stored levels are this far apart: 81 leaves below each stored node.
LEVELS_BETWEEN = 4
# Proofs of stored nodes are up to some KB each.
BROADCAST_PROOFS = 10_000
PROOF = "array<struct<place: int, siblings: array<string>>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 in hex of the values one after the other, each as its length in bytes, ``:`` and itself.

    NULL is written as ``-``, which no length starts with, so different rows never hash the same bytes.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at`` (0, 1, ... in ``order`` within each ``group``) and ``rows_in_group``.

    The table is range-partitioned by group and order, so a group of any size is sorted in many
    tasks. Each part then starts where the parts before it end.
    """
    part = stored(rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
                  .withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()}), "manifest-order")
    whole = Window.partitionBy("group")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (part.groupBy("group", "part").agg(F.count(F.lit(1)).alias("n"), F.min("line").alias("first"))
              .select("group", "part", F.sum("n").over(whole).alias("rows_in_group"),
                      (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (part.join(broadcast_if_small(starts), ["group", "part"])
            .withColumn("at", F.col("line") + F.col("shift")).drop("part", "line", "shift"))


def _parents(nodes: Column) -> Column:
    """The level above an array of digests."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / CHILDREN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * CHILDREN + 1, CHILDREN), ""), 256))


def _with_levels(subtrees: DataFrame) -> DataFrame:
    """Columns ``level_0``, ... of each aligned subtree, up to ``height`` and the same from there on."""
    subtrees = subtrees.withColumn("level_0", F.transform("nodes", lambda n: n["node"]))
    for level in range(LEVELS_BETWEEN):
        below = F.col(f"level_{level}")
        subtrees = subtrees.withColumn(f"level_{level + 1}", F.when(F.col("height") > level, _parents(below)).otherwise(below))
    return subtrees


def _steps(i: Column) -> Column:
    """The siblings of node ``i`` of a subtree (counted from 0), one step for each level up to its height."""
    steps = []
    for level in range(LEVELS_BETWEEN):
        node = F.floor(i / CHILDREN ** level).cast("int")
        place = node % CHILDREN
        run = F.slice(F.col(f"level_{level}"), node - place + 1, CHILDREN)
        siblings = F.concat(F.slice(run, F.lit(1), place), F.slice(run, place + 2, CHILDREN))
        steps.append(F.struct(place.alias("place"), siblings.alias("siblings")))
    return F.slice(F.array(*steps), F.lit(1), F.col("height")).cast(PROOF)


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Nodes (``group``, ``levels`` left up to the root, ``at``, ``node``, ``row``) by aligned subtree."""
    return (nodes.groupBy("group", "levels", F.floor(F.col("at") / CHILDREN ** LEVELS_BETWEEN).alias("subtree"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "node", "row"))).alias("nodes"))
            .withColumn("height", F.least("levels", F.lit(LEVELS_BETWEEN))))


def stored_levels(rows: DataFrame, group: str, order: list[str], leaf: str) -> list[DataFrame]:
    """The trees of all groups as tables of aligned subtrees, the leaves first and the roots last.

    Leaves with equal ``order`` stand in the order of their digests, so a root depends on the
    rows alone. NULL is a group of its own.
    """
    placed = in_order(rows.select(F.struct(group).alias("group"), F.struct(*order).alias("place"), F.col(leaf).alias("node"),
                                  F.struct(*rows.columns).alias("row")), ["place", "node"])
    # Levels up to one node: the smallest number of them whose runs hold the whole group.
    levels = F.size(F.filter(F.array(*[F.lit(CHILDREN ** n) for n in range(39)]), lambda n: n < F.col("rows_in_group")))
    nodes = placed.select("group", levels.alias("levels"), "at", "node", "row")
    stages = [stored(_subtrees(nodes), "manifest-leaves")]
    while (stages[-1].agg(F.max("levels")).first()[0] or 0) > LEVELS_BETWEEN:
        top = _with_levels(stages[-1]).select(
            "group", F.greatest(F.col("levels") - LEVELS_BETWEEN, F.lit(0)).alias("levels"), F.col("subtree").alias("at"),
            F.element_at(f"level_{LEVELS_BETWEEN}", 1).alias("node"), F.lit(None).cast("boolean").alias("row"))
        stages.append(stored(_subtrees(top), "manifest-nodes"))
    return stages


def group_roots(stages: list[DataFrame]) -> DataFrame:
    """(``group``, ``root``) from the last of the stored levels."""
    return _with_levels(stages[-1]).select("group", F.element_at(f"level_{LEVELS_BETWEEN}", 1).alias("root"))


def proofs(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf's row with the columns of ``above`` and its ``proof`` put before the one given there.

    ``above`` holds one row for each ``group``: the ``proof`` of the group's root, empty if the
    tree ends there, and any other columns. Each step of a proof names the node's place in its run
    and the other nodes of the run.
    """
    given, keys = [c for c in above.columns if c not in ("group", "proof")], ["group"]
    for stage in reversed(stages):
        above = broadcast_if_small(stored(above, "manifest-proofs"), BROADCAST_PROOFS)
        # Proofs are worked out inside the subtree, whose levels are then dropped.
        members = F.transform("nodes", lambda n: F.struct(n["at"].alias("subtree"), n["row"].alias("row"), F.concat(
            _steps((n["at"] % CHILDREN ** LEVELS_BETWEEN).cast("int")), F.col("proof")).alias("proof")))
        above = (_with_levels(stage).join(above, keys).select("group", *given, F.explode(members).alias("_member"))
                 .select("group", *given, "_member.subtree", "_member.row", "_member.proof"))
        keys = ["group", "subtree"]
        if stage is not stages[0]:
            above = above.drop("row")
    return above.select("row.*", *given, "proof")


def dataset_manifest(rows: DataFrame, group: str, order: list[str], leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` (of all groups in order) and the ``proof`` up to it.

    Groups are leaves of a second tree, with NULL first and then in the order of their bytes. A
    group of one row has that leaf as its root. Columns of these names are replaced.
    """
    trees = stored_levels(rows.drop("subroot", "root", "proof"), group, order, leaf)
    groups = group_roots(trees).select("group", F.col("root").alias("subroot"), F.lit(0).alias("all"))
    dataset = stored_levels(groups, "all", ["group"], "subroot")
    return proofs(trees, proofs(dataset, group_roots(dataset).withColumn("proof", F.array().cast(PROOF))))


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to: that of the manifest if the row is unchanged."""
    def up(node: Column, step: Column) -> Column:
        left = F.slice(step["siblings"], F.lit(1), step["place"])
        right = F.slice(step["siblings"], step["place"] + 1, CHILDREN)
        return F.sha2(F.array_join(F.concat(left, F.array(node), right), ""), 256)
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def siblings(proof: Column | str) -> Column:
    """All sibling digests of a proof in one array, from the leaf's level up."""
    return F.flatten(F.transform(proof, lambda step: step["siblings"]))
