"""Which inputs a fitted boosted-tree model relies on, by the AUC it loses when one is shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.sizing import broadcast_if_small
from churnlens.models.gbdt import CATEGORY_COLUMNS, positive_probability
from churnlens.operators.evaluation import offline_metrics
from churnlens.session import cut_lineage

# Rows that exchange values with each other in one task.
ROWS_PER_GROUP = 50_000


def with_donors(rows: DataFrame, repeats: int, rows_per_group: int = ROWS_PER_GROUP) -> DataFrame:
    """``rows`` once per repeat, each with the ``inputs`` of another row as ``donor``.

    Every row gives its inputs exactly once per repeat. Rows are dealt anew into random groups in each
    repeat and pass their inputs on in random order, so no task orders the whole table.
    """
    groups = max(1, math.ceil(rows.count() / rows_per_group))
    dealt = (rows.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
             .withColumn("_order", F.xxhash64("repeat", "user_id", "cutoff"))
             .withColumn("_group", F.pmod(F.xxhash64("_order"), F.lit(groups))))
    circle = Window.partitionBy("repeat", "_group").orderBy("_order", "user_id", "cutoff")
    start = F.first("inputs").over(circle.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return dealt.withColumn("donor", F.coalesce(F.lead("inputs").over(circle), start)).drop("_order", "_group")


def feature_importance(model: PipelineModel, rows: DataFrame, numeric: Sequence[str],
                       categories: Sequence[str] = CATEGORY_COLUMNS, repeats: int = 5) -> DataFrame:
    """(``feature``, ``auc``, ``shuffled_auc``, ``loss``, ``rank``), the input that the model needs most first.

    ``model`` comes from ``fit_gbdt`` with these inputs, and ``rows`` are samples with labels. One input at a
    time takes the values of other rows while the rest stays; ``shuffled_auc`` is the mean over the repeats.
    Inputs that no tree splits on are not scored again, their loss is 0. Without samples of both classes
    the AUCs and losses are NULL.
    """
    *prepare, trees = model.stages
    names = [*numeric, *categories]
    rows = rows.filter(F.col("label").isNotNull())
    assembled = cut_lineage(PipelineModel(prepare).transform(rows).select(
        "user_id", "cutoff", "label", vector_to_array("features").alias("inputs")))
    used = [i for i, weight in enumerate(trees.featureImportances.toArray()) if weight > 0]
    whole = assembled.select("label", F.lit(-1).alias("input"), F.lit(0).alias("repeat"), F.col("inputs").alias("values"))
    one_input = F.explode(F.array(*[F.lit(i) for i in used]).cast("array<int>")).alias("input")
    mixed = with_donors(assembled, repeats).select("label", "repeat", "inputs", "donor", one_input).select(
        "label", "input", "repeat",
        F.transform("inputs", lambda v, i: F.when(i == F.col("input"), F.get("donor", i)).otherwise(v)).alias("values"))
    scored = trees.transform(whole.unionByName(mixed).withColumn("features", array_to_vector("values")))
    metrics = cut_lineage(offline_metrics(scored.select("input", "repeat", "label", positive_probability(scored).alias("score")),
                                          by=["input", "repeat"]))
    base = metrics.filter("input = -1").agg(F.first("auc").alias("auc"))
    lost = (metrics.filter("input >= 0").crossJoin(F.broadcast(base.withColumnRenamed("auc", "_whole")))
            .groupBy("input").agg(F.avg(F.col("_whole") - F.col("auc")).alias("_lost")))
    listed = rows.sparkSession.range(1).select(F.posexplode(F.array(*map(F.lit, names))).alias("input", "feature"))
    table = (listed.crossJoin(F.broadcast(base)).join(broadcast_if_small(lost), "input", "left")
             .withColumn("shuffled_auc", F.col("auc") - F.coalesce("_lost", F.lit(0.0)))
             .withColumn("loss", F.col("auc") - F.col("shuffled_auc")))
    order = Window.orderBy(F.desc_nulls_last("loss"), "feature")  # one row per input
    return table.select("feature", "auc", "shuffled_auc", "loss", F.row_number().over(order).cast("int").alias("rank"))
