"""Boosted trees that each see their own share of rows and columns.

``GBTClassifier`` draws columns anew at every node, so each tree may still read all of them. Here
every boosting round draws its columns once and fits one regression tree on them, which makes the
trees more different and lets weaker columns speak. The result is an ordinary
``GBTClassificationModel`` inside a ``PipelineModel``, so it scores, saves and loads like any other.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.models.gbdt import CATEGORY_COLUMNS, GbdtParams, feature_stages, labelled, room_for_categories
from churnlens.session import cut_lineage

ROW_SHARE, COLUMN_SHARE = 0.8, 0.6
PARAMS = GbdtParams(max_iter=30, step_size=0.15)
# Rounds between checkpoints of the running scores, which keep the plan short.
ROUNDS_PER_CHECKPOINT = 10


def columns_of_tree(columns: int, share: float, seed: int, number: int) -> list[int]:
    """The places of the columns that tree ``number`` may read: ``share`` of them, at least one."""
    return sorted(random.Random(f"{seed}:{number}").sample(range(columns), max(1, round(share * columns))))


def _fit_tree(rows: DataFrame, allowed: Sequence[int], params: GbdtParams) -> DecisionTreeRegressionModel:
    """One tree on column ``target``; the columns not allowed read 0 in every row, so no split uses them."""
    kind = rows.schema["features"].metadata
    size = kind["ml_attr"]["num_attrs"]
    mask = ElementwiseProduct(inputCol="features", outputCol="_masked",
                              scalingVec=Vectors.dense([float(i in set(allowed)) for i in range(size)]))
    # The product forgets which columns are categories.
    seen = mask.transform(rows).withColumn("features", F.col("_masked").alias("features", metadata=kind))
    return DecisionTreeRegressor(labelCol="target", maxDepth=params.max_depth, maxBins=params.max_bins,
                                 seed=params.seed).fit(seen.select("features", "target"))


def _boosted(sc: SparkContext, trees: Sequence[DecisionTreeRegressionModel], weights: Sequence[float]) -> GBTClassificationModel:
    """Fitted trees as one of the library's boosted classifiers."""
    jvm, gateway = sc._jvm, sc._gateway
    ml = jvm.org.apache.spark.ml
    members = gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(trees))
    factors = gateway.new_array(jvm.double, len(trees))
    for i, (tree, weight) in enumerate(zip(trees, weights)):
        members[i], factors[i] = tree._java_obj, float(weight)
    columns = trees[0].numFeatures
    return GBTClassificationModel(ml.classification.GBTClassificationModel(
        ml.util.Identifiable.randomUID("column_boosting"), members, factors, columns, 2))


def fit_column_boosting(train: DataFrame, numeric: Sequence[str], categories: Sequence[str] = CATEGORY_COLUMNS,
                        params: GbdtParams = PARAMS, row_share: float = ROW_SHARE,
                        column_share: float = COLUMN_SHARE, key: Sequence[str] = ("user_id", "cutoff")) -> PipelineModel:
    """Fit on the labelled rows of ``train``.

    Each round fits a tree to the gradient of the log loss on the rows that a hash of ``key`` and the
    round picks. The first tree counts whole and the others by ``params.step_size``.
    """
    rows = labelled(train)
    params = room_for_categories(rows, categories, params)
    stages = feature_stages(numeric, categories).fit(rows).stages
    ready = PipelineModel(stages).transform(rows).select("features", "label", F.xxhash64(*key).alias("row"))
    size = ready.schema["features"].metadata["ml_attr"]["num_attrs"]
    state, trees, weights = cut_lineage(ready.withColumn("margin", F.lit(0.0))), [], []
    sign = 2 * F.col("label") - 1
    for number in range(params.max_iter):
        drawn = F.pmod(F.xxhash64("row", F.lit(number)), F.lit(1_000_000)) < int(row_share * 1_000_000)
        gradient = 4 * sign / (1 + F.exp(2 * sign * F.col("margin")))
        tree = _fit_tree(state.where(drawn).withColumn("target", gradient),
                         columns_of_tree(size, column_share, params.seed, number), params)
        trees.append(tree)
        weights.append(params.step_size if number else 1 / 2)
        if number + 1 < params.max_iter:
            scored = tree.transform(state)
            state = scored.select("features", "label", "row", (F.col("margin") + weights[-1] * F.col("prediction")).alias("margin"))
            if number % ROUNDS_PER_CHECKPOINT == ROUNDS_PER_CHECKPOINT - 1:
                state = cut_lineage(state)
    return PipelineModel([*stages, _boosted(train.sparkSession.sparkContext, trees, weights)])
