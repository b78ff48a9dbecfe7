"""Boosted-tree classifiers on the feature table, and scoring with any fitted model.

Features are the filled numeric blocks plus user attributes as categories (indexed
with NULL and unseen values in a bucket of their own). ``user_id``, ``cutoff`` and
``reg_day`` are never inputs. Training on executors: each boosting round aggregates
split statistics over the partitions; only the trees come back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORY_COLUMNS = ("segment", "nation")


@dataclass(frozen=True)
class GbdtParams:
    """Boosting settings; defaults favour many shallow trees with a small step."""

    max_iter: int = 40
    max_depth: int = 4
    step_size: float = 0.1
    max_bins: int = 64
    seed: int = 7


def feature_stages(numeric: Sequence[str], categories: Sequence[str] = CATEGORY_COLUMNS) -> Pipeline:
    """Index categories and assemble one vector."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"_{c}_index", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in categories]
    return Pipeline(stages=[*indexers, VectorAssembler(
        inputCols=list(numeric) + [f"_{c}_index" for c in categories], outputCol="features")])


def gbdt_pipeline(numeric: Sequence[str], categories: Sequence[str] = CATEGORY_COLUMNS,
                  params: GbdtParams = GbdtParams(), leaf_col: str | None = None) -> Pipeline:
    """Index categories, assemble one vector, boost trees."""
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=params.max_iter,
                        maxDepth=params.max_depth, stepSize=params.step_size, maxBins=params.max_bins,
                        seed=params.seed)
    if leaf_col:
        gbt = gbt.setLeafCol(leaf_col)
    return Pipeline(stages=[*feature_stages(numeric, categories).getStages(), gbt])


def labelled(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))


def room_for_categories(rows: DataFrame, categories: Sequence[str], params: GbdtParams) -> GbdtParams:
    """``params`` with a bin for every category value, one for NULL and one for new values."""
    if not categories:
        return params
    most = max(rows.agg(*[F.count_distinct(c) for c in categories]).first())
    return replace(params, max_bins=max(params.max_bins, most + 2))


def fit_gbdt(train: DataFrame, numeric: Sequence[str], categories: Sequence[str] = CATEGORY_COLUMNS,
             params: GbdtParams = GbdtParams()) -> PipelineModel:
    """Fit on the labelled rows of ``train``."""
    rows = labelled(train)
    return gbdt_pipeline(numeric, categories, room_for_categories(rows, categories, params)).fit(rows)


def positive_probability(scored: DataFrame, column: str = "probability"):
    return vector_to_array(F.col(column))[1]


def score_users(model: Transformer, rows: DataFrame, name: str) -> DataFrame:
    """(user_id, cutoff, model, score): the model's probability of label 1 per row."""
    scored = model.transform(rows)
    return scored.select("user_id", "cutoff", F.lit(name).alias("model"),
                         positive_probability(scored).alias("score"))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
