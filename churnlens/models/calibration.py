"""Scores of different models turned into comparable probabilities.

Each model gets a non-decreasing curve from its score to the observed rate of activity (isotonic
regression), so that a 0.4 means the same whichever model gave it, and no model's order changes.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import cut_lineage


def fit_curves(scored: DataFrame) -> dict[str, IsotonicRegressionModel]:
    """A curve for each ``model`` of labelled rows (model, score, label).

    Rows are counted per score first, so the fit sees each score once, weighed by its rows.
    """
    counts = cut_lineage(scored.where(F.col("label").isNotNull() & F.col("score").isNotNull()).groupBy("model", "score")
                         .agg(F.avg(F.col("label").cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("rows")))
    regression = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="rows", predictionCol="calibrated")
    return {r.model: regression.fit(counts.where(F.col("model") == r.model))
            for r in counts.select("model").distinct().collect()}


def calibrate(scored: DataFrame, curves: dict[str, IsotonicRegressionModel]) -> DataFrame:
    """``scored`` with ``calibrated``: the curve's value, linear between the fitted scores and constant beyond.

    Rows of a model without a curve keep their score.
    """
    scored = scored.drop("calibrated")
    out = scored.where(~F.coalesce(F.col("model").isin(*curves), F.lit(False))).withColumn("calibrated", F.col("score"))
    for model, curve in curves.items():
        out = out.unionByName(curve.transform(scored.where(F.col("model") == model)))
    return out
