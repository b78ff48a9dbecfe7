"""The factorization machine over tree leaves is the one that the plain learner fits."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler

from churnlens.models.leaf_factors import fit_leaf_factors


def test_block_fit_gives_the_weights_of_the_plain_learner(spark):
    rows = spark.createDataFrame(
        [([i % 4, i % 3, i * 7 % 5], float(i % 4 + i % 3 > 2)) for i in range(600)], "leaves ARRAY<INT>, label DOUBLE").repartition(3)
    wide = rows.selectExpr("label", *[f"double(leaves[{t}]) AS l{t}" for t in range(3)])
    fields = OneHotEncoder(inputCols=["l0", "l1", "l2"], outputCols=["f0", "f1", "f2"], dropLast=False, handleInvalid="keep").fit(wide)
    fm = FMClassifier(labelCol="label", featuresCol="fields", factorSize=4, stepSize=0.5, maxIter=15, regParam=0.1, seed=5)
    plain = Pipeline(stages=[fields, VectorAssembler(inputCols=["f0", "f1", "f2"], outputCol="fields"), fm]).fit(wide).stages[-1]

    model = fit_leaf_factors(rows, np.array(fields.categorySizes) + 1, fm)
    assert np.allclose(model.factors.toArray(), plain.factors.toArray(), rtol=0, atol=1e-9)
    assert np.allclose(model.linear.toArray(), plain.linear.toArray(), rtol=0, atol=1e-9)
    assert abs(model.intercept - plain.intercept) < 1e-9
    assert model.getFeaturesCol() == "fields"


def test_no_pass_makes_a_gradient_per_row(spark, monkeypatch):
    from churnlens.models import leaves

    def refused(*_):
        raise AssertionError("the plain learner was asked to fit")

    monkeypatch.setattr(FMClassifier, "_fit", refused)
    rows = spark.createDataFrame([(i, [i % 4, i % 3], i % 2) for i in range(300)], "user_id LONG, leaves ARRAY<INT>, label INT")
    assert leaves.fit_deep_fm(rows, factor_size=2, hidden=(3,)).embeddings.shape == (9, 2)
