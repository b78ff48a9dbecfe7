"""The perceptron fitted from blocks of rows is the one that the plain learner fits."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from churnlens.models import nets
from churnlens.models.perceptrons import fit_by_descent


def test_descent_gives_the_weights_of_the_plain_learner(spark):
    values = np.random.default_rng(3).normal(size=(2500, 5))
    rows = spark.createDataFrame([(float(v[0] * v[1] > v[2]), Vectors.dense(v)) for v in values], ["label", "features"]).repartition(2).persist()
    mlp = MultilayerPerceptronClassifier(solver="gd", maxIter=60, stepSize=0.5, seed=11, layers=[5, 6, 4, 2])
    # Neither partition fills its last stack of 128 rows, and Arrow batches end within stacks.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    try:
        plain, model = mlp.fit(rows), fit_by_descent(rows, mlp)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert np.allclose(model.weights.toArray(), plain.weights.toArray(), rtol=0, atol=1e-4)
    start = mlp.copy({mlp.maxIter: 1}).fit(rows).weights.toArray()
    assert np.abs(model.weights.toArray() - start).max() > 0.05


def test_gradient_descent_preset_never_runs_the_plain_passes(spark, monkeypatch):
    passes, plain = [], MultilayerPerceptronClassifier._fit
    monkeypatch.setattr(MultilayerPerceptronClassifier, "_fit",
                        lambda self, rows: passes.append(self.getMaxIter()) or plain(self, rows))
    monkeypatch.setitem(nets.PRESETS, "gd", replace(nets.PRESETS["gd"], max_iter=5))
    rows = spark.createDataFrame([(i % 2, float(i % 7), Vectors.dense(i % 3, i % 5)) for i in range(100)], ["label", "a", "days"])
    rows = rows.withColumns({"s": F.col("a") % 4, **{f"_{c}_vec": F.col("days") for c in nets.SEQUENCE_COLUMNS}})
    model = nets.fit_hybrid_net(rows, ["a"], ["s"], "gd", window=2)
    assert set(passes) == {0}
    assert model.transform(rows).select("probability").count() == 100
