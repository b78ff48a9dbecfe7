"""Hybrid networks on tabular features, raw daily sequences and sequence summaries.

One multilayer perceptron reads, side by side, the filled feature blocks, the two
daily channels of the window (masked days are 0) and their fixed convolution and
decayed-state summaries. Inputs are standardised with means and deviations of the
training rows only (the scaler is part of the fitted pipeline). Two training presets
stand for two ways of training the same kind of network: plain gradient descent and a
quasi-Newton solver. MLlib's perceptron has sigmoid hidden layers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.models.gbdt import labelled
from churnlens.models.perceptrons import fit_by_descent

SEQUENCE_COLUMNS = ("seq_events", "seq_value_sum")


@dataclass(frozen=True)
class NetPreset:
    solver: str
    max_iter: int
    step_size: float
    hidden: tuple[int, ...] = (32, 16)
    seed: int = 11


# Iteration counts are chosen on the validation cutoff: the quasi-Newton solver
# overfits the training cutoffs well before 150 iterations.
PRESETS = {
    "gd": NetPreset(solver="gd", max_iter=400, step_size=0.5),
    "lbfgs": NetPreset(solver="l-bfgs", max_iter=40, step_size=0.03),
}


def net_inputs(table: DataFrame, sequences: DataFrame, summaries: DataFrame) -> DataFrame:
    """Feature rows joined with their sequences (as vectors) and summaries by sample."""
    seq = sequences.select("user_id", "cutoff", *[array_to_vector(F.col(c)).alias(f"_{c}_vec")
                                                  for c in SEQUENCE_COLUMNS])
    return table.join(seq, ["user_id", "cutoff"]).join(summaries, ["user_id", "cutoff"])


def hybrid_net_pipeline(numeric: Sequence[str], summary_cols: Sequence[str], preset: str,
                        window: int = 14) -> Pipeline:
    """Assemble all inputs, standardise them, then the perceptron of the preset."""
    p = PRESETS[preset]
    inputs = list(numeric) + [f"_{c}_vec" for c in SEQUENCE_COLUMNS] + list(summary_cols)
    width = len(numeric) + len(summary_cols) + len(SEQUENCE_COLUMNS) * window
    assembler = VectorAssembler(inputCols=inputs, outputCol="_raw_features")
    scaler = StandardScaler(inputCol="_raw_features", outputCol="features", withMean=True, withStd=True)
    mlp = MultilayerPerceptronClassifier(labelCol="label", featuresCol="features", solver=p.solver,
                                         maxIter=p.max_iter, stepSize=p.step_size, seed=p.seed,
                                         layers=[width, *p.hidden, 2])
    return Pipeline(stages=[assembler, scaler, mlp])


def fit_hybrid_net(train: DataFrame, numeric: Sequence[str], summary_cols: Sequence[str],
                   preset: str = "gd", window: int = 14) -> PipelineModel:
    """Fit scaler and network on the labelled training rows."""
    rows, pipeline = labelled(train), hybrid_net_pipeline(numeric, summary_cols, preset, window)
    *prepare, mlp = pipeline.getStages()
    if mlp.getSolver() != "gd":
        return pipeline.fit(rows)
    ready = Pipeline(stages=prepare).fit(rows)
    return PipelineModel([*ready.stages, fit_by_descent(ready.transform(rows), mlp)])
