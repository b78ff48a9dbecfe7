"""Perceptrons fitted by plain gradient descent, from blocks of rows.

``MultilayerPerceptronClassifier`` multiplies small blocks in double precision, which is slow over the hundreds
of passes that gradient descent takes. Here the rows are packed once, in single precision and in equal shares for all
tasks, and a pass multiplies larger blocks. Start, loss, steps and stopping rule are those of the plain learner.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

# Stacks of rows that a task multiplies at once.
STACKS_PER_BLOCK = 8
# Up to so many tasks, the driver adds up their gradients itself; more are summed on the executors first.
DIRECT_TASKS = 64


def _packed(stack: int, size: int):
    """Blocks of up to ``size`` rows: whole stacks of ``stack`` rows, and one smaller stack of what is left of a partition."""
    def block(inputs: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"inputs": pa.array([inputs.tobytes()], pa.binary()),
                                           "labels": pa.array([labels.tobytes()], pa.binary())})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = labels = None
        for batch in batches:
            if batch.num_rows:
                more = [batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1),
                        batch.column(1).to_numpy(zero_copy_only=False)]
                inputs, labels = more if labels is None else (np.concatenate([inputs, more[0]]), np.concatenate([labels, more[1]]))
                whole = len(labels) // stack * stack
                for i in range(0, whole, size):
                    yield block(inputs[i:min(i + size, whole)], labels[i:min(i + size, whole)])
                inputs, labels = inputs[whole:], labels[whole:]
        if labels is not None and len(labels):
            yield block(inputs, labels)
    return pack


def _gradient(weights: np.ndarray, layers: Sequence[int], stack: int):
    """Sums the mean gradient of the log loss of each stack of a task: all weights, then the number of stacks.

    The inner function uses nothing else of this module, so executors need not have the library installed.
    """
    def summed(blocks):
        steps, at = [], 0
        for width, out in zip(layers, layers[1:]):
            end = at + width * out
            steps.append((weights[at:end].reshape(width, out), weights[end:end + out]))
            at = end + out
        total = np.zeros(len(weights) + 1)
        for inputs, labels in blocks:
            seen = [inputs]
            for factors, shift in steps[:-1]:
                seen.append((1 + np.tanh((seen[-1] @ factors + shift) / 2)) / 2)
            raw = seen[-1] @ steps[-1][0] + steps[-1][1]
            error = np.exp(raw - raw.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(labels)), labels] -= 1
            sums = [[len(labels)]]
            for (factors, _), values in zip(reversed(steps), reversed(seen)):
                sums[:0] = [(values.T @ error).ravel(), error.sum(axis=0)]
                if values is not inputs:
                    error = (error @ factors.T) * values * (1 - values)
            total += np.concatenate(sums) * (-(-len(labels) // stack) / len(labels))
        yield total
    return summed


def _without_passes(rows: DataFrame, mlp: MultilayerPerceptronClassifier, **start) -> MultilayerPerceptronClassificationModel:
    """The learner's model before its first pass: with random weights, or with those given."""
    layers = mlp.getLayers()
    classes = rows.sparkSession.createDataFrame(
        [(float(c), Vectors.dense(np.zeros(layers[0]))) for c in range(layers[-1])], [mlp.getLabelCol(), mlp.getFeaturesCol()])
    return mlp.copy().setParams(maxIter=0, **start).fit(classes)


def fit_by_descent(rows: DataFrame, mlp: MultilayerPerceptronClassifier) -> MultilayerPerceptronClassificationModel:
    """The model that ``mlp`` would fit on ``rows`` with its solver ``gd``.

    Each pass is one Spark job, whose result has the size of the model.
    """
    sc, layers = rows.sparkSession.sparkContext, mlp.getLayers()
    width, stack, tasks = layers[0], mlp.getBlockSize(), sc.defaultParallelism
    weights = _without_passes(rows, mlp).weights.toArray()
    blocks = (rows.select(vector_to_array(mlp.getFeaturesCol(), "float32"), rows[mlp.getLabelCol()].cast("int"))
              .mapInArrow(_packed(stack, stack * STACKS_PER_BLOCK), "inputs BINARY, labels BINARY").repartition(tasks).rdd
              .map(lambda r: (np.frombuffer(r.inputs, np.float32).reshape(-1, width), np.frombuffer(r.labels, np.int32)))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        for step in range(1, mlp.getMaxIter() + 1):
            total = blocks.mapPartitions(_gradient(weights.astype(np.float32), layers, stack)).treeReduce(
                np.add, 1 if tasks <= DIRECT_TASKS else 2)
            move = mlp.getStepSize() * total[:-1] / total[-1]
            weights = weights - move
            if step > 1 and np.linalg.norm(move) < mlp.getTol() * max(np.linalg.norm(weights), 1.0):
                break
    finally:
        blocks.unpersist()
    return _without_passes(rows, mlp, initialWeights=Vectors.dense(weights))
