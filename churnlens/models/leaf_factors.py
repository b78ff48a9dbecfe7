"""A factorization machine over one categorical field per tree, fitted by full passes over the rows.

``FMClassifier`` builds a dense gradient of all weights for every row, which costs far more than the few
weights a row touches. Here a task adds up the gradient of whole blocks of rows, leaf by leaf. Start, loss, steps
and stopping rule are those of ``FMClassifier``, and so is the fitted model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, StorageLevel
from pyspark.ml.classification import FMClassificationModel, FMClassifier
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame

# Rows whose factors a task looks up at once.
ROWS_PER_STEP = 500
# Up to so many tasks, the driver adds up their gradients itself; more are summed on the executors first.
DIRECT_TASKS = 64
# Decay of the mean gradient and of its mean square, and the least divisor of a step.
MEAN_DECAY, SQUARE_DECAY, LEAST = 0.9, 0.999, 1e-8


def _packed(offsets: np.ndarray, size: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), size):
                rows = batch.iloc[i:i + size]
                places = (np.stack(rows["leaves"].to_numpy()) + offsets).astype(np.int32)
                yield pd.DataFrame({"places": [places.tobytes()], "labels": [rows["label"].to_numpy(np.float64).tobytes()]})
    return pack


def _gradient(model: Broadcast, width: int):
    """Sums the gradient of the log loss over a task's rows: factors, linear weights, intercept, number of rows.

    The inner function uses nothing else of this module, so executors need not have the library installed.
    """
    def summed(blocks):
        weights = model.value
        linear = weights[(len(weights) - 1) // (width + 1) * width:-1]
        factors = weights[:len(linear) * width].reshape(-1, width)
        # A pair's product is half the square of the sum less the squares, and these belong to one place each.
        table = np.column_stack([factors, linear - (factors ** 2).sum(axis=1) / 2])
        total = np.zeros(len(weights) + 1)
        for all_places, all_labels in blocks:
            for i in range(0, len(all_labels), ROWS_PER_STEP):
                places, labels = all_places[i:i + ROWS_PER_STEP], all_labels[i:i + ROWS_PER_STEP]
                hot = np.zeros((len(labels), len(linear)))
                hot[np.arange(len(labels))[:, None], places] = 1
                found = hot @ table
                raw = weights[-1] + found[:, width] + (found[:, :width] ** 2).sum(axis=1) / 2
                error = 1 / (1 + np.exp(-raw)) - labels
                sums = hot.T @ np.column_stack([found[:, :width] * error[:, None], error])
                total += np.concatenate([(sums[:, :width] - factors * sums[:, width:]).ravel(), sums[:, width],
                                         [error.sum(), len(labels)]])
        yield total
    return summed


def fit_leaf_factors(rows: DataFrame, sizes: np.ndarray, fm: FMClassifier) -> FMClassificationModel:
    """The model that ``fm`` would fit on the one-hot fields of ``leaves``, with ``sizes`` places per tree.

    ``rows`` holds ``leaves`` and ``label``. Each of the full passes is one Spark job, whose result has the size of the model.
    """
    sc, fields, width, count = rows.sparkSession.sparkContext, len(sizes), fm.getFactorSize(), int(sum(sizes))
    fm._transfer_params_to_java()
    weights = np.array(list(fm._java_obj.initCoefficients(count).toArray()))
    offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    # Every pass waits for its slowest task, so all tasks get equal shares.
    tasks = sc.defaultParallelism
    blocks = (rows.select("leaves", "label").mapInPandas(_packed(offsets, ROWS_PER_STEP), "places BINARY, labels BINARY")
              .repartition(tasks).rdd
              .map(lambda r: (np.frombuffer(r.places, np.int32).reshape(-1, fields), np.frombuffer(r.labels)))
              .persist(StorageLevel.MEMORY_AND_DISK))

    depth = 1 if tasks <= DIRECT_TASKS else 2
    mean, square = np.zeros(len(weights)), np.zeros(len(weights))
    try:
        for step in range(1, fm.getMaxIter() + 1):
            shared = sc.broadcast(weights)
            total = blocks.mapPartitions(_gradient(shared, width)).treeReduce(np.add, depth)
            shared.destroy()
            slope = total[:-1] / total[-1]
            mean = MEAN_DECAY * mean + (1 - MEAN_DECAY) * slope
            square = SQUARE_DECAY * square + (1 - SQUARE_DECAY) * slope ** 2
            move = (fm.getStepSize() * (mean / (1 - MEAN_DECAY ** step))
                    / (np.sqrt(square / (1 - SQUARE_DECAY ** step)) + LEAST) + fm.getRegParam() * weights)
            weights = weights - move
            if step > 1 and np.linalg.norm(move) < fm.getTol() * max(np.linalg.norm(weights), 1.0):
                break
    finally:
        blocks.unpersist()
    factors = DenseMatrix(count, width, weights[:count * width], isTransposed=True)
    made = sc._jvm.org.apache.spark.ml.classification.FMClassificationModel(
        fm.uid, float(weights[-1]), _py2java(sc, Vectors.dense(weights[count * width:-1])), _py2java(sc, factors))
    return fm._copyValues(FMClassificationModel(made))
