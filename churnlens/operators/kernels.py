"""Daily sequences described by many random convolution filters.

Each filter has five random weights, a bias and a spacing between the days it looks at. What is kept of it
is the share of places where its output is positive and its largest output. Together the filters catch
shapes that a few hand-made ones miss. Their weights come from hashes, so all runs and rows use the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.config import WINDOW

KERNELS = 200
TAPS = 5


def _share(kernel: int, part: int) -> float:
    return int(hashlib.md5(f"kernel:{kernel}:{part}".encode()).hexdigest()[:8], 16) / 2 ** 32


def kernel_matrix(kernels: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of every filter at every place, the biases, and where each filter's places start.

    Rows are the days of the event counts, then those of the values, so one product gives all outputs.
    """
    columns, biases, starts = [], [], []
    for j in range(1, kernels + 1):
        weights = np.array([_share(j, i) for i in range(1, TAPS + 1)])
        spacing, first = 1 + j % 3, 0 if j % 2 else window
        starts.append(len(columns))
        for t in range(window - (TAPS - 1) * spacing):
            column = np.zeros(2 * window)
            column[first + t + spacing * np.arange(TAPS)] = weights - weights.mean()
            columns.append(column)
            biases.append(_share(j, 0) - 0.5)
    return np.array(columns).T, np.array(biases), np.array(starts)


def random_kernel_features(sequences: DataFrame, kernels: int = KERNELS, window: int = WINDOW) -> DataFrame:
    """(user_id, cutoff, positive_share, peak) of each row of ``activity_sequences``; one entry per filter."""
    matrix, bias, starts = kernel_matrix(kernels, window)
    places = np.diff(np.append(starts, len(bias)))

    def lists(values: np.ndarray) -> pa.Array:
        ends = np.arange(len(values) + 1, dtype=np.int32) * kernels
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for days in batches:
            x = np.log1p(days.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2 * window))
            out = x @ matrix + bias
            yield pa.StructArray.from_arrays([lists(np.add.reduceat(out > 0, starts, axis=1, dtype=float) / places),
                                              lists(np.maximum.reduceat(out, starts, axis=1))], ["positive_share", "peak"])

    outputs = F.arrow_udf(run, "positive_share array<double>, peak array<double>")
    return sequences.select("user_id", "cutoff", outputs(F.concat("seq_events", "seq_value_sum")).alias("k")).select(
        "user_id", "cutoff", "k.*")
