"""Writing and resuming: round trips and idempotence."""

from __future__ import annotations

import tempfile

from churnlens.sources import sinks


def _preds(spark, rows):
    return spark.createDataFrame(rows, sinks.PREDICTION_SCHEMA)


ROWS = [(1, 30, "recency", 0.5), (2, 30, "recency", 1 / 3), (3, 30, "recency", 0.1234567890123),
        (4, 30, "recency", None)]


def test_parquet_and_csv_round_trip(spark):
    for fmt in ("parquet", "csv"):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
        back = sinks.write_predictions(_preds(spark, ROWS), folder, fmt)
        assert sorted(back.collect(), key=lambda r: r[0]) == sorted(_preds(spark, ROWS).collect(), key=lambda r: r[0])
        again = sinks.write_predictions(_preds(spark, ROWS[:2]), folder, fmt)
        assert again.count() == 2


def test_stage_store_reuses_finished_stages(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stages"
    store = sinks.StageStore(spark, folder)
    calls = []

    def build():
        calls.append(1)
        return _preds(spark, ROWS)

    store.stage("scores", build)
    store.stage("scores", build)
    assert len(calls) == 1


def test_input_fingerprint_changes_with_the_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rows"
    spark.range(5).write.parquet(folder)
    first = sinks.input_fingerprint(spark, [folder])
    assert sinks.input_fingerprint(spark, [folder]) == first
    spark.range(3).write.mode("append").parquet(folder)
    assert sinks.input_fingerprint(spark, [folder]) != first
