"""Physical plans stay distributed: no cartesian products, no Python UDFs, pushed filters."""

from __future__ import annotations

import os
from churnlens.plans import runs
from churnlens.sources import ingest
from churnlens.sources.tables import RawLogs
from tests.support import data_root


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_feature_plans_have_no_cartesian_product_or_python_udf(spark):
    folder = os.path.join(data_root(), "sf0.001")
    for fn in (runs.feature_table, runs.window_features, runs.activity_sequences, runs.sequence_features,
               runs.recent_features, runs.encode_categories, runs.single_day_samples):
        plan = _plan(fn(spark, folder))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, fn.__name__
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan, fn.__name__


def test_ingest_pushes_time_filters_into_the_scan(spark):
    logs = RawLogs.read(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(ingest.ingest_activity_log(logs.launches, logs.uploads, logs.video_actions))
    assert "GreaterThanOrEqual(launch_ts" in plan and "LessThan(upload_ts" in plan
    assert "ReadSchema: struct<user_id:bigint,launch_ts:timestamp_ntz>" in plan
    # Re-deliveries are combined per action before the shuffle (a partial aggregation),
    # never gathered into one task by a window.
    assert "Window" not in plan
    assert "partial_min" in plan


def test_redeliveries_are_found_in_two_scans_at_most(spark):
    logs = RawLogs.read(spark, os.path.join(data_root(), "sf0.001"))
    flagged = ingest.flag_redeliveries(logs.video_actions)
    flagged.collect()
    plan = _plan(flagged).split("== Initial Plan ==")[0]
    shuffled_scans = plan.split("\n\n")[0].count("Scan parquet")
    assert shuffled_scans - plan.split("\n\n")[0].count("ReusedExchange") <= 2
    assert "author_id" not in plan and "page" not in plan


def test_scans_read_only_needed_columns(spark):
    folder = os.path.join(data_root(), "sf0.001")
    plan = _plan(runs.daily_activity(spark, folder))
    assert "caption" not in plan and "tags" not in plan and "app_version" not in plan
