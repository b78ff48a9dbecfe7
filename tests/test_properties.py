"""Leakage and invariance properties of samples, labels and features."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnlens.functions.ranking import global_rank
from churnlens.config import EVENT_TYPES
from churnlens.operators import features, samples
from churnlens.operators.align import daily_activity
from tests import golden

CUTOFF = 20


def _features(spark, acts):
    users = golden.users(spark)
    activity = spark.createDataFrame(acts, "user_id BIGINT, day INT, event_type STRING, value INT").selectExpr(
        "user_id", "day", "event_type", "CAST(value AS DECIMAL(18,2)) AS value")
    daily = daily_activity(activity, users)
    smp = samples.sliding_samples(users, (CUTOFF,))
    out = features.sample_blocks(smp, daily, registration=True)
    return {r["user_id"]: r.asDict() for r in out.collect()}


activity_rows = st.lists(
    st.tuples(st.sampled_from(sorted(golden.USERS)), st.integers(1, 30), st.sampled_from(EVENT_TYPES),
              st.integers(0, 50)),
    min_size=1, max_size=25)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=activity_rows, later=activity_rows)
def test_rows_after_the_cutoff_never_change_features(spark, base, later):
    before = [r for r in base if r[1] <= CUTOFF]
    after = [r for r in later if r[1] > CUTOFF]
    assert _features(spark, before) == _features(spark, before + after)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base=activity_rows, extra=st.lists(st.sampled_from(EVENT_TYPES), min_size=1, max_size=5))
def test_registration_day_rows_never_change_post_features(spark, base, extra):
    on_reg = [(uid, reg, t, 1) for uid, reg in golden.USERS.items() for t in extra if reg <= CUTOFF]
    a, b = _features(spark, base), _features(spark, base + on_reg)
    for uid in a:
        assert {k: v for k, v in a[uid].items() if k.startswith("post_")} == \
               {k: v for k, v in b[uid].items() if k.startswith("post_")}


def test_all_events_split_into_registration_and_later(spark):
    rows = _features(spark, [(uid, day, "play", 0) for uid in golden.USERS for day in range(1, 31, 3)])
    for r in rows.values():
        if r["reg_day"] > CUTOFF - 14:
            assert r["all_events"] == r["post_events"] + r["reg_events"]


def test_partitioning_changes_nothing(spark):
    users = golden.users(spark)
    activity = golden.activity(spark)
    smp = samples.sliding_samples(users)
    one = features.feature_table(smp, daily_activity(activity.coalesce(1), users), users)
    many = features.feature_table(smp, daily_activity(activity.repartition(7), users.repartition(3)), users)
    assert sorted(one.collect()) == sorted(many.collect())


def test_labels_never_read_before_or_on_the_cutoff(spark):
    users = golden.users(spark)
    acts = [(uid, CUTOFF, "play", 0) for uid in golden.USERS]
    activity = spark.createDataFrame(acts, "user_id BIGINT, day INT, event_type STRING, value INT").selectExpr(
        "user_id", "day", "event_type", "CAST(value AS DECIMAL(18,2)) AS value")
    daily = daily_activity(activity, users)
    smp = samples.sliding_samples(users, (CUTOFF,))
    labels = samples.label_active(smp, daily).filter(F.col("label") == 1)
    # Only users registered after the cutoff's day could show activity later; none do here.
    assert labels.count() == 0


def test_ranks_are_consecutive_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(20_000).withColumn("x", F.xxhash64("id"))
        ranks = sorted(r.n for r in global_rank(rows, [F.col("x")], "n").collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert ranks == list(range(1, 20_001))
