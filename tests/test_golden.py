"""Hand-checked values on the eight-user fixture."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.operators import evaluation, features, recent, samples, sequences
from churnlens.operators.align import align_registration, daily_activity
from tests import golden


@pytest.fixture(scope="module")
def tables(spark):
    users = golden.users(spark)
    activity = golden.activity(spark)
    daily = daily_activity(activity, users).cache()
    smp = samples.sliding_samples(users, (16, 23, 30))
    return users, activity, daily, smp


def test_aligned_log_keeps_every_fixture_row(tables):
    users, activity, _, _ = tables
    assert align_registration(activity, users).count() == 25


def test_features_and_labels(tables):
    users, _, daily, smp = tables
    blocks = features.sample_blocks(smp, daily, registration=True, horizon=7)
    got = {(r["cutoff"], r["user_id"]): (r["tenure"], r["all_events"], r["all_active_days"], r["reg_events"],
                                         r["post_events"], r["post_active_days"], r["all_recency"], r["label"])
           for r in blocks.collect()}
    assert got == golden.EXPECTED


def test_label_active_matches_feature_label(tables):
    _, _, daily, smp = tables
    labels = {(r["cutoff"], r["user_id"]): r["label"] for r in samples.label_active(smp, daily).collect()}
    assert labels == {k: v[-1] for k, v in golden.EXPECTED.items()}


def test_sequence_of_user_three(tables):
    _, _, daily, smp = tables
    row = (sequences.activity_sequences(smp, daily)
           .filter((F.col("user_id") == 3) & (F.col("cutoff") == 23)).first())
    assert row["seq_events"] == [0, 0, 2, 1, 1, 0, 0, 1, 0, 0, 0, 0, 0, 0]
    assert row["mask"] == [0, 0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1]


def test_single_day_labels(tables):
    users, _, daily, _ = tables
    single = recent.single_day_samples(users, daily)
    history = {r["user_id"]: r["labels"] for r in recent.tenure_label_history(single).collect()}
    assert history == golden.SINGLE_DAY_LABELS


def test_routing_at_scoring_cutoff(tables):
    users, _, daily, smp = tables
    table = features.feature_table(smp, daily, users)
    at30 = table.filter(F.col("cutoff") == 30)
    main = at30.select("user_id", "cutoff", "tenure", evaluation.recency_score(at30).alias("score"))
    tenure_scores = (at30.filter(F.col("tenure") <= 5)
                     .select("user_id", "cutoff", F.concat(F.lit("tenure_"), F.col("tenure")).alias("model"),
                             F.lit(0.5).alias("score")))
    routed = {r["user_id"]: r["model"] for r in recent.route_predictions(main, tenure_scores).collect()}
    assert routed == {1: "main", 2: "main", 3: "main", 4: "main", 5: "main", 6: "tenure_5", 7: "tenure_1",
                      8: "main"}


def test_recency_auc_counts_ties(tables):
    users, _, daily, smp = tables
    table = features.feature_table(smp, daily, users)
    at23 = table.filter(F.col("cutoff") == 23)
    metrics = evaluation.offline_metrics(at23.withColumn("score", evaluation.recency_score(at23))).first()
    assert metrics["samples"] == 6 and metrics["positives"] == 3
    assert metrics["auc"] == pytest.approx(7 / 9, abs=1e-6)


def test_fill_rules(tables):
    users, _, daily, smp = tables
    table = features.feature_table(smp, daily, users)
    row = table.filter((F.col("user_id") == 2) & (F.col("cutoff") == 23)).first()
    assert row["all_recency"] == 14 and row["all_gap_mean"] == 0 and row["all_daily_std"] == 0
    assert row["label"] == 0 and row["split"] == "validation"


def test_calibration_bins_match_brute_force(spark):
    # Made-up scores and labels, with edge scores 0.0, 0.1 and 1.0 and an unlabelled row.
    rows = [(1, 0.0, 0), (2, 0.05, 1), (3, 0.1, 0), (4, 0.15, 1), (5, 0.5, 1), (6, 0.99, 1), (7, 1.0, 1),
            (8, 0.7, None), (9, 0.72, 0)]
    df = spark.createDataFrame(rows, "user_id BIGINT, score DOUBLE, label INT")
    got = {r.bin: (r.samples, r.mean_score, r.positive_rate) for r in evaluation.calibration_by_score_bin(df).collect()}
    expected = {}
    for b in range(10):
        inside = [(s, y) for _, s, y in rows if y is not None and min(int(s * 10), 9) == b]
        if inside:
            expected[b] = (len(inside), sum(s for s, _ in inside) / len(inside), sum(y for _, y in inside) / len(inside))
    assert got.keys() == expected.keys()
    for b in expected:
        assert got[b][0] == expected[b][0]
        assert got[b][1] == pytest.approx(expected[b][1]) and got[b][2] == pytest.approx(expected[b][2])
