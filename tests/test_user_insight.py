"""Silence, intervals, calibration, rolling counts, random filters and per-tree columns against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.models import calibration, column_boosting, gbdt
from churnlens.operators import evaluation, kernels, rolling, survival
from churnlens.operators.align import DAILY_ACTIVITY_SQL
from churnlens.operators.features import numeric_feature_columns
from churnlens.plans import runs
from tests.support import assert_same_rows, duck_rows, scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silence_counts_unfinished_weeks(spark, scale):
    assert_same_rows(runs.hazard_by_day(spark, scale_dir(scale)), survival.SILENCE_BY_TENURE_SQL, scale_dir(scale))


def test_silence_of_three_made_up_users(spark):
    # Made up: one returns on the second day, one registers near the end, one on the last day and is never followed.
    users = spark.createDataFrame([(1, 10), (2, 28), (3, 30)], "user_id bigint, reg_day int")
    daily = spark.createDataFrame([(1, 10), (1, 12), (2, 28), (3, 30)], "user_id bigint, day int")
    found = {(r.tenure, r.step): (r.at_risk, r.returned, r.silent) for r in survival.hazard_by_day(users, daily, max_tenure=1).collect()}
    assert found == {(1, 1): (2, 0, 1.0), (1, 2): (2, 1, 0.5)}


def weight(user, resample):
    x = int(hashlib.md5(f"boot:{resample}:{user}".encode()).hexdigest()[:8], 16) / 2 ** 32
    n, total = 0, math.exp(-1)
    while x >= total:
        n += 1
        total += math.exp(-1) / math.factorial(n)
    return n


def plain_auc(rows):
    good, bad = ([(s, w) for s, y, w in rows if y == k] for k in (1, 0))
    pairs = sum(w * v * (1 if s > t else 0.5 if s == t else 0) for s, w in good for t, v in bad)
    return pairs / (sum(w for _, w in good) * sum(v for _, v in bad))


def test_calibration_helps_users_it_has_not_seen_and_keeps_their_order(spark):
    rng = random.Random(8)
    # Made up: a model that says too much at both ends, and one without labelled rows.
    rows = [(i, "bold", x, int(rng.random() < 0.3 + 0.3 * x)) for i in range(6000) for x in [round(rng.random(), 3)]]
    df = spark.createDataFrame([*rows, (-1, "new", 0.7, None)], "user_id bigint, model string, score double, label int")
    curves = calibration.fit_curves(df.where("user_id % 2 = 0"))
    done = calibration.calibrate(df, curves).collect()
    assert [r.calibrated for r in done if r.model == "new"] == [0.7]

    def error(rows, column):
        bins = defaultdict(list)
        for r in rows:
            bins[int(r.score * 10)].append((r[column], r.label))
        return sum(abs(sum(p - y for p, y in b)) for b in bins.values()) / len(rows)

    unseen = [r for r in done if r.model == "bold" and r.user_id % 2]
    assert error(unseen, "calibrated") < 0.5 * error(unseen, "score")
    bold = sorted((r for r in done if r.model == "bold"), key=lambda r: r.score)
    assert all(a.calibrated <= b.calibrated + 1e-12 for a, b in zip(bold, bold[1:]))
    seen = [r for r in bold if r.user_id % 2 == 0]
    assert sum(r.calibrated - r.label for r in seen) == pytest.approx(0, abs=1e-6)


def test_rolling_counts_are_close_and_days_may_come_one_by_one(spark):
    cols, rows = duck_rows(DAILY_ACTIVITY_SQL, scale_dir("sf0.01"))
    days = defaultdict(set)
    for r in rows:
        days[r[cols.index("day")]].add(r[cols.index("user_id")])

    def users(first, last):
        return set().union(*(days[d] for d in range(first, last + 1)))

    for r in runs.rolling_active_users(spark, scale_dir("sf0.01")).collect():
        week, before = users(r.day - 6, r.day), users(r.day - 13, r.day - 7)
        assert abs(r.active_7 - len(week)) <= 0.05 * len(week)
        assert abs(r.active_30 - len(users(r.day - 29, r.day))) <= 0.05 * len(users(r.day - 29, r.day))
        assert abs(r.returned_7 - len(week & before)) <= 0.05 * len(week | before)
    # Made up: days in any order, one of them in two parts, with repeated rows.
    sketches = rolling.ActiveUserSketches(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sketches")
    for part in ([(1, 9), (2, 9)], [(1, 2), (1, 2)], [(2, 9), (3, 9)]):
        sketches.add(spark.createDataFrame(part, "user_id bigint, day int"))
    found = {r.day: (r.active_7, r.active_30, r.returned_7) for r in sketches.report(10).collect()}
    assert found[1] == (0, 0, 0) and found[2] == (1, 1, 0) and found[9] == (3, 3, 1) and found[10] == (3, 3, 1)


def test_random_filters_match_a_plain_loop(spark):
    def h(j, i):
        return int(hashlib.md5(f"kernel:{j}:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32

    rng = random.Random(2)
    rows = [(n, [float(rng.choice([0, 0, 1, 7])) for _ in range(14)], [rng.random() * 50 for _ in range(14)]) for n in range(5)]
    rows.append((5, [0.0] * 14, [0.0] * 14))
    df = spark.createDataFrame(rows, "user_id bigint, seq_events array<double>, seq_value_sum array<double>").withColumn("cutoff", F.lit(9))
    found = {r.user_id: r for r in kernels.random_kernel_features(df, kernels=30).collect()}
    for n, events, values in rows:
        for j in range(1, 31):
            x, w, d = [math.log(1 + v) for v in (events if j % 2 else values)], [h(j, i) for i in range(1, 6)], 1 + j % 3
            y = [h(j, 0) - 0.5 + sum((w[i] - sum(w) / 5) * x[t + i * d] for i in range(5)) for t in range(14 - 4 * d)]
            assert found[n].peak[j - 1] == pytest.approx(max(y), abs=1e-12)
            assert found[n].positive_share[j - 1] == pytest.approx(sum(v > 0 for v in y) / len(y))
    assert np.isfinite(found[5].peak).all()


def test_each_tree_reads_its_own_share_of_columns(spark):
    table = runs.feature_table(spark, scale_dir("sf0.01")).cache()
    columns = numeric_feature_columns(table)
    params = gbdt.GbdtParams(max_iter=12, step_size=0.3)
    model = column_boosting.fit_column_boosting(table.filter("split = 'train'"), columns, params=params, column_share=0.3)
    size = len(columns) + 2
    used = [set(map(int, re.findall(r"feature (\d+)", t.toDebugString))) for t in model.stages[-1].trees]
    allowed = [column_boosting.columns_of_tree(size, 0.3, params.seed, n) for n in range(12)]
    assert all(u and u <= set(a) and len(a) == round(0.3 * size) for u, a in zip(used, allowed))
    assert len(set().union(*used)) > 0.3 * size
    rows = table.filter("cutoff = 23")
    scored = gbdt.score_users(model, rows, "m").join(rows.select("user_id", "label"), "user_id")
    assert evaluation.offline_metrics(scored).first().auc > 0.8
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    gbdt.save_model(model, path)
    again = {r.user_id: r.score for r in gbdt.score_users(gbdt.load_model(path), rows, "m").collect()}
    assert again == {r.user_id: r.score for r in scored.collect()}
