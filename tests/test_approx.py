"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect
import os
from collections import defaultdict

import pytest

from churnlens.operators.align import DAILY_ACTIVITY_SQL
from churnlens.operators.features import FILLED_FEATURE_TABLE_SQL, numeric_feature_columns
from churnlens.operators.reports import ACTIVE_USERS_PER_DAY_SQL
from churnlens.plans import runs
from tests.support import data_root, duck_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def _rank_ok(values: list[float], edge: float, target: float, slack: float) -> bool:
    """Some rank held by ``edge`` in sorted ``values`` lies within ``slack`` of ``target``.

    Values and edge are compared at 9 decimals: engines may differ in the last bit of a
    computed double such as a standard deviation.
    """
    values = [round(v, 9) for v in values]
    edge = round(edge, 9)
    lo = bisect.bisect_left(values, edge) + 1
    hi = bisect.bisect_right(values, edge)
    if hi < lo:  # edge is not a value; it sits between ranks lo-1 and lo
        hi = lo - 1
        lo = hi
    return lo - slack <= target <= hi + slack


def test_daily_active_users_estimate_within_five_percent(spark, folder):
    cols, rows = duck_rows(ACTIVE_USERS_PER_DAY_SQL, folder)
    exact = {r[cols.index("day")]: r[cols.index("active_users")] for r in rows}
    est = {r.day: r.active_users_est for r in runs.approx_daily_active_users(spark, folder).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_event_percentiles_within_rank_error(spark, folder):
    cols, rows = duck_rows(DAILY_ACTIVITY_SQL, folder)
    per_day = defaultdict(list)
    for r in rows:
        per_day[r[cols.index("day")]].append(float(r[cols.index("events")]))
    got = runs.approx_event_percentiles(spark, folder).collect()
    assert {r.day for r in got} == set(per_day)
    for r in got:
        values = sorted(per_day[r.day])
        n = len(values)
        assert r.users == n
        for q, edge in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, edge, q * n, 0.01 * n + 1), (r.day, q)


def test_feature_bins_within_rank_error(spark, folder):
    cols, rows = duck_rows(FILLED_FEATURE_TABLE_SQL, folder)
    train = [r for r in rows if r[cols.index("cutoff")] in (14, 15, 16) and r[cols.index("label")] is not None]
    got = runs.feature_quantile_bins(spark, folder).collect()
    by_feature = defaultdict(dict)
    for r in got:
        by_feature[r.feature][r.q] = r.edge
    features = [c for c in cols if c.startswith(("all_", "post_", "reg_")) and c != "reg_day"]
    assert set(by_feature) == set(features)
    for f in features:
        values = sorted(float(r[cols.index(f)]) for r in train)
        n = len(values)
        edges = [by_feature[f][q] for q in range(1, 64)]
        assert edges == sorted(edges), f
        for q, edge in enumerate(edges, start=1):
            assert _rank_ok(values, edge, q * n / 64, 0.001 * n + 1), (f, q)


def test_numeric_feature_columns_are_the_three_blocks(spark):
    folder = os.path.join(data_root(), "sf0.001")
    cols = numeric_feature_columns(runs.feature_table(spark, folder))
    assert cols and all(c.startswith(("all_", "post_", "reg_")) for c in cols)
    assert "reg_day" not in cols


def test_feature_drift_matches_brute_force(spark):
    import math

    from churnlens.operators.reports import feature_drift

    # Made-up feature rows: all_a moves up by 5 at the scoring cutoff, reg_b does not move.
    rows = [(i, 14, i % 2, float(i % 20), float(i % 7)) for i in range(200)]
    rows += [(1000 + i, 30, None, float(i % 20 + 5), float(i % 7)) for i in range(100)]
    rows += [(2000 + i, 23, 1, 99.0, 99.0) for i in range(10)]  # neither side: ignored
    table = spark.createDataFrame(rows, "user_id BIGINT, cutoff INT, label INT, all_a DOUBLE, reg_b DOUBLE")
    got = {r.feature: r for r in feature_drift(table).collect()}
    assert set(got) == {"all_a", "reg_b"}
    for name, idx in (("all_a", 3), ("reg_b", 4)):
        edges = got[name].edges
        train = [r[idx] for r in rows if r[1] == 14]
        scoring = [r[idx] for r in rows if r[1] == 30]

        def shares(values):
            counts = [0] * (len(edges) + 1)
            for v in values:
                counts[sum(e < v for e in edges)] += 1
            return [c / len(values) for c in counts]

        t, s = shares(train), shares(scoring)
        expected = sum((max(b, 1e-4) - max(a, 1e-4)) * math.log(max(b, 1e-4) / max(a, 1e-4)) for a, b in zip(t, s))
        assert got[name].psi == pytest.approx(expected, rel=1e-9, abs=1e-12)
        assert got[name].train_rows == 200 and got[name].scoring_rows == 100
    assert got["all_a"].shifted and not got["reg_b"].shifted
