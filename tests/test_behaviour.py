"""Frequent patterns against plain counting; behaviour types against users drawn from known chains."""

from __future__ import annotations

import itertools
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.models import behaviour
from churnlens.operators import patterns
from churnlens.operators.align import DAILY_ACTIVITY_SQL
from churnlens.plans import runs
from churnlens.sources.cohort import NEW_USER_COHORT_SQL
from tests.support import duck_rows, scale_dir


def contained(history, most):
    """All patterns of a history with at most ``most`` types."""
    found = {()}
    for day in history:
        sets = [s for n in range(1, most + 1) for s in itertools.combinations(sorted(day), n)]
        found |= {(*p, s) for p in found for s in sets if sum(map(len, p)) + len(s) <= most}
    return found - {()}


def counted(rows, share, most):
    total, good = len(rows), sum(y for _, y in rows)
    every, stayed = Counter(), Counter()
    for history, label in rows:
        held = contained(history, most)
        every.update(held)
        stayed.update(held if label else ())
    return {">".join("+".join(s) for s in p): (n, stayed[p], stayed[p] / n, stayed[p] / n / (good / total) if good else None)
            for p, n in every.items() if n * 100 >= share * total}


def same(df, expected):
    found = {r.pattern: (r.samples, r.positives, r.rate, r.lift) for r in df.collect()}
    assert found.keys() == expected.keys()
    for k, row in found.items():
        assert row == pytest.approx(expected[k]), k


def test_patterns_of_made_up_histories(spark):
    rows = [([["launch", "play"], ["like", "play"]], 1), ([["play"], ["launch"], ["like"]], 0), ([], 0), ([["play", "like"]], 1)]
    for labels in (rows, [(h, 0) for h, _ in rows]):
        df = spark.createDataFrame(labels, "history array<array<string>>, label int")
        same(patterns.activity_patterns(df, min_share=0.5, max_types=3), counted(labels, 50, 3))
        assert patterns.activity_patterns(df.limit(0)).count() == 0


def test_patterns_of_the_logs(spark):
    folder = scale_dir("sf0.001")
    users = {r["user_id"]: r["reg_day"] for r in dicts(NEW_USER_COHORT_SQL, folder)}
    histories, active = {u: {} for u, d in users.items() if d <= 16}, set()
    for r in dicts(DAILY_ACTIVITY_SQL, folder):
        if r["user_id"] in histories and 2 < r["day"] <= 16:
            histories[r["user_id"]][r["day"]] = [k[7:] for k, n in r.items() if k.startswith("events_") and n]
        elif 16 < r["day"] <= 23:
            active.add(r["user_id"])
    rows = [([h[d] for d in sorted(h)], int(u in active)) for u, h in histories.items()]
    same(runs.activity_patterns(spark, folder), counted(rows, 5, 4))


def dicts(sql, folder):
    names, rows = duck_rows(sql, folder)
    return [dict(zip(names, r)) for r in rows]


def test_behaviour_types_tell_planted_users_apart(spark):
    # Made up: users who keep watching, users who leave after a while, and users who come every other day.
    rng, rows, planted = np.random.default_rng(1), [], {}
    chances = {"stay": ([0.1, 0, 0.9], [[0.2, 0, 0.8], [0, 0, 1], [0.1, 0, 0.9]]),
               "leave": ([0, 1, 0], [[0.98, 0.02, 0], [0.5, 0.5, 0], [1, 0, 0]]),
               "switch": ([0.5, 0.5, 0], [[0.05, 0.95, 0], [0.95, 0.05, 0], [1, 0, 0]])}
    for kind, users in (("stay", 300), ("leave", 200), ("switch", 100)):
        first, moves = chances[kind]
        for _ in range(users):
            chain = [rng.choice(3, p=first)]
            while len(chain) < 25:
                chain.append(rng.choice(3, p=moves[chain[-1]]))
            planted[len(rows)] = kind
            rows.append((len(rows), [behaviour.STATES[s] for s in chain]))
    users = spark.createDataFrame(rows, "user_id bigint, states array<string>")
    types = behaviour.fit_behaviour_types(users, types=3)
    assert all(b >= a - 1e-6 for a, b in zip(types.history, types.history[1:]))
    found = {r.user_id: r for r in types.assign(users).collect()}
    right = sum(found[u].type == {"stay": 1, "leave": 2, "switch": 3}[kind] for u, kind in planted.items())
    assert right >= 0.97 * len(rows)
    assert all(1 / 3 <= r.probability <= 1 for r in found.values())
    assert types.share == pytest.approx([1 / 2, 1 / 3, 1 / 6], abs=0.03)
    written = types.table(spark).collect()
    assert len(written) == 15 and all(sum(r["next"].values()) == pytest.approx(1) for r in written)
    assert behaviour.fit_behaviour_types(users.limit(0), types=3).assign(users.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_user_has_a_state_per_day(spark, scale):
    folder = scale_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    reg = {r["user_id"]: r["reg_day"] for r in dicts(NEW_USER_COHORT_SQL, folder)}
    states = {u: ["away"] * (31 - d) for u, d in reg.items()}
    for r in dicts(DAILY_ACTIVITY_SQL, folder):
        did = {k[7:] for k, n in r.items() if k.startswith("events_") and n}
        states[r["user_id"]][r["day"] - reg[r["user_id"]]] = (
            "create" if "upload" in did else "react" if did - {"launch", "play"} else "watch" if "play" in did else "open")
    rows = runs.behaviour_types(spark, folder).collect()
    assert {r.user_id: r.states for r in rows} == states
    assert all(1 <= r.type <= 5 and 0.2 <= r.probability <= 1 for r in rows)
    sizes = Counter(r.type for r in rows)
    assert [sizes[t] for t in range(1, 6)] == sorted((sizes[t] for t in range(1, 6)), reverse=True)
