"""Importance of inputs, renewal of the models in use, and the impact of late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from churnlens.models import gbdt, importance
from churnlens.plans import runs
from tests.support import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_donors_are_a_permutation_in_every_repeat(spark):
    rows = spark.range(500).select(F.col("id").alias("user_id"), F.lit(1).alias("cutoff"),
                                   F.array(F.col("id").cast("double")).alias("inputs"))
    for size in (10_000, 60):
        got = importance.with_donors(rows, 3, rows_per_group=size).collect()
        for repeat in (1, 2, 3):
            donors = {r.user_id: r.donor[0] for r in got if r["repeat"] == repeat}
            assert sorted(donors.values()) == list(range(500)) and len(donors) == 500
            assert sum(u == d for u, d in donors.items()) < 10
    assert len({tuple(r.donor[0] for r in sorted(got) if r["repeat"] == k) for k in (1, 2, 3)}) == 3


def test_importance_finds_the_input_that_decides(spark):
    # Made-up samples: "useful" gives the label, "noise" does not, "fixed" never changes.
    noise = F.pmod(F.xxhash64("id"), F.lit(100)).cast("double")
    rows = spark.range(600).select(
        F.col("id").alias("user_id"), F.lit(23).alias("cutoff"), (F.col("id") % 10).cast("double").alias("useful"),
        noise.alias("noise"), F.lit(1.0).alias("fixed"), F.lit("a").alias("segment"), F.lit(None).cast("int").alias("nation"),
        (F.col("id") % 10 >= 5).cast("int").alias("label"))
    numeric = ["noise", "useful", "fixed"]
    model = gbdt.fit_gbdt(rows, numeric, params=gbdt.GbdtParams(max_iter=3, max_depth=2))
    got = {r.feature: r for r in importance.feature_importance(model, rows, numeric).collect()}
    assert set(got) == {*numeric, "segment", "nation"} and got["useful"]["rank"] == 1
    assert got["useful"].auc == 1 and 0.4 < got["useful"].shuffled_auc < 0.6
    assert all(got[f].loss == 0 for f in ("fixed", "segment", "nation"))
    assert sorted(r["rank"] for r in got.values()) == [1, 2, 3, 4, 5]
    one_class = importance.feature_importance(model, rows.filter("label = 1"), numeric).collect()
    assert all(r.auc is None and r.shuffled_auc is None and r.loss is None for r in one_class)
    assert [r.feature for r in sorted(one_class, key=lambda r: r["rank"])] == sorted(got)
