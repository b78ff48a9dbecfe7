"""End-to-end jobs: the rows they must return, routing, and resuming finished stages."""

from __future__ import annotations

import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from churnlens.models import gbdt
from churnlens.plans import jobs, runs
from churnlens.plans.prepared import Prepared
from churnlens.sources import sinks
from churnlens.sources.cohort import build_user_cohort
from churnlens.sources.tables import RawLogs
from tests.support import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def cohort(spark, folder):
    return {r.user_id: r.reg_day for r in build_user_cohort(RawLogs.read(spark, folder).registrations).collect()}


def test_minimal_scoring_covers_the_cohort_once(spark, folder, cohort):
    rows = runs.minimal_gbdt_scoring(spark, folder).collect()
    assert sorted(r.user_id for r in rows) == sorted(cohort)
    assert all(r.cutoff == 30 and r.model == "gbdt_min" and 0 <= r.score <= 1 for r in rows)


def test_recent_users_get_their_tenure_model(spark, folder, cohort):
    rows = runs.recent_users_job(spark, folder).collect()
    recent = {u: 31 - d for u, d in cohort.items() if d >= 26}
    assert {r.user_id: r.tenure for r in rows} == recent
    assert all(r.model == f"tenure_{r.tenure}" and 0 <= r.score <= 1 for r in rows)


def test_prediction_job_resumes_and_covers_the_cohort(spark, folder, cohort):
    run_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/predict"
    first = sorted(jobs.predict_active_users(spark, folder, run_dir).collect())
    assert sorted(r.user_id for r in first) == sorted(cohort)
    assert all(r.active == int(r.score >= 0.5) for r in first)
    assert all(r.model == "blend" or (r.model == f"tenure_{31 - cohort[r.user_id]}") for r in first)
    store = sinks.StageStore(spark, run_dir)
    assert all(store.done(s) for s in ("quarantine", "training_set", "main_predictions", "recent_predictions"))
    # A rerun reads every finished stage instead of fitting again.
    again = sorted(jobs.predict_active_users(spark, folder, run_dir).collect())
    assert again == first
    # Another threshold reuses the scores but gives its own list.
    strict = jobs.predict_active_users(spark, folder, run_dir, threshold=0.9).collect()
    assert sorted(r.user_id for r in strict) == sorted(cohort)
    assert all(r.active == int(r.score >= 0.9) for r in strict)


def test_backtest_reports_every_model_and_cohort(spark, folder):
    out = runs.backtest(spark, folder)
    keys = {(r.val_cutoff, r.model, r.cohort) for r in out.collect()}
    models = set(jobs.MAIN_MODELS) | {"blend", "routed"}
    assert keys == {(v, m, c) for v in (21, 22, 23) for m in models for c in ("all", "recent")}
    assert out.filter((F.col("auc") < 0) | (F.col("auc") > 1)).count() == 0


def test_saved_models_give_the_scores_of_their_training(spark, folder, monkeypatch):
    monkeypatch.setattr(jobs, "SAVED_BY", {n: jobs.SAVED_BY[n] for n in ("leaf-deepfm", "recent-users")})
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    p = Prepared.from_folder(spark, folder).materialised()
    scored = {(r.user_id, r.model): r.score for r in jobs.score_saved_models(p, f"{root}/models", f"{root}/a").collect()}
    trained = {(r.user_id, r.model): r.score for name in jobs.SAVED_BY
               for r in spark.read.parquet(f"{jobs.newest_run(spark, f'{root}/models', name)}/predictions").collect()}
    assert scored.keys() == trained.keys()
    assert all(abs(scored[k] - trained[k]) < 1e-9 for k in trained)

    def refuse(*_):
        raise AssertionError("a saved model was trained again")
    # The next day: one more user, and no new training.
    monkeypatch.setattr(jobs, "SAVED_BY", {n: (refuse, models) for n, (_, models) in jobs.SAVED_BY.items()})
    new_user = p.users.limit(1).withColumns({"user_id": F.lit(-5).cast("bigint"), "reg_day": F.lit(30).cast("int")})
    new_day = p.daily.limit(1).withColumns({"user_id": F.lit(-5).cast("bigint"), "day": F.lit(30).cast("int")})
    later = p.with_tables(p.users.union(new_user), p.daily.union(new_day))
    again = {(r.user_id, r.model): r.score for r in jobs.score_saved_models(later, f"{root}/models", f"{root}/b").collect()}
    assert again.keys() == trained.keys() | {(-5, "leaf_deepfm"), (-5, "tenure_1")}


def test_tuning_ranks_every_setting_and_saves_the_best(spark, folder):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    p = Prepared.from_folder(spark, folder).materialised()
    rows = jobs.tune_gbdt(p, root, depths=(2,), trees=(2, 4), val_cutoffs=(23,)).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2] and {r.trees for r in rows} == {2, 4}
    assert rows[0].auc >= rows[1].auc and len({(r.samples, r.positives) for r in rows}) == 1
    assert gbdt.load_model(f"{root}/model").stages[-1].getNumTrees == rows[0].trees


def test_fits_that_do_not_need_each_other_run_side_by_side(spark, monkeypatch):
    # Each barrier breaks unless all its jobs or fits are under way at the same time.
    trained, fitted = threading.Barrier(2, timeout=30), threading.Barrier(2, timeout=30)
    monkeypatch.setattr(jobs, "SAVED_BY", {name: (lambda p, out_dir: trained.wait(), ()) for name in ("one", "two")})
    jobs.train_missing(Prepared(spark, None), tempfile.mkdtemp(prefix="run-", dir="/tmp"))

    table = spark.createDataFrame([(1, 14, 0), (2, 23, 1), (3, 30, None)], "user_id LONG, cutoff INT, label INT")

    def fit(ts, rows, models):
        fitted.wait()
        return sorted(r.user_id for r in rows.collect())

    monkeypatch.setattr(jobs.ModelSuite, "fit", fit)
    assert jobs.fit_to_validate_and_to_use(jobs.TrainingSet(table, [], [], 14, 23, (14,)), ("gbdt",)) == ([1], [1, 2])
