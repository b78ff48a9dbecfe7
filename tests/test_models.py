"""Model properties: valid probabilities, learned signal, stable save/load, leaf shapes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from churnlens.models import gbdt, leaves
from churnlens.operators import evaluation
from churnlens.operators.features import numeric_feature_columns
from churnlens.plans import jobs
from churnlens.plans.prepared import Prepared
from tests.support import data_root


@pytest.fixture(scope="module")
def prepared(spark):
    return Prepared.from_folder(spark, os.path.join(data_root(), "sf0.01"))


@pytest.fixture(scope="module")
def table(prepared):
    return prepared.features.cache()


@pytest.fixture(scope="module")
def main_model(table):
    return gbdt.fit_gbdt(table.filter(F.col("split") == "train"), numeric_feature_columns(table))


def _auc(scored, rows):
    labelled = scored.join(rows.select("user_id", "cutoff", "label"), ["user_id", "cutoff"])
    return evaluation.offline_metrics(labelled).first()["auc"]


def test_gbdt_scores_are_probabilities_and_rank_well(table, main_model):
    val = table.filter(F.col("cutoff") == 23)
    scored = gbdt.score_users(main_model, val, "gbdt")
    stats = scored.agg(F.min("score"), F.max("score"), F.count(F.lit(1))).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0 and stats[2] == val.count()
    assert _auc(scored, val) > 0.7


def test_shuffled_labels_learn_nothing(table):
    train = table.filter(F.col("split") == "train").withColumn(
        "label", F.when(F.col("label").isNotNull(), (F.rand(3) < 0.6).cast("int")))
    model = gbdt.fit_gbdt(train, numeric_feature_columns(table))
    val = table.filter(F.col("cutoff") == 23)
    assert abs(_auc(gbdt.score_users(model, val, "noise"), val) - 0.5) < 0.15


def test_saved_model_scores_the_same(table, main_model):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    gbdt.save_model(main_model, path)
    rows = table.filter(F.col("cutoff") == 30)
    a = {r["user_id"]: r["score"] for r in gbdt.score_users(main_model, rows, "m").collect()}
    b = {r["user_id"]: r["score"] for r in gbdt.score_users(gbdt.load_model(path), rows, "m").collect()}
    assert a == pytest.approx(b)


def test_auc_matches_exact_evaluator(table):
    val = table.filter((F.col("cutoff") == 23) & F.col("label").isNotNull())
    scored = val.withColumn("score", F.round(evaluation.recency_score(val), 6))
    ours = evaluation.offline_metrics(scored).first()["auc"]
    theirs = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    assert ours == pytest.approx(theirs, abs=1e-9)


def test_one_leaf_per_tree(table):
    train = table.filter(F.col("split") == "train")
    model = leaves.fit_leaf_model(train, numeric_feature_columns(table), params=leaves.GbdtParams(max_iter=7,
                                                                                                  max_depth=2))
    out = leaves.gbdt_leaf_features(model, table)
    sizes = out.select(F.size("leaves").alias("n"), F.array_max("leaves").alias("hi"),
                       F.array_min("leaves").alias("lo")).distinct().collect()
    assert {r["n"] for r in sizes} == {7}
    assert all(0 <= r["lo"] and r["hi"] <= 3 for r in sizes)


@pytest.fixture(scope="module")
def suite(prepared):
    ts = jobs.build_training_set(prepared)
    fitted = jobs.ModelSuite.fit(ts, ts.train_rows(), ("net_gd", "net_lbfgs", "leaf_deepfm"))
    return ts, fitted


def test_networks_and_leaf_model_rank_held_out_users(suite):
    ts, fitted = suite
    val = ts.rows_at(23)
    scored = fitted.score(val).cache()
    for name in ("net_gd", "net_lbfgs", "leaf_deepfm"):
        part = scored.filter(F.col("model") == name)
        assert part.count() == val.count()
        assert part.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
        assert _auc(part, val) > 0.7, name


def test_leaf_embeddings_cover_reached_leaves(suite):
    ts, fitted = suite
    train_leaves = leaves.gbdt_leaf_features(fitted.leaf_model, ts.train_rows())
    table = leaves.fm_leaf_embeddings(fitted.fitted["leaf_deepfm"], train_leaves).collect()
    reached = {(t + 1, leaf) for r in train_leaves.select("leaves").collect() for t, leaf in enumerate(r.leaves)}
    assert {(r.tree, r.leaf) for r in table} == reached
    assert all(len(r.factors) == 8 for r in table)


def test_blend_weight_search_reports_true_aucs(spark, suite):
    ts, fitted = suite
    val = ts.rows_at(23)
    preds = fitted.score(val).cache()
    models = ["net_gd", "net_lbfgs", "leaf_deepfm"]
    found = jobs.blend_weights_search(preds, val, models).orderBy("rank").collect()
    assert found[0].auc == max(r.auc for r in found)
    for r in found[:3]:
        blend = evaluation.blend_scores(preds.filter(F.col("model").isin(*models)), weights=r.weights)
        # Zero weights drop a model from the mean; the search blends only models with weight.
        assert _auc(blend, val) == pytest.approx(r.auc, abs=1e-9)


def test_saved_leaf_model_scores_the_same(spark, suite):
    ts, fitted = suite
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/leaf"
    model = fitted.fitted["leaf_deepfm"]
    model.save(folder)
    rows = leaves.gbdt_leaf_features(fitted.leaf_model, ts.rows_at(23))
    before = {r.user_id: r.score for r in gbdt.score_users(model, rows, "m").collect()}
    after = {r.user_id: r.score for r in gbdt.score_users(leaves.LeafDeepFm.load(folder), rows, "m").collect()}
    assert before == pytest.approx(after)


def test_categories_beyond_the_bins_can_be_fitted(spark):
    # Made-up rows: more segments than a tree's default number of bins.
    rows = spark.createDataFrame([(f"s{i % 90}", i % 2, float(i)) for i in range(360)], "segment string, label int, x double")
    model = gbdt.fit_gbdt(rows, ["x"], ("segment",), gbdt.GbdtParams(max_iter=1, max_depth=1))
    assert model.transform(rows).count() == 360
