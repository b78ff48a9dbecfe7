"""Named queries over a folder of raw logs: each takes ``(spark, data_dir)``.

These are the library's ready-made entry points. Each loads the raw tables from
``data_dir``, runs one job with its default parameters over the whole tables and
returns a lazy DataFrame (jobs that must write or fit do so and return what they wrote).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.config import MAX_RECENT_TENURE, SCORING_CUTOFF, VALIDATION_CUTOFF
from churnlens.models import behaviour, gbdt, importance, leaves, recent_models
from churnlens.operators import (
    align, encoding, evaluation, features, intervals, kernels, patterns, recent, reports, rolling, samples, sequences, sessions,
    survival, video_context)
from churnlens.operators.features import numeric_feature_columns
from churnlens.plans import jobs, upkeep
from churnlens.plans.prepared import Prepared
from churnlens.session import checkpoint_root, cut_lineage, new_workspace
from churnlens.sources import cohort, ingest, prep, sinks
from churnlens.sources.keyed_table import KeyedTable
from churnlens.sources.tables import RawLogs
from churnlens.streaming import incremental


def _logs(spark: SparkSession, data_dir: str) -> RawLogs:
    return RawLogs.read(spark, data_dir)


def _prep(spark: SparkSession, data_dir: str, **kwargs) -> Prepared:
    return Prepared.from_folder(spark, data_dir, **kwargs)


# Sources and cleaning ---------------------------------------------------------------

def _load(spark: SparkSession, data_dir: str) -> jobs.Load:
    return jobs.ingest_load(_logs(spark, data_dir), new_workspace(spark, "load"))


def ingest_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load's clean activity log, written partitioned by day, read back."""
    folder = _load(spark, data_dir).activity
    return spark.read.parquet(folder).select("user_id", F.col("day").cast("int").alias("day"), "event_type", "value")


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load's rejected rows with their reasons, written and read back."""
    return spark.read.parquet(_load(spark, data_dir).quarantine)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load's accepted and rejected counts per source, written and read back."""
    return spark.read.parquet(_load(spark, data_dir).report)


def dedupe_video_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.dedupe_video_actions(_logs(spark, data_dir).video_actions)


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = _logs(spark, data_dir)
    return ingest.ingest_lag_profile(logs.launches, logs.uploads, logs.video_actions)


def top_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.top_active_accounts(_logs(spark, data_dir).video_actions)


def build_user_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table, written and read back."""
    return jobs.written(cohort.build_user_cohort(_logs(spark, data_dir).registrations), new_workspace(spark, "users"))


def repeat_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.repeat_registrations(_logs(spark, data_dir).registrations)


# Aligned log, samples, labels and features ------------------------------------------

def align_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aligned activity log, written partitioned by day and read back."""
    p = _prep(spark, data_dir)
    return jobs.written(align.align_registration(p.activity, p.users), new_workspace(spark, "aligned"), "day")


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily rollup, written and read back."""
    return jobs.written(_prep(spark, data_dir).daily, new_workspace(spark, "daily"))


def sliding_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).samples


def window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prep(spark, data_dir)
    return samples.window_rows(p.samples, p.daily, p.window)


def label_active(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prep(spark, data_dir)
    return samples.label_active(p.samples, p.daily, p.horizon, p.last_day)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prep(spark, data_dir)
    return samples.temporal_split(p.samples, p.val_cutoff, p.horizon)


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prep(spark, data_dir)
    return features.window_features(p.samples, p.daily, p.window)


def post_registration_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prep(spark, data_dir)
    return features.post_registration_features(p.samples, p.daily, p.window)


def registration_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prep(spark, data_dir)
    return features.registration_day_features(p.users, p.daily)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).features


def activity_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prep(spark, data_dir)
    return sequences.activity_sequences(p.samples, p.daily, p.window)


def sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prep(spark, data_dir)
    return sequences.sequence_features(sequences.activity_sequences(p.samples, p.daily, p.window))


def random_kernel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's daily sequences seen through 200 random filters."""
    p = _prep(spark, data_dir)
    return kernels.random_kernel_features(sequences.activity_sequences(p.samples, p.daily, p.window))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _prep(spark, data_dir).features.select("user_id", "cutoff", "label", "segment", "nation")
    return encoding.encode_categories(cut_lineage(table))  # read for the rates and again for the rows


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort user's visits to the app, with a pause of 30 minutes between them."""
    p = _prep(spark, data_dir)
    return sessions.app_sessions(ingest.accepted_events(p.logs.launches, p.logs.uploads, p.logs.video_actions), p.users)


def video_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and on whose videos each sample's user acted, and the response to their own videos."""
    p = _prep(spark, data_dir)
    return video_context.video_context_features(p.samples, ingest.accepted_video_actions(p.logs.video_actions), p.window)


# Recent users ---------------------------------------------------------------------

def _single(p: Prepared) -> DataFrame:
    return recent.single_day_samples(p.users, p.daily, horizon=p.horizon, last_day=p.last_day)


def split_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent.split_recent(_prep(spark, data_dir).samples)


def single_day_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single(_prep(spark, data_dir))


def recent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prep(spark, data_dir)
    return recent.recent_features(recent.recent_rows(p.users, _single(p)), p.daily)


def label_rate_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent.tenure_rates(_single(_prep(spark, data_dir)))


def retention_by_registration_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent.retention_by_registration_day(_single(_prep(spark, data_dir)))


def tenure_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return recent.tenure_label_history(_single(_prep(spark, data_dir)))


def route_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing with model-free scores: recency for the main path, the tenure's label rate
    for recent users."""
    p = _prep(spark, data_dir)
    at30 = p.features.filter(F.col("cutoff") == SCORING_CUTOFF)
    main = at30.select("user_id", "cutoff", "tenure", evaluation.recency_score(at30).alias("score"))
    rates = recent.tenure_rates(_single(p)).select("tenure", F.col("rate").alias("score"))
    tenure_scores = (at30.filter(F.col("tenure") <= MAX_RECENT_TENURE).select("user_id", "cutoff", "tenure")
                     .join(F.broadcast(rates), "tenure")
                     .select("user_id", "cutoff", F.concat(F.lit("tenure_"), F.col("tenure")).alias("model"), "score"))
    return recent.route_predictions(main, tenure_scores)


def activity_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent event sequences of the two weeks up to day 16, with how many of their users stayed active."""
    p = _prep(spark, data_dir, cutoffs=(16,))
    histories = patterns.daily_type_sets(p.samples, p.daily, p.window)
    labels = samples.label_active(p.samples, p.daily, p.horizon, p.last_day)
    return patterns.activity_patterns(histories.join(labels, ["user_id", "cutoff"]))


def behaviour_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every new user's daily states and behaviour type; the types themselves are written beside."""
    users = cut_lineage(behaviour.daily_states(_prep(spark, data_dir).daily))
    types = behaviour.fit_behaviour_types(users)
    types.table(spark).write.parquet(new_workspace(spark, "behaviour-types"))
    return types.assign(users)


def hazard_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely new users are to stay silent for 1 to 7 days, per day since they registered."""
    p = _prep(spark, data_dir)
    return survival.hazard_by_day(p.users, p.daily, last_day=p.last_day)


# Evaluation with model-free scores -------------------------------------------------

def _recency_scored(p: Prepared, cutoff: int) -> DataFrame:
    rows = p.features.filter(F.col("cutoff") == cutoff)
    return rows.withColumn("score", evaluation.recency_score(rows))


def offline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.offline_metrics(_recency_scored(_prep(spark, data_dir), VALIDATION_CUTOFF))


def recency_baseline_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    m = evaluation.offline_metrics(_recency_scored(_prep(spark, data_dir), VALIDATION_CUTOFF))
    return m.select("samples", "positives", "auc")


def metrics_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.offline_metrics(_recency_scored(_prep(spark, data_dir), VALIDATION_CUTOFF), by=["tenure"])


def best_fscore_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.best_fscore_threshold(_recency_scored(_prep(spark, data_dir), VALIDATION_CUTOFF))


def select_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users at or above score 0.5 at the scoring cutoff, written as the active list."""
    active = evaluation.select_active(_recency_scored(_prep(spark, data_dir), SCORING_CUTOFF), threshold=0.5)
    return sinks.write_predictions(active, new_workspace(spark, "active-users"))


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prep(spark, data_dir)
    rows = p.features.filter(F.col("cutoff") == VALIDATION_CUTOFF)
    recency = rows.select("user_id", "cutoff", F.lit("recency").alias("model"), evaluation.recency_score(rows).alias("score"))
    days = rows.filter(F.col("tenure") >= 3).select(
        "user_id", "cutoff", F.lit("days").alias("model"), (F.col("all_active_days") / F.lit(14.0)).alias("score"))
    return evaluation.blend_scores(recency.unionByName(days))


# Reports --------------------------------------------------------------------------

def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prep(spark, data_dir)
    return reports.daily_active_users(p.daily, p.users)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prep(spark, data_dir)
    return reports.approx_daily_active_users(p.daily)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users over rolling weeks and months, from one stored sketch per day."""
    sketches = rolling.ActiveUserSketches(spark, new_workspace(spark, "active-user-sketches"))
    sketches.add(_prep(spark, data_dir).daily.select("user_id", "day"))
    return sketches.report()


def label_summary_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_summary_by_cutoff(_prep(spark, data_dir).features)


def attribute_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prep(spark, data_dir)
    return reports.attribute_label_rates(p.features, p.users)


def silent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prep(spark, data_dir)
    return reports.silent_users(p.features, p.daily)


def feature_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feature_quantile_bins(_prep(spark, data_dir).features)


def feature_drift_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability of each feature between the training cutoffs and cutoff 30."""
    return reports.feature_drift(_prep(spark, data_dir).features)


def approx_event_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_event_percentiles(_prep(spark, data_dir).daily)


# Sinks and shared copies ------------------------------------------------------------

def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency scores at the scoring cutoff written as Parquet and read back."""
    rows = _recency_scored(_prep(spark, data_dir), SCORING_CUTOFF)
    preds = rows.select("user_id", "cutoff", F.lit("recency").alias("model"), "score")
    return sinks.write_predictions(preds, new_workspace(spark, "predictions"), "parquet")


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges two score batches (the second twice) into a keyed predictions table."""
    p = _prep(spark, data_dir)
    f = p.features
    first = f.filter(F.col("cutoff").isin(VALIDATION_CUTOFF, SCORING_CUTOFF)).select(
        "user_id", "cutoff", F.lit("recency").alias("model"), evaluation.recency_score(f).alias("score"))
    at30 = f.filter(F.col("cutoff") == SCORING_CUTOFF)
    second = (at30.select("user_id", "cutoff", F.lit("recency").alias("model"),
                          (F.lit(1.0) / (F.lit(2.0) + F.col("all_recency"))).alias("score"))
              .unionByName(at30.select("user_id", "cutoff", F.lit("days").alias("model"),
                                       (F.col("all_active_days") / F.lit(14.0)).alias("score"))))
    table = KeyedTable(spark, new_workspace(spark, "predictions-table"), ["user_id", "cutoff", "model"],
                             sinks.PREDICTION_SCHEMA)
    table.merge(first)
    table.merge(second)
    return table.merge(second)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 10% user sample of all four logs, written; returns the sampled registrations."""
    folder = new_workspace(spark, "sample")
    prep.write_tables(prep.sample_users(_logs(spark, data_dir)), folder)
    return spark.read.parquet(f"{folder}/registrations.parquet")


def pseudonymize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four logs with salted keys for ids, written; returns the video actions."""
    folder = new_workspace(spark, "pseudonymized")
    prep.write_tables(prep.pseudonymize(_logs(spark, data_dir)), folder)
    return spark.read.parquet(f"{folder}/video_actions.parquet")


def incremental_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arrival date merged in turn into a daily table, then every batch rerun (all skipped)."""
    p = _prep(spark, data_dir)
    store = incremental.IncrementalDaily(spark, new_workspace(spark, "incremental-daily"), cut_lineage(p.users))
    store.run(p.logs)
    return store.run(p.logs)


# Models -------------------------------------------------------------------------------

def _features_checkpointed(p: Prepared) -> DataFrame:
    return cut_lineage(p.features)


def minimal_gbdt_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted-tree model fitted on the training cutoffs, scoring cutoff 30."""
    p = _prep(spark, data_dir)
    table = _features_checkpointed(p)
    model = gbdt.fit_gbdt(table.filter(F.col("split") == "train"), numeric_feature_columns(table))
    return gbdt.score_users(model, table.filter(F.col("cutoff") == SCORING_CUTOFF), "gbdt_min")


def fit_gbdt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main boosted-tree model fitted on training rows, saved, scoring cutoff 23."""
    p = _prep(spark, data_dir)
    table = _features_checkpointed(p)
    model = gbdt.fit_gbdt(table.filter(F.col("split") == "train"), numeric_feature_columns(table))
    gbdt.save_model(model, new_workspace(spark, "gbdt-model"))
    return gbdt.score_users(model, table.filter(F.col("cutoff") == VALIDATION_CUTOFF), "gbdt")


def _suite_at_validation(spark: SparkSession, data_dir: str, models) -> tuple[jobs.TrainingSet, jobs.ModelSuite]:
    ts = jobs.build_training_set(_prep(spark, data_dir).materialised(), models=models)
    suite = jobs.ModelSuite.fit(ts, ts.train_rows(), models)
    suite.save(new_workspace(spark, "models"))
    return ts, suite


def fit_gbdt_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    ts, suite = _suite_at_validation(spark, data_dir, ("gbdt_subsample", "gbdt_encoded"))
    return suite.score(ts.rows_at(ts.val_cutoff))


def fit_hybrid_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gradient-descent preset of the hybrid network, scoring cutoff 23."""
    ts, suite = _suite_at_validation(spark, data_dir, ("net_gd",))
    return suite.score(ts.rows_at(ts.val_cutoff))


def gbdt_leaf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _prep(spark, data_dir)
    table = _features_checkpointed(p)
    leaf_model = leaves.fit_leaf_model(table.filter(F.col("split") == "train"), numeric_feature_columns(table))
    gbdt.save_model(leaf_model, new_workspace(spark, "leaf-model"))
    return leaves.gbdt_leaf_features(leaf_model, table).select("user_id", "cutoff", "leaves")


def fit_deep_fm(spark: SparkSession, data_dir: str) -> DataFrame:
    ts, suite = _suite_at_validation(spark, data_dir, ("leaf_deepfm",))
    return suite.score(ts.rows_at(ts.val_cutoff))


def fm_leaf_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    ts, suite = _suite_at_validation(spark, data_dir, ("leaf_deepfm",))
    train_leaves = leaves.gbdt_leaf_features(suite.leaf_model, ts.train_rows())
    return leaves.fm_leaf_embeddings(suite.fitted["leaf_deepfm"], train_leaves)


def score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the main model, then score every sample at cutoff 30."""
    p = _prep(spark, data_dir)
    table = _features_checkpointed(p)
    model = gbdt.fit_gbdt(table.filter(F.col("split") == "train"), numeric_feature_columns(table))
    path = new_workspace(spark, "gbdt-model")
    gbdt.save_model(model, path)
    return gbdt.score_users(gbdt.load_model(path), table.filter(F.col("cutoff") == SCORING_CUTOFF), "gbdt")


def calibration_by_score_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the main model's validation scores: predicted and observed activity
    per score tenth, for each of the main boosted-tree model and the recency yardstick."""
    ts, suite = _suite_at_validation(spark, data_dir, ("gbdt",))
    val_rows = ts.rows_at(ts.val_cutoff)
    preds = suite.score(val_rows).unionByName(jobs.recency_predictions(val_rows))
    return evaluation.calibration_by_score_bin(jobs.with_labels(preds, val_rows), by=["model"])


def _compared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validation scores of every model, their equal-weight blend and the recency yardstick, with the rows scored."""
    ts, suite = _suite_at_validation(spark, data_dir, jobs.MAIN_MODELS)
    val_rows = ts.rows_at(ts.val_cutoff)
    preds = cut_lineage(suite.score(val_rows))
    return preds.unionByName(evaluation.blend_scores(preds)).unionByName(jobs.recency_predictions(val_rows)), val_rows


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model, their equal-weight blend and the recency yardstick by validation AUC."""
    return jobs.rank_models(jobs.validation_metrics(*_compared(spark, data_dir)))


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each model's gain over the main one is more than chance: intervals from 200 resamples of the users."""
    return intervals.metric_intervals(cut_lineage(jobs.with_labels(*_compared(spark, data_dir))))


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the main and the tenure models as comparable probabilities, at the validation and scoring cutoffs."""
    return jobs.calibrated_scores(_prep(spark, data_dir).materialised())


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main model's inputs by how much validation AUC it loses when one of them is shuffled."""
    table = _features_checkpointed(_prep(spark, data_dir))
    numeric = numeric_feature_columns(table)
    model = gbdt.fit_gbdt(table.filter(F.col("split") == "train"), numeric)
    return importance.feature_importance(model, table.filter(F.col("cutoff") == VALIDATION_CUTOFF), numeric)


def tune_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate weightings of the fitted models, ranked by validation AUC."""
    ts, suite = _suite_at_validation(spark, data_dir, jobs.MAIN_MODELS)
    val_rows = ts.rows_at(ts.val_cutoff)
    preds = cut_lineage(suite.score(val_rows))
    return jobs.blend_weights_search(preds, val_rows, list(jobs.MAIN_MODELS))


def fit_recent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five tenure models on single-day samples; in-sample scores of their training rows."""
    p = _prep(spark, data_dir)
    train, cols = jobs.recent_training(p, p.last_day)
    train = cut_lineage(train)
    models = recent_models.fit_recent_models(train, cols)
    models.save(new_workspace(spark, "tenure-models"), spark)
    return recent_models.score_recent(models, train).select("user_id", "tenure", "model", "score")


def _model_store(spark: SparkSession, data_dir: str) -> str:
    """Where the training jobs of these logs keep their models, whatever the logs hold today."""
    return f"{checkpoint_root(spark)}/models-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _training_run(spark: SparkSession, data_dir: str, job: str) -> str:
    return jobs.new_run(_model_store(spark, data_dir), job)


def train_main_gbdt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = jobs.main_gbdt_job(_prep(spark, data_dir).materialised(), _training_run(spark, data_dir, "main-gbdt"))
    return out.select("user_id", "cutoff", "model", "score")


def train_hybrid_nets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.hybrid_nets_job(_prep(spark, data_dir).materialised(), _training_run(spark, data_dir, "hybrid-nets"))


def train_leaf_deepfm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.leaf_deepfm_job(_prep(spark, data_dir).materialised(), _training_run(spark, data_dir, "leaf-deepfm"))


def recent_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.recent_users_job(_prep(spark, data_dir).materialised(), _training_run(spark, data_dir, "recent-users"))


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.backtest(spark, data_dir, new_workspace(spark, "backtest"))


def predict_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active-user list; a second call on the same input files resumes finished stages."""
    return jobs.predict_active_users(spark, data_dir, f"{checkpoint_root(spark)}/predict-active-{_seen(spark, data_dir)}")


def _seen(spark: SparkSession, data_dir: str) -> str:
    """A name for the state of the folder's raw logs."""
    tables = [f"{data_dir}/{name}.parquet" for name in ("registrations", "launches", "video_actions", "uploads")]
    return sinks.input_fingerprint(spark, tables)


def tune_gbdt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree settings ranked by walk-forward validation; the best one is refitted and saved."""
    return jobs.tune_gbdt(_prep(spark, data_dir).materialised(), new_workspace(spark, "tuned-gbdt"))


def registration_feature_ablation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each block of features adds to the main model, overall and for recent users."""
    return jobs.feature_ablation(_prep(spark, data_dir).materialised(), new_workspace(spark, "feature-sets"))


def score_saved_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users scored at the scoring cutoff by the newest saved models of the training jobs.

    New log rows do not start a new training; only a job that never finished runs first.
    """
    return jobs.score_saved_models(_prep(spark, data_dir).materialised(), _model_store(spark, data_dir),
                                   new_workspace(spark, "daily-scores"))


def retrain_and_promote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """This week's models against those trained a week earlier; the better of each kind is saved as the one in use."""
    return upkeep.retrain_and_promote(_prep(spark, data_dir).materialised(), new_workspace(spark, "models-in-use"))


def late_rows_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and main-model AUC as known on the day of scoring, against the complete logs."""
    return upkeep.late_rows_impact(_prep(spark, data_dir))
