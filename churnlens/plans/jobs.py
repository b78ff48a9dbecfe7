"""Training, validation, scoring and the end-to-end prediction job.

Protocol (all cutoffs are days):

* fit on 'train' rows (cutoffs whose label window ends by the validation cutoff V),
* validate at V with ``offline_metrics``, beside the model-free recency yardstick,
* refit on every labelled cutoff up to V and score the scoring cutoff (30), whose
  label lies in the future (days 31-37).

The feature table is checkpointed once into the shared checkpoint folder before any
fit, so the iterative learners read materialised rows instead of re-running ingest,
and a lost executor recomputes from the checkpoint.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.config import MAX_RECENT_TENURE, PERIOD_DAYS, SCORING_CUTOFF
from churnlens.models import calibration, gbdt, leaves, nets
from churnlens.models.column_boosting import fit_column_boosting
from churnlens.models.recent_models import TenureModels, fit_recent_models, score_recent
from churnlens.operators import encoding, evaluation, recent, sequences
from churnlens.operators.features import numeric_feature_columns
from churnlens.operators.video_context import video_context_features
from churnlens.plans.prepared import Prepared
from churnlens.session import cut_lineage
from churnlens.sources import ingest, sinks

MAIN_MODELS = ("gbdt", "gbdt_subsample", "gbdt_encoded", "net_gd", "net_lbfgs", "leaf_deepfm")


@dataclass
class TrainingSet:
    """The feature table enriched for every model, checkpointed, with its column roles."""

    table: DataFrame
    numeric: list[str]
    summaries: list[str]
    window: int
    val_cutoff: int
    train_cutoffs: tuple[int, ...]

    def train_rows(self) -> DataFrame:
        return self.table.filter(F.col("cutoff").isin(*self.train_cutoffs) & F.col("label").isNotNull())

    def refit_rows(self) -> DataFrame:
        return self.table.filter((F.col("cutoff") <= self.val_cutoff) & F.col("label").isNotNull())

    def rows_at(self, cutoff: int) -> DataFrame:
        return self.table.filter(F.col("cutoff") == cutoff)


def build_training_set(p: Prepared, checkpoint: bool = True, models: Sequence[str] = MAIN_MODELS) -> TrainingSet:
    """Feature table, with encoded categories, daily sequences and their summaries where ``models`` read them.

    Training cutoffs are those of ``p.cutoffs`` whose label ends by the validation
    cutoff. Every join is on (user_id, cutoff) between tables aggregated by user.
    """
    train_cutoffs = tuple(c for c in p.cutoffs if c + p.horizon <= p.val_cutoff and c != p.val_cutoff)
    table = enriched = p.features
    summary_cols: list[str] = []
    if "gbdt_encoded" in models:
        enriched = enriched.join(encoding.encode_categories(table, train_cutoffs=train_cutoffs), ["user_id", "cutoff"])
    if {"net_gd", "net_lbfgs"}.intersection(models):
        seqs = sequences.activity_sequences(p.samples, p.daily, p.window)
        summ = sequences.sequence_features(seqs)
        enriched = nets.net_inputs(enriched, seqs, summ)
        summary_cols = [c for c in summ.columns if c not in ("user_id", "cutoff")]
    if checkpoint:
        enriched = cut_lineage(enriched)
    return TrainingSet(enriched, numeric_feature_columns(table), summary_cols, p.window, p.val_cutoff, train_cutoffs)


@dataclass
class ModelSuite:
    """The main-path models fitted on one set of rows."""

    fitted: dict[str, object] = field(default_factory=dict)
    leaf_model: PipelineModel | None = None

    @classmethod
    def fit(cls, ts: TrainingSet, rows: DataFrame, models: Sequence[str] = MAIN_MODELS) -> "ModelSuite":
        """Fit the named models on ``rows``; independent fits run as concurrent Spark jobs."""
        rows = rows.persist()
        try:
            suite = cls()
            plain = ts.numeric
            tasks = {
                "gbdt": lambda: gbdt.fit_gbdt(rows, plain),
                "gbdt_subsample": lambda: fit_column_boosting(rows, plain),
                "gbdt_encoded": lambda: gbdt.fit_gbdt(rows, plain + ["enc_segment", "enc_nation"], categories=()),
                "net_gd": lambda: nets.fit_hybrid_net(rows, plain, ts.summaries, "gd", ts.window),
                "net_lbfgs": lambda: nets.fit_hybrid_net(rows, plain, ts.summaries, "lbfgs", ts.window),
                "leaf_deepfm": lambda: _fit_leaf_deepfm(rows, plain),
            }
            chosen = [m for m in tasks if m in models]
            with ThreadPoolExecutor(max_workers=max(1, len(chosen))) as pool:
                futures = {m: pool.submit(tasks[m]) for m in chosen}
                for m in chosen:
                    result = futures[m].result()
                    if m == "leaf_deepfm":
                        suite.leaf_model, suite.fitted[m] = result
                    else:
                        suite.fitted[m] = result
            return suite
        finally:
            rows.unpersist()

    def score(self, rows: DataFrame) -> DataFrame:
        """(user_id, cutoff, model, score) of every fitted model on ``rows``."""
        parts = []
        for name, model in self.fitted.items():
            if name == "leaf_deepfm":
                parts.append(leaves.score_deep_fm(model, leaves.gbdt_leaf_features(self.leaf_model, rows), name))
            else:
                parts.append(gbdt.score_users(model, rows, name))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    @classmethod
    def load(cls, folder: str, names: Sequence[str]) -> "ModelSuite":
        """The named models that ``save`` wrote to ``folder``."""
        suite = cls()
        for name in names:
            if name == "leaf_deepfm":
                suite.fitted[name] = leaves.LeafDeepFm.load(f"{folder}/{name}")
                suite.leaf_model = PipelineModel.load(f"{folder}/{name}/trees")
            else:
                suite.fitted[name] = PipelineModel.load(f"{folder}/{name}")
        return suite

    def save(self, folder: str) -> None:
        for name, model in self.fitted.items():
            if name == "leaf_deepfm":
                model.save(f"{folder}/{name}")
                self.leaf_model.write().overwrite().save(f"{folder}/{name}/trees")
            else:
                model.write().overwrite().save(f"{folder}/{name}")


def _fit_leaf_deepfm(rows: DataFrame, numeric: Sequence[str]):
    leaf_model = leaves.fit_leaf_model(rows, numeric)
    return leaf_model, leaves.fit_deep_fm(leaves.gbdt_leaf_features(leaf_model, rows))


def recency_predictions(rows: DataFrame) -> DataFrame:
    return rows.select("user_id", "cutoff", F.lit("recency").alias("model"),
                       evaluation.recency_score(rows).alias("score"))


def with_labels(preds: DataFrame, rows: DataFrame) -> DataFrame:
    return preds.join(rows.select("user_id", "cutoff", "tenure", "label"), ["user_id", "cutoff"])


def validation_metrics(preds: DataFrame, rows: DataFrame) -> DataFrame:
    """offline_metrics per model on validation rows."""
    return evaluation.offline_metrics(with_labels(preds, rows), by=["model"])


def rank_models(metrics: DataFrame) -> DataFrame:
    """Models by validation AUC, best first, ties by name (one row per model)."""
    order = Window.orderBy(F.desc_nulls_last("auc"), "model")
    return metrics.select("model", "samples", "positives", "auc").withColumn(
        "rank", F.row_number().over(order).cast("int"))


# Loads --------------------------------------------------------------------------------

@dataclass
class Load:
    """Where one load wrote its tables."""

    activity: str
    quarantine: str
    report: str


def ingest_load(logs, out_dir: str) -> Load:
    """Validate the raw logs once and write the clean activity log (partitioned by day),
    the quarantine of rejected rows and the per-source validation report.

    The judged rows are written once and the three tables taken from there, so the logs are
    read and the re-deliveries resolved once. Rows are gathered by day before the activity log is
    written, large days in several tasks, which keeps the files few and of even size.
    """
    judged = written(ingest.classify_raw_rows(logs.launches, logs.uploads, logs.video_actions), f"{out_dir}/judged_rows")
    load = Load(f"{out_dir}/activity", f"{out_dir}/quarantine", f"{out_dir}/validation_report")
    ingest.accepted(judged).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(load.activity)
    ingest.rejected(judged).write.mode("overwrite").parquet(load.quarantine)
    ingest.outcome_counts(judged).write.mode("overwrite").parquet(load.report)
    return load


def written(df: DataFrame, folder: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to ``folder`` (replacing it) and return it read back, columns in order."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(folder)
    back = df.sparkSession.read.parquet(folder)
    if partition_by:
        back = back.withColumn(partition_by, F.col(partition_by).cast(df.schema[partition_by].dataType))
    return back.select(*df.columns)


# Recent users -------------------------------------------------------------------------

def recent_training(p: Prepared, last_day: int) -> tuple[DataFrame, list[str]]:
    """Single-day samples up to ``last_day`` with their recent features and labels."""
    single = recent.single_day_samples(p.users, p.daily, horizon=p.horizon, last_day=last_day)
    feats = recent.recent_features(single.select("user_id", "tenure", "cutoff", "reg_day"), p.daily)
    rows = feats.join(single.select("user_id", "tenure", "label"), ["user_id", "tenure"])
    return rows, recent.recent_feature_columns()


def recent_rows_at(p: Prepared, cutoff: int, max_tenure: int = MAX_RECENT_TENURE) -> DataFrame:
    """Recent features of users with tenure 1..T at ``cutoff``."""
    users = (p.users.filter(F.col("reg_day").between(cutoff - max_tenure + 1, cutoff))
             .select("user_id", (F.lit(cutoff) - F.col("reg_day") + 1).cast("int").alias("tenure"),
                     F.lit(cutoff).alias("cutoff"), "reg_day"))
    return recent.recent_features(users, p.daily)


def fit_and_score_recent(p: Prepared, cutoff: int, last_day: int) -> tuple[TenureModels, DataFrame]:
    train, cols = recent_training(p, last_day)
    models = fit_recent_models(cut_lineage(train), cols, pooled_fallback=False)
    return models, score_recent(models, recent_rows_at(p, cutoff))


# Jobs ---------------------------------------------------------------------------------

def fit_to_validate_and_to_use(ts: TrainingSet, models: Sequence[str]) -> tuple[ModelSuite, ModelSuite]:
    """The models fitted on the training rows, for validation, and on every labelled row, for use.

    Neither fit needs the other, so both run as concurrent Spark jobs.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        final = pool.submit(ModelSuite.fit, ts, ts.refit_rows(), models)
        return ModelSuite.fit(ts, ts.train_rows(), models), final.result()


def main_gbdt_job(p: Prepared, out_dir: str) -> DataFrame:
    """Fit, validate, refit and score the main boosted-tree model; write everything."""
    ts = build_training_set(p, models=("gbdt",))
    val_rows = ts.rows_at(ts.val_cutoff)
    first, final = fit_to_validate_and_to_use(ts, ("gbdt",))
    val = first.score(val_rows).unionByName(recency_predictions(val_rows))
    validation_metrics(val, val_rows).write.mode("overwrite").parquet(f"{out_dir}/validation_metrics")
    final.save(f"{out_dir}/models")
    return sinks.write_predictions(final.score(ts.rows_at(SCORING_CUTOFF)), f"{out_dir}/predictions")


def hybrid_nets_job(p: Prepared, out_dir: str) -> DataFrame:
    names = ("net_gd", "net_lbfgs")
    ts = build_training_set(p, models=names)
    val_rows = ts.rows_at(ts.val_cutoff)
    first, final = fit_to_validate_and_to_use(ts, names)
    validation_metrics(first.score(val_rows), val_rows).write.mode("overwrite").parquet(
        f"{out_dir}/validation_metrics")
    final.save(f"{out_dir}/models")
    return sinks.write_predictions(final.score(ts.rows_at(SCORING_CUTOFF)), f"{out_dir}/predictions")


def leaf_deepfm_job(p: Prepared, out_dir: str) -> DataFrame:
    ts = build_training_set(p, models=("leaf_deepfm",))
    val_rows = ts.rows_at(ts.val_cutoff)
    first, final = fit_to_validate_and_to_use(ts, ("leaf_deepfm",))
    validation_metrics(first.score(val_rows), val_rows).write.mode("overwrite").parquet(
        f"{out_dir}/validation_metrics")
    final.save(f"{out_dir}/models")
    return sinks.write_predictions(final.score(ts.rows_at(SCORING_CUTOFF)), f"{out_dir}/predictions")


def recent_users_job(p: Prepared, out_dir: str, cutoff: int = SCORING_CUTOFF,
                     last_day: int = PERIOD_DAYS) -> DataFrame:
    """Score users in their first T days at ``cutoff`` with their tenure's model."""
    models, scored = fit_and_score_recent(p, cutoff, last_day)
    models.save(f"{out_dir}/models", p.spark)
    out = scored.select("user_id", "cutoff", "tenure", "model", "score")
    return sinks.write_predictions(out, f"{out_dir}/predictions")


def blend_weights_search(preds: DataFrame, rows: DataFrame, models: Sequence[str],
                         grid: Sequence[float] = (0.0, 0.5, 1.0, 2.0)) -> DataFrame:
    """Coordinate ascent on blend weights by validation AUC; every tried weighting, best first.

    Starting from equal weights, each round tries every grid value for every model
    with the other weights held, and keeps the best weighting. The candidates of one
    round (models x grid values) are blended side by side from each sample's pivoted
    scores and evaluated in one aggregation, so a round is one pass over the
    validation rows whatever the number of models; the search ends when a round brings no
    gain, which the finite grid guarantees.
    """
    wide = (preds.filter(F.col("model").isin(*models)).groupBy("user_id", "cutoff")
            .pivot("model", list(models)).agg(F.first("score")))
    labelled = cut_lineage(wide.join(rows.select("user_id", "cutoff", "label"), ["user_id", "cutoff"]))

    def blended(w):
        num = sum((F.lit(wi) * F.coalesce(F.col(m), F.lit(0.0)) for m, wi in zip(models, w)), F.lit(0.0))
        den = sum((F.when(F.col(m).isNotNull(), F.lit(wi)).otherwise(0.0) for m, wi in zip(models, w)), F.lit(0.0))
        return F.try_divide(num, den)

    best = tuple(1.0 for _ in models)
    tried: dict[tuple[float, ...], tuple] = {}
    while True:
        todo = {best} | {best[:i] + (g,) + best[i + 1:] for i in range(len(models)) for g in grid}
        todo = [w for w in sorted(todo) if sum(w) > 0 and w not in tried]
        if not todo:
            break
        cands = F.explode(F.array(*[F.struct(F.lit(i).alias("candidate"), blended(w).alias("score"))
                                    for i, w in enumerate(todo)])).alias("_c")
        long = labelled.select("label", cands).select("_c.candidate", "_c.score", "label")
        for r in evaluation.offline_metrics(long, by=["candidate"]).collect():
            tried[todo[r["candidate"]]] = (r["auc"], r["samples"], r["positives"])
        leader = max(tried, key=lambda w: (tried[w][0] if tried[w][0] is not None else -1.0, w == best))
        if leader == best:
            break
        best = leader
    spark = preds.sparkSession
    ranked = sorted(tried.items(), key=lambda kv: -(kv[1][0] if kv[1][0] is not None else -1.0))
    out = [(rank + 1, {m: float(x) for m, x in zip(models, w)}, auc, samples, positives)
           for rank, (w, (auc, samples, positives)) in enumerate(ranked)]
    return spark.createDataFrame(
        out, "rank INT, weights MAP<STRING, DOUBLE>, auc DOUBLE, samples BIGINT, positives BIGINT")


def routed_scores(blend: DataFrame, recent_scores: DataFrame, rows: DataFrame) -> DataFrame:
    main = blend.join(rows.select("user_id", "cutoff", "tenure"), ["user_id", "cutoff"])
    return recent.route_predictions(main.select("user_id", "cutoff", "tenure", "score"),
                                    recent_scores.select("user_id", "cutoff", "model", "score"))


def calibrated_scores(p: Prepared, max_tenure: int = MAX_RECENT_TENURE) -> DataFrame:
    """The score and the calibrated score of the model that serves each user, at the validation and scoring cutoffs.

    Models learn from labels known by the validation cutoff, and their curves from its samples.
    """
    ts = build_training_set(p, models=("gbdt",))
    rows = ts.table.filter(F.col("cutoff").isin(p.val_cutoff, SCORING_CUTOFF))
    main = ModelSuite.fit(ts, ts.train_rows(), models=("gbdt",)).score(rows.filter(F.col("tenure") > max_tenure))
    tenure_models, newest = fit_and_score_recent(p, p.val_cutoff, last_day=p.val_cutoff)
    scored = main
    for part in (newest, score_recent(tenure_models, recent_rows_at(p, SCORING_CUTOFF))):
        scored = scored.unionByName(part.select(*main.columns))
    scored = cut_lineage(scored.join(rows.select("user_id", "cutoff", "label"), ["user_id", "cutoff"]))
    curves = calibration.fit_curves(scored.filter(F.col("cutoff") == p.val_cutoff))
    return calibration.calibrate(scored, curves).select("user_id", "cutoff", "model", "score", "label", "calibrated")


def backtest(spark: SparkSession, data_dir: str, out_dir: str, val_cutoffs: Sequence[int] = (21, 22, 23),
             models: Sequence[str] = MAIN_MODELS, max_tenure: int = MAX_RECENT_TENURE) -> DataFrame:
    """Walk forward: per validation cutoff V, fit on V-9..V-7, evaluate at V.

    Tenure models train on single-day samples whose labels end by V. Models of each
    V are saved in their own folder. Metrics cover every model, the blend and the
    routed score, for all samples and for recent ones.
    """
    results = None
    inputs = Prepared.from_folder(spark, data_dir).materialised()
    for v in val_cutoffs:
        p = inputs.with_tables(inputs.users, inputs.daily, cutoffs=(v - 9, v - 8, v - 7, v), val_cutoff=v)
        ts = build_training_set(p, models=models)
        val_rows = ts.rows_at(v)
        suite = ModelSuite.fit(ts, ts.train_rows(), models)
        suite.save(f"{out_dir}/models/v{v}")
        preds = cut_lineage(suite.score(val_rows))
        blend = evaluation.blend_scores(preds)
        tenure_models, recent_scores = fit_and_score_recent(p, v, last_day=v)
        tenure_models.save(f"{out_dir}/models/v{v}/recent", spark)
        routed = routed_scores(blend, recent_scores, val_rows).select(
            "user_id", "cutoff", F.lit("routed").alias("model"), "score")
        every = preds.unionByName(blend).unionByName(routed)
        labelled = with_labels(every, val_rows).withColumn(
            "cohort", F.when(F.col("tenure") <= max_tenure, "recent").otherwise("established"))
        overall = evaluation.offline_metrics(labelled, by=["model"]).withColumn("cohort", F.lit("all"))
        rec = evaluation.offline_metrics(labelled.filter(F.col("cohort") == "recent"), by=["model"]).withColumn(
            "cohort", F.lit("recent"))
        m = overall.unionByName(rec).withColumn("val_cutoff", F.lit(v))
        results = m if results is None else results.unionByName(m)
    out = results.select("val_cutoff", "model", "cohort", "samples", "positives", "auc", "f1")
    out.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def predict_active_users(spark: SparkSession, data_dir: str, run_dir: str,
                         weights: Mapping[str, float] | None = None, threshold: float = 0.5) -> DataFrame:
    """From raw logs to the written active-user list; a rerun resumes finished stages.

    Stages (each written under ``run_dir``): quarantine of rejected rows, the cohort and its
    daily activity, the training set, main-path predictions at the scoring cutoff, recent-user predictions, and
    the final list. Main-path models are blended with equal weights; recent users are
    routed to their tenure model. Give each input its own ``run_dir``; lists for other
    ``weights`` or another ``threshold`` are told apart by name.
    """
    choice = hashlib.sha256(repr((sorted((weights or {}).items()), threshold)).encode()).hexdigest()[:12]
    stages = sinks.StageStore(spark, run_dir)
    p = Prepared.from_folder(spark, data_dir)
    logs = p.logs
    stages.stage("quarantine", lambda: ingest.quarantine_bad_rows(logs.launches, logs.uploads, logs.video_actions))
    p = p.with_tables(stages.stage("users", lambda: p.users), stages.stage("daily", lambda: p.daily))
    features = stages.stage("training_set", lambda: build_training_set(p, checkpoint=False).table)
    ts = TrainingSet(features, numeric_feature_columns(p.features),
                     [c for c in features.columns if "_conv_" in c or "_decay_" in c],
                     p.window, p.val_cutoff,
                     tuple(c for c in p.cutoffs if c + p.horizon <= p.val_cutoff and c != p.val_cutoff))

    def main_predictions() -> DataFrame:
        suite = ModelSuite.fit(ts, ts.refit_rows())
        suite.save(f"{run_dir}/models/main")
        return suite.score(ts.rows_at(SCORING_CUTOFF))

    main = stages.stage("main_predictions", main_predictions)

    def recent_predictions() -> DataFrame:
        models, scored = fit_and_score_recent(p, SCORING_CUTOFF, p.last_day)
        models.save(f"{run_dir}/models/recent", spark)
        return scored

    recent_scores = stages.stage("recent_predictions", recent_predictions)

    def final() -> DataFrame:
        blend = evaluation.blend_scores(main, weights)
        routed = routed_scores(blend, recent_scores, ts.rows_at(SCORING_CUTOFF))
        model = F.when(F.col("model") == "main", F.lit("blend")).otherwise(F.col("model"))
        return routed.select("user_id", model.alias("model"), "score",
                             (F.col("score") >= threshold).cast("int").alias("active"))

    return stages.stage(f"active_users-{choice}", final)


def tune_gbdt(p: Prepared, out_dir: str, depths: Sequence[int] = (3, 5, 7), trees: Sequence[int] = (20, 50),
              val_cutoffs: Sequence[int] = (21, 22, 23)) -> DataFrame:
    """Tree depths and numbers of trees ranked by their mean validation AUC; saves the best one refitted.

    Each setting is fitted on the cutoffs 9 to 7 days before a validation cutoff, so that no
    training label reads a day after it. The fits of one cutoff run as concurrent Spark jobs.
    """
    settings = {f"{d}x{n}": gbdt.GbdtParams(max_depth=d, max_iter=n) for d in depths for n in trees}
    results = None
    for v in val_cutoffs:
        table = cut_lineage(p.with_tables(p.users, p.daily, cutoffs=(v - 9, v - 8, v - 7, v), val_cutoff=v).features)
        train, rows = table.filter(F.col("split") == "train"), table.filter(F.col("cutoff") == v)
        scored = _fitted_and_scored(train, rows, {n: (numeric_feature_columns(table), s) for n, s in settings.items()})
        metrics = cut_lineage(validation_metrics(scored, rows))
        results = metrics if results is None else results.unionByName(metrics)
    size = F.split("model", "x").cast("array<int>")
    order = Window.orderBy(F.desc_nulls_last("auc"), "depth", "trees")  # one row per setting
    ranked = (results.groupBy(size[0].alias("depth"), size[1].alias("trees"))
              .agg(F.sum("samples").alias("samples"), F.sum("positives").alias("positives"), F.avg("auc").alias("auc"))
              .withColumn("rank", F.row_number().over(order).cast("int")))
    ranked = written(ranked, f"{out_dir}/settings")
    best = ranked.filter("rank = 1").first()
    table = cut_lineage(p.features)
    refit = table.filter((F.col("cutoff") <= p.val_cutoff) & F.col("label").isNotNull())
    model = gbdt.fit_gbdt(refit, numeric_feature_columns(table), params=settings[f"{best.depth}x{best.trees}"])
    gbdt.save_model(model, f"{out_dir}/model")
    return ranked


def _fitted_and_scored(train: DataFrame, rows: DataFrame, settings: Mapping[str, tuple]) -> DataFrame:
    """Scores on ``rows`` of one boosted-tree model per (feature columns, parameters)."""
    with ThreadPoolExecutor(max_workers=len(settings)) as pool:
        fits = {n: pool.submit(gbdt.fit_gbdt, train, columns, params=params) for n, (columns, params) in settings.items()}
        parts = [gbdt.score_users(f.result(), rows, n) for n, f in fits.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


FEATURE_SETS = {
    "window": ("all_",),
    "window_reg": ("all_", "reg_"),
    "window_post": ("all_", "post_"),
    "reg_post": ("reg_", "post_"),
    "window_reg_post": ("all_", "reg_", "post_"),
    "with_video": ("all_", "reg_", "post_", "vid_", "aud_"),
}


def feature_ablation(p: Prepared, out_dir: str, max_tenure: int = MAX_RECENT_TENURE) -> DataFrame:
    """Validation AUC of the main model per feature set, for all users and for recent ones.

    ``gain`` compares with the activity window alone in the same cohort.
    """
    actions = ingest.accepted_video_actions(p.logs.video_actions, p.period_start, p.last_day)
    context = video_context_features(p.samples, actions, p.window).fillna(0)
    blocks = [c for c in numeric_feature_columns(p.features) if c.startswith(("all_", "reg_", "post_"))] + context.columns[2:]
    table = cut_lineage(p.features.join(context, ["user_id", "cutoff"]))
    columns = {n: [c for c in blocks if c.startswith(prefixes)] for n, prefixes in FEATURE_SETS.items()}
    rows = table.filter((F.col("cutoff") == p.val_cutoff) & F.col("label").isNotNull())
    scored = cut_lineage(with_labels(_fitted_and_scored(
        table.filter(F.col("split") == "train"), rows, {n: (c, gbdt.GbdtParams()) for n, c in columns.items()}), rows))
    metrics = None
    for cohort, members in (("all", scored), ("recent", scored.filter(F.col("tenure") <= max_tenure))):
        part = evaluation.offline_metrics(members, by=["model"]).withColumn("cohort", F.lit(cohort))
        metrics = part if metrics is None else metrics.unionByName(part)
    size = F.element_at(F.create_map(*[F.lit(x) for n, c in columns.items() for x in (n, len(c))]), F.col("model"))
    base = F.max(F.when(F.col("model") == "window", F.col("auc"))).over(Window.partitionBy("cohort"))
    return written(metrics.select(F.col("model").alias("feature_set"), "cohort", size.alias("features"), "samples",
                                  "positives", "auc", (F.col("auc") - base).alias("gain")), f"{out_dir}/feature_sets")


SAVED_BY = {
    "main-gbdt": (main_gbdt_job, ("gbdt",)),
    "hybrid-nets": (hybrid_nets_job, ("net_gd", "net_lbfgs")),
    "leaf-deepfm": (leaf_deepfm_job, ("leaf_deepfm",)),
    "recent-users": (recent_users_job, ()),
}


def new_run(models_dir: str, job: str) -> str:
    """The folder of a new run of a training job; names sort by time."""
    return f"{models_dir}/{job}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def newest_run(spark: SparkSession, models_dir: str, job: str) -> str | None:
    """The folder of the latest run that finished: a job writes its predictions last."""
    runs = sorted(sinks.list_children(spark, f"{models_dir}/{job}"), reverse=True)
    return next((f"{models_dir}/{job}/{run}" for run in runs
                 if sinks.path_exists(spark, f"{models_dir}/{job}/{run}/predictions/_SUCCESS")), None)


def train_missing(p: Prepared, models_dir: str) -> None:
    """Run the training jobs that never finished below ``models_dir``, side by side: each trains its own models."""
    missing = [job for job in SAVED_BY if not newest_run(p.spark, models_dir, job)]
    with ThreadPoolExecutor(max_workers=len(SAVED_BY)) as pool:
        list(pool.map(lambda job: SAVED_BY[job][0](p, new_run(models_dir, job)), missing))


def score_saved_models(p: Prepared, models_dir: str, out_dir: str, cutoff: int = SCORING_CUTOFF) -> DataFrame:
    """Scores of all users at ``cutoff`` by the newest models saved below ``models_dir``.

    Only a training job that never finished there runs first. Tenure models score the users
    in their first days only.
    """
    train_missing(p, models_dir)
    saved = {job: f"{newest_run(p.spark, models_dir, job)}/models" for job in SAVED_BY}
    names = [m for _, models in SAVED_BY.values() for m in models]
    rows = build_training_set(p.with_tables(p.users, p.daily, cutoffs=(cutoff,)), models=names).table
    scored = None
    for job, (_, models) in SAVED_BY.items():
        if models:
            part = ModelSuite.load(saved[job], models).score(rows)
        else:
            part = score_recent(TenureModels.load(saved[job], p.spark), recent_rows_at(p, cutoff))
        part = part.select("user_id", "cutoff", "model", "score")
        scored = part if scored is None else scored.unionByName(part)
    return sinks.write_predictions(scored, out_dir)
