"""Monitoring and sanity reports over the aligned log, samples and feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.config import SCORING_CUTOFF, TRAIN_CUTOFFS
from churnlens.operators.features import numeric_feature_columns


def daily_active_users(daily: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct active users, events and new registrations per day with activity.

    The daily rollup has one row per user and day, so counting its rows is an exact
    distinct count without another distinct aggregation over the raw log.
    """
    per_day = daily.groupBy("day").agg(F.count(F.lit(1)).alias("active_users"), F.sum("events").alias("events"))
    new = users.groupBy(F.col("reg_day").alias("day")).agg(F.count(F.lit(1)).alias("new_users"))
    return (per_day.join(new, "day", "left")
            .select("day", "active_users", "events", F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users")))


def approx_daily_active_users(aligned: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day; mergeable partial sketches."""
    return aligned.groupBy("day").agg(
        F.approx_count_distinct("user_id", relative_error).cast("bigint").alias("active_users_est"))


def label_summary_by_cutoff(table: DataFrame) -> DataFrame:
    """Samples, labelled samples, positives and silent samples per cutoff."""
    return table.groupBy("cutoff").agg(
        F.count(F.lit(1)).alias("samples"), F.count("label").alias("labelled"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("all_active_days") == 0).alias("silent"))


def attribute_label_rates(table: DataFrame, users: DataFrame,
                          attributes: Sequence[str] = ("segment", "nation", "reg_channel", "device_type"),
                          train_cutoffs: Sequence[int] = TRAIN_CUTOFFS) -> DataFrame:
    """Positive-label rate of training samples per value of each user attribute."""
    train = (table.filter(F.col("cutoff").isin(*train_cutoffs) & F.col("label").isNotNull())
             .select("user_id", "label"))
    joined = train.join(users.select("user_id", *attributes), "user_id")
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                                for a in attributes])).alias("_pair")
    long = joined.select("label", pairs).select("_pair.attribute", "_pair.value", "label")
    return (long.groupBy("attribute", "value")
            .agg(F.count(F.lit(1)).alias("samples"), F.count_if(F.col("label") == 1).alias("positives"))
            .withColumn("rate", F.col("positives") / F.col("samples")))


def silent_users(table: DataFrame, daily: DataFrame, cutoff: int = SCORING_CUTOFF) -> DataFrame:
    """Users with no activity in the window before ``cutoff``, with their last active day."""
    silent = table.filter((F.col("cutoff") == cutoff) & (F.col("all_active_days") == 0)).select("user_id", "reg_day")
    last = daily.filter(F.col("day") <= cutoff).groupBy("user_id").agg(F.max("day").alias("last_day"))
    return silent.join(last, "user_id", "left").select("user_id", "reg_day", "last_day")


def feature_quantile_bins(table: DataFrame, bins: int = 64, train_cutoffs: Sequence[int] = TRAIN_CUTOFFS,
                          accuracy: int = 10000) -> DataFrame:
    """Approximate edges q/bins (q = 1..bins-1) of every numeric training feature.

    One aggregation computes mergeable quantile sketches for all columns at once;
    rank error is at most ``n / accuracy``.
    """
    train = table.filter(F.col("cutoff").isin(*train_cutoffs) & F.col("label").isNotNull())
    cols = numeric_feature_columns(table)
    probs = [q / bins for q in range(1, bins)]
    sketches = train.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in cols])
    per_feature = sketches.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("edges")) for c in cols])).alias("_f"))
    return per_feature.select("_f.feature", F.posexplode("_f.edges").alias("_pos", "edge")).select(
        "feature", (F.col("_pos") + 1).cast("int").alias("q"), F.col("edge").cast("double").alias("edge"))


def approx_event_percentiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of events per active user and day."""
    per_day = daily.groupBy("day").agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx(F.col("events").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_p"))
    return per_day.select("day", "users", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"),
                          F.col("_p")[2].alias("p99"))


def feature_drift(table: DataFrame, scoring_cutoff: int = SCORING_CUTOFF, bins: int = 10,
                  train_cutoffs: Sequence[int] = TRAIN_CUTOFFS, smoothing: float = 1e-4,
                  accuracy: int = 10000) -> DataFrame:
    """Population stability of every numeric feature between training and scoring rows.

    Bin edges are the training rows' approximate quantiles ``1/bins .. (bins-1)/bins``
    (one sketch aggregation for all columns). Both row sets are melted to
    (feature, value) pairs, binned against their feature's edges (a table of features x
    bins values, broadcast) and counted per feature, side and bin. The index is
    ``sum((s - t) * ln(s / t))`` over bins of the training share ``t`` and scoring share
    ``s``, each floored at ``smoothing``; above 0.2 is commonly read as a real shift.
    """
    cols = numeric_feature_columns(table)
    train = table.filter(F.col("cutoff").isin(*train_cutoffs) & F.col("label").isNotNull())
    probs = [q / bins for q in range(1, bins)]
    edges = train.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in cols])
    edges = edges.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("edges"))
                                             for c in cols])).alias("_e")).select("_e.feature", "_e.edges")
    side = (F.when(F.col("cutoff").isin(*train_cutoffs) & F.col("label").isNotNull(), F.lit("train"))
            .when(F.col("cutoff") == scoring_cutoff, F.lit("scoring")))
    melted = (table.select(side.alias("side"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])).alias("_f"))
        .filter(F.col("side").isNotNull()).select("side", "_f.feature", "_f.value"))
    binned = melted.join(F.broadcast(edges), "feature").select(
        "feature", "side", F.size(F.filter("edges", lambda e: e < F.col("value"))).alias("bin"))
    counts = binned.groupBy("feature", "side", "bin").agg(F.count(F.lit(1)).alias("n"))
    totals = Window.partitionBy("feature", "side")
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(totals))
    wide = (shares.groupBy("feature", "bin")
            .agg(F.sum(F.when(F.col("side") == "train", F.col("share"))).alias("t"),
                 F.sum(F.when(F.col("side") == "scoring", F.col("share"))).alias("s")))
    floor = F.lit(float(smoothing))
    t = F.greatest(F.coalesce(F.col("t"), F.lit(0.0)), floor)
    s_ = F.greatest(F.coalesce(F.col("s"), F.lit(0.0)), floor)
    psi = wide.groupBy("feature").agg(F.sum((s_ - t) * F.log(s_ / t)).alias("psi"))
    sizes = counts.groupBy("feature").agg(
        F.sum(F.when(F.col("side") == "train", F.col("n"))).alias("train_rows"),
        F.sum(F.when(F.col("side") == "scoring", F.col("n"))).alias("scoring_rows"))
    return (psi.join(sizes, "feature").join(F.broadcast(edges), "feature")
            .select("feature", "psi", (F.col("psi") > 0.2).alias("shifted"), "train_rows", "scoring_rows", "edges"))


# Equivalent SQL for tests (DuckDB): needs the feature CTEs --------------------------------------

def _report_ctes() -> str:
    from churnlens.operators.features import FEATURE_CTES
    return FEATURE_CTES


ACTIVE_USERS_PER_DAY_SQL = _report_ctes() + """
SELECT d.day, CAST(count(DISTINCT d.user_id) AS BIGINT) AS active_users, CAST(count(*) AS BIGINT) AS events,
       CAST((SELECT count(*) FROM users u WHERE u.reg_day = d.day) AS BIGINT) AS new_users
FROM aligned d GROUP BY d.day"""

SAMPLES_PER_CUTOFF_SQL = _report_ctes() + """
SELECT s.cutoff, CAST(count(*) AS BIGINT) AS samples, CAST(count(l.label) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE l.label = 1) AS BIGINT) AS positives,
       CAST(count(*) FILTER (WHERE f.all_active_days = 0) AS BIGINT) AS silent
FROM samples s JOIN labels l USING (user_id, cutoff) JOIN all_feat f USING (user_id, cutoff)
GROUP BY s.cutoff"""

TRAINING_ATTRIBUTE_RATES_SQL = _report_ctes() + """,
tr AS (SELECT f.label, u.segment, CAST(u.nation AS VARCHAR) AS nation, u.reg_channel, u.device_type
       FROM ft f JOIN users u USING (user_id) WHERE f.cutoff IN (14, 15, 16) AND f.label IS NOT NULL),
long AS (
  SELECT 'segment' AS attribute, segment AS value, label FROM tr
  UNION ALL SELECT 'nation', nation, label FROM tr
  UNION ALL SELECT 'reg_channel', reg_channel, label FROM tr
  UNION ALL SELECT 'device_type', device_type, label FROM tr
)
SELECT attribute, value, CAST(count(*) AS BIGINT) AS samples,
       CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
       count(*) FILTER (WHERE label = 1) / count(*) AS rate
FROM long GROUP BY attribute, value"""

SILENT_AT_SCORING_SQL = _report_ctes() + """
SELECT f.user_id, f.reg_day, (SELECT max(day) FROM daily d WHERE d.user_id = f.user_id AND d.day <= 30) AS last_day
FROM ft f WHERE f.cutoff = 30 AND f.all_active_days = 0"""
