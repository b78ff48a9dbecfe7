"""Offline evaluation, blending and selection of predicted-active users.

Scores are rounded to 6 decimals and counted per distinct rounded score before any
ordering, so the only window without a partition key runs over at most a million
distinct scores, never over the samples themselves.

AUC is tie-aware: the share of (positive, negative) pairs where the positive scores
higher, ties counting one half; NULL when a class is missing. With a threshold ``t``,
a sample is predicted active when its rounded score is at least ``t``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.ranking import global_rank

SCORE_DECIMALS = 6


def recency_score(table: DataFrame) -> Column:
    """Model-free stand-in score: ``1 / (1 + all_recency)`` (recency already filled)."""
    return F.lit(1.0) / (F.lit(1.0) + F.col("all_recency"))


def _score_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    rows = scored.filter(F.col("label").isNotNull()).withColumn("_s", F.round("score", SCORE_DECIMALS))
    return rows.groupBy(*by, "_s").agg(F.count_if(F.col("label") == 1).alias("_p"),
                                       F.count_if(F.col("label") == 0).alias("_n"))


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _f1(precision: Column, recall: Column) -> Column:
    return _ratio(F.lit(2.0) * precision * recall, precision + recall)


def offline_metrics(scored: DataFrame, by: Sequence[str] = (), threshold: float = 0.5) -> DataFrame:
    """samples, positives, auc, precision, recall and f1, overall or per group of ``by``."""
    by = list(by)
    counts = _score_counts(scored, by)
    below = Window.partitionBy(*by).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_neg_below", F.coalesce(F.sum("_n").over(below), F.lit(0)))
    agg = counts.groupBy(*by).agg(
        F.sum("_p").alias("_P"), F.sum("_n").alias("_N"),
        F.sum(F.col("_p") * (F.col("_neg_below") + F.col("_n") / 2.0)).alias("_pairs"),
        F.sum(F.when(F.col("_s") >= threshold, F.col("_p")).otherwise(0)).alias("_tp"),
        F.sum(F.when(F.col("_s") >= threshold, F.col("_n")).otherwise(0)).alias("_fp"))
    precision = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = _ratio(F.col("_tp"), F.col("_P"))
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                 F.col("_pairs") / (F.col("_P").cast("double") * F.col("_N").cast("double")))
    return agg.select(*by, (F.col("_P") + F.col("_N")).cast("bigint").alias("samples"),
                      F.col("_P").cast("bigint").alias("positives"), auc.cast("double").alias("auc"),
                      precision.alias("precision"), recall.alias("recall"), _f1(precision, recall).alias("f1"))


def best_fscore_threshold(scored: DataFrame) -> DataFrame:
    """The distinct rounded score that, as a threshold, maximises f1 (largest on ties)."""
    counts = _score_counts(scored, [])
    at_or_above = Window.orderBy(F.desc("_s")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    c = (counts.withColumn("_tp", F.sum("_p").over(at_or_above))
         .withColumn("_pred", F.sum(F.col("_p") + F.col("_n")).over(at_or_above))
         .withColumn("_P", F.sum("_p").over(everything)))
    precision = _ratio(F.col("_tp"), F.col("_pred"))
    recall = _ratio(F.col("_tp"), F.col("_P"))
    cand = c.select(F.col("_s").alias("threshold"), precision.alias("precision"), recall.alias("recall"),
                    "_P").withColumn("f1", _f1(F.col("precision"), F.col("recall")))
    best = cand.orderBy(F.desc_nulls_last("f1"), F.desc("threshold")).limit(1)
    has_pos = F.col("_P") > 0
    return best.select(*[F.when(has_pos, F.col(x)).alias(x) for x in ("threshold", "precision", "recall", "f1")])


def select_active(scored: DataFrame, threshold: float | None = 0.5, top_k: int | None = None) -> DataFrame:
    """Users predicted active, ranked by score descending then user_id ascending.

    With ``top_k`` the k best (a top-k sort, never a full one); otherwise every user
    whose score is at least ``threshold``, ranked without a single-partition window.
    """
    order = [F.desc("score"), F.asc("user_id")]
    rows = scored.select("user_id", "score")
    if top_k is not None:
        top = rows.orderBy(*order).limit(top_k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    if threshold is None:
        raise ValueError("give a threshold or top_k")
    return global_rank(rows.filter(F.col("score") >= threshold), order)


def calibration_by_score_bin(scored: DataFrame, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Predicted against observed activity per equal-width score bin of labelled samples.

    Bin ``b`` holds scores in ``[b/bins, (b+1)/bins)``, the last bin also 1.0. Per bin:
    samples, mean score, observed positive rate and their gap. A calibrated model has
    small gaps, which is what turning scores into an active list at 0.5 relies on.
    One partial aggregation per group and bin; nothing is ordered globally.
    """
    by = list(by)
    rows = scored.filter(F.col("label").isNotNull() & F.col("score").isNotNull())
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    agg = rows.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("score").alias("mean_score"),
        F.avg(F.col("label").cast("double")).alias("positive_rate"))
    return agg.select(*by, "bin", (F.col("bin") / F.lit(float(bins))).alias("lower"),
                      ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"), "samples", "mean_score",
                      "positive_rate", (F.col("positive_rate") - F.col("mean_score")).alias("gap"))


def blend_scores(predictions: DataFrame, weights: Mapping[str, float] | None = None,
                 name: str = "blend") -> DataFrame:
    """Weighted mean of the scores each sample received; unlisted models weigh 1.

    A sample scored by one model keeps its score. Blends probabilities, so cohorts
    scored by different models stay comparable.
    """
    weight = F.lit(1.0)
    if weights:
        table = F.create_map(*[x for m, w in weights.items() for x in (F.lit(m), F.lit(float(w)))])
        weight = F.coalesce(F.try_element_at(table, F.col("model")), F.lit(1.0))
    rows = predictions.withColumn("_w", weight)
    return (rows.groupBy("user_id", "cutoff")
            .agg(F.try_divide(F.sum(F.col("_w") * F.col("score")), F.sum("_w")).alias("score"))
            .select("user_id", "cutoff", F.lit(name).alias("model"), "score"))


# Equivalent SQL for tests (DuckDB): needs the feature CTEs; scores 1/(1 + all_recency) ---------

def _metrics_sql(group: str | None, cutoff: int = 23) -> str:
    from churnlens.operators.features import FEATURE_CTES
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group}" if group else ""
    return FEATURE_CTES + f""",
scored AS (SELECT *, round(1.0 / (1 + all_recency), 6) AS s FROM ft WHERE cutoff = {cutoff} AND label IS NOT NULL),
pairs AS (
  SELECT {g}sum(p * (coalesce(neg_below, 0) + n / 2.0)) AS pairs
  FROM (SELECT {g}s, p, n, sum(n) OVER ({part} ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS neg_below
        FROM (SELECT {g}s, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
              FROM scored GROUP BY {g}s))
  {"GROUP BY " + group if group else ""}
),
totals AS (
  SELECT {g}count(*) AS samples, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N,
         count(*) FILTER (WHERE label = 1 AND s >= 0.5) AS tp, count(*) FILTER (WHERE s >= 0.5) AS pred
  FROM scored {"GROUP BY " + group if group else ""}
),
m AS (
  SELECT {g}CAST(samples AS BIGINT) AS samples, CAST(P AS BIGINT) AS positives,
    CASE WHEN P > 0 AND N > 0 THEN pairs / (P * N) END AS auc,
    CASE WHEN pred > 0 THEN tp / pred END AS precision,
    CASE WHEN P > 0 THEN tp / P END AS recall
  FROM totals {"JOIN pairs USING (" + group + ")" if group else "CROSS JOIN pairs"}
)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM m"""


SCORE_METRICS_SQL = _metrics_sql(None)

SCORE_METRICS_BY_TENURE_SQL = _metrics_sql("tenure")

RECENCY_YARDSTICK_SQL = "SELECT samples, positives, auc FROM (" + SCORE_METRICS_SQL + ")"


def _threshold_sql() -> str:
    from churnlens.operators.features import FEATURE_CTES
    return FEATURE_CTES + """,
scored AS (SELECT *, round(1.0 / (1 + all_recency), 6) AS s FROM ft WHERE cutoff = 23 AND label IS NOT NULL),
cands AS (
  SELECT t.s AS threshold,
    count(*) FILTER (WHERE x.s >= t.s AND x.label = 1) AS tp,
    count(*) FILTER (WHERE x.s >= t.s) AS pred,
    count(*) FILTER (WHERE x.label = 1) AS P
  FROM (SELECT DISTINCT s FROM scored) t CROSS JOIN scored x GROUP BY t.s
),
m AS (SELECT threshold, tp / pred AS precision, CASE WHEN P > 0 THEN tp / P END AS recall, P FROM cands),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT CASE WHEN P > 0 THEN threshold END AS threshold, CASE WHEN P > 0 THEN precision END AS precision,
       CASE WHEN P > 0 THEN recall END AS recall, CASE WHEN P > 0 THEN f1 END AS f1
FROM f ORDER BY f1 DESC NULLS LAST, threshold DESC LIMIT 1"""


BEST_F1_THRESHOLD_SQL = _threshold_sql()


def _select_sql() -> str:
    from churnlens.operators.features import FEATURE_CTES
    return FEATURE_CTES + """
SELECT user_id, 1.0 / (1 + all_recency) AS score,
       CAST(row_number() OVER (ORDER BY 1.0 / (1 + all_recency) DESC, user_id) AS INTEGER) AS rank
FROM ft WHERE cutoff = 30 AND 1.0 / (1 + all_recency) >= 0.5"""


ACTIVE_BY_THRESHOLD_SQL = _select_sql()


def _blend_sql() -> str:
    from churnlens.operators.features import FEATURE_CTES
    return FEATURE_CTES + """,
preds AS (
  SELECT user_id, cutoff, 'recency' AS model, 1.0 / (1 + all_recency) AS score FROM ft WHERE cutoff = 23
  UNION ALL
  SELECT user_id, cutoff, 'days', all_active_days / 14 FROM ft WHERE cutoff = 23 AND tenure >= 3
)
SELECT user_id, cutoff, 'blend' AS model, avg(score) AS score FROM preds GROUP BY user_id, cutoff"""


EQUAL_WEIGHT_BLEND_SQL = _blend_sql()
