"""The separate path for the newest users.

Ordinary sliding windows predict users registered in the last few days poorly: they
have almost no history. Instead, every user is observed one day at a time from
registration: tenure k = 1..T gives a sample at cutoff ``reg_day + k - 1``, labelled
like any other sample. Older users thus provide labelled examples of "a user on their
k-th day", and one model per tenure scores the recent users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.config import HORIZON, MAX_RECENT_TENURE, PERIOD_DAYS, SCORING_CUTOFF
from churnlens.operators.features import REG_COLUMNS, SUM_TYPE, _reg_aggs
from churnlens.operators.samples import label_expr


def split_recent(samples: DataFrame, max_tenure: int = MAX_RECENT_TENURE) -> DataFrame:
    """'recent' when tenure is at most ``max_tenure``, else 'established'."""
    cohort = F.when(F.col("tenure") <= max_tenure, "recent").otherwise("established")
    return samples.select("user_id", "cutoff", "tenure", cohort.alias("cohort"))


def single_day_samples(users: DataFrame, daily: DataFrame, max_tenure: int = MAX_RECENT_TENURE,
                       horizon: int = HORIZON, last_day: int = PERIOD_DAYS) -> DataFrame:
    """One labelled sample per user and tenure 1..T whose label window ends by ``last_day``.

    For a backtest pass the validation cutoff as ``last_day``, so no training label
    reads past it.
    """
    base = (users.select("user_id", "reg_day", F.explode(F.sequence(F.lit(1), F.lit(max_tenure))).alias("tenure"))
            .withColumn("cutoff", F.col("reg_day") + F.col("tenure") - 1)
            .filter(F.col("cutoff") + horizon <= last_day))
    d = daily.select(F.col("user_id").alias("_uid"), "day", "events")
    cond = ((F.col("user_id") == F.col("_uid")) & (F.col("day") > F.col("cutoff"))
            & (F.col("day") <= F.col("cutoff") + horizon))
    return (base.join(d, cond, "left")
            .groupBy("user_id", "tenure", "cutoff", "reg_day")
            .agg(label_expr(horizon, last_day, None).alias("label")))


def recent_rows(users: DataFrame, single: DataFrame, scoring_cutoff: int = SCORING_CUTOFF,
                max_tenure: int = MAX_RECENT_TENURE) -> DataFrame:
    """Training rows (single-day samples) plus the recent users to score at the cutoff."""
    scoring = (users.filter(F.col("reg_day").between(scoring_cutoff - max_tenure + 1, scoring_cutoff))
               .select("user_id", (F.lit(scoring_cutoff) - F.col("reg_day") + 1).cast("int").alias("tenure"),
                       F.lit(scoring_cutoff).alias("cutoff"), "reg_day"))
    return single.select("user_id", "tenure", "cutoff", "reg_day").unionByName(scoring)


def recent_features(rows: DataFrame, daily: DataFrame, max_tenure: int = MAX_RECENT_TENURE) -> DataFrame:
    """Registration-day block, activity since then, and events on each day since registering.

    ``rows`` holds (user_id, tenure, cutoff, reg_day). ``d<k>_events`` is the events on
    day ``reg_day + k - 1`` for k up to the tenure, NULL beyond it; nothing after the
    cutoff is read.
    """
    d = daily.withColumnRenamed("user_id", "_uid")
    cond = ((F.col("user_id") == F.col("_uid")) & (F.col("day") >= F.col("reg_day"))
            & (F.col("day") <= F.col("cutoff")))
    joined = rows.select("user_id", "tenure", "cutoff", "reg_day").join(d, cond, "left")
    after = F.col("day") > F.col("reg_day")
    day_cols = [F.when(F.col("tenure") >= k,
                       F.coalesce(F.sum(F.when(F.col("day") == F.col("reg_day") + (k - 1), F.col("events"))), F.lit(0)))
                .cast("bigint").alias(f"d{k}_events") for k in range(1, max_tenure + 1)]
    out = joined.groupBy("user_id", "tenure", "cutoff").agg(
        *_reg_aggs(),
        F.coalesce(F.sum(F.when(after, F.col("events"))), F.lit(0)).alias("post_events"),
        F.count(F.when(after, F.lit(1))).alias("post_active_days"),
        F.coalesce(F.sum(F.when(after, F.col("value_sum"))), F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE).alias("post_value_sum"),
        *day_cols)
    return out.select("user_id", "tenure", "cutoff", *REG_COLUMNS, "post_events", "post_active_days",
                      "post_value_sum", *[f"d{k}_events" for k in range(1, max_tenure + 1)])


def recent_feature_columns(max_tenure: int = MAX_RECENT_TENURE) -> list[str]:
    return (REG_COLUMNS + ["post_events", "post_active_days", "post_value_sum"]
            + [f"d{k}_events" for k in range(1, max_tenure + 1)])


def tenure_rates(single: DataFrame) -> DataFrame:
    """Samples, positives and positive rate per tenure."""
    return (single.groupBy("tenure").agg(F.count(F.lit(1)).alias("samples"), F.sum("label").cast("bigint").alias("positives"))
            .withColumn("rate", F.col("positives") / F.col("samples")))


def retention_by_registration_day(single: DataFrame) -> DataFrame:
    """Users, still-active users and their rate per registration day and tenure."""
    return (single.groupBy("reg_day", "tenure")
            .agg(F.count(F.lit(1)).alias("users"), F.sum("label").cast("bigint").alias("active"))
            .withColumn("rate", F.col("active") / F.col("users")))


def tenure_label_history(single: DataFrame) -> DataFrame:
    """Each user's single-day labels ordered by tenure (at most T per user)."""
    pairs = F.sort_array(F.collect_list(F.struct("tenure", "label")))
    return single.groupBy("user_id").agg(F.transform(pairs, lambda p: p["label"]).alias("labels"))


def route_predictions(main: DataFrame, recent: DataFrame) -> DataFrame:
    """One score per sample: the recent-user model's when it scored the user, else main.

    ``main`` has (user_id, cutoff, tenure, score); ``recent`` has (user_id, cutoff,
    model, score) for the users its tenure models cover.
    """
    r = recent.select(F.col("user_id").alias("_uid"), F.col("cutoff").alias("_cut"),
                      F.col("model").alias("_model"), F.col("score").alias("_score"))
    joined = main.join(r, (F.col("user_id") == F.col("_uid")) & (F.col("cutoff") == F.col("_cut")), "left")
    return joined.select("user_id", "cutoff", "tenure",
                         F.coalesce(F.col("_model"), F.lit("main")).alias("model"),
                         F.when(F.col("_model").isNotNull(), F.col("_score")).otherwise(F.col("score")).alias("score"))


# Equivalent SQL for tests (DuckDB): needs the feature CTEs --------------------------------------

SINGLE_DAY_CTE = """
single AS (
  SELECT u.user_id, CAST(t.k AS INTEGER) AS tenure, CAST(u.reg_day + t.k - 1 AS INTEGER) AS cutoff, u.reg_day,
    CASE WHEN EXISTS (SELECT 1 FROM daily d WHERE d.user_id = u.user_id
                      AND d.day BETWEEN u.reg_day + t.k AND u.reg_day + t.k - 1 + 7) THEN 1 ELSE 0 END AS label
  FROM users u CROSS JOIN range(1, 6) t(k)
  WHERE u.reg_day + t.k - 1 + 7 <= 30
)"""


def _recent_ctes() -> str:
    from churnlens.operators.features import FEATURE_CTES
    return FEATURE_CTES + "," + SINGLE_DAY_CTE


RECENT_CTES = _recent_ctes()

SINGLE_DAY_SAMPLES_SQL = RECENT_CTES + "\nSELECT user_id, tenure, cutoff, reg_day, CAST(label AS INTEGER) AS label FROM single"

RECENCY_COHORT_TAGS_SQL = RECENT_CTES + """
SELECT user_id, cutoff, tenure, CASE WHEN tenure <= 5 THEN 'recent' ELSE 'established' END AS cohort FROM samples"""

TENURE_LABEL_RATES_SQL = RECENT_CTES + """
SELECT tenure, CAST(count(*) AS BIGINT) AS samples, CAST(sum(label) AS BIGINT) AS positives,
       sum(label) / count(*) AS rate
FROM single GROUP BY tenure"""

RETENTION_BY_REG_DAY_SQL = RECENT_CTES + """
SELECT reg_day, tenure, CAST(count(*) AS BIGINT) AS users, CAST(sum(label) AS BIGINT) AS active,
       sum(label) / count(*) AS rate
FROM single GROUP BY reg_day, tenure"""

TENURE_LABEL_LISTS_SQL = RECENT_CTES + """
SELECT user_id, list(CAST(label AS INTEGER) ORDER BY tenure) AS labels FROM single GROUP BY user_id"""

RECENT_FEATURE_ROWS_SQL = RECENT_CTES + """,
rrows AS (
  SELECT user_id, tenure, cutoff, reg_day FROM single
  UNION ALL
  SELECT user_id, CAST(31 - reg_day AS INTEGER), 30, reg_day FROM users WHERE reg_day BETWEEN 26 AND 30
),
rpost AS (
  SELECT r.user_id, r.cutoff, r.tenure,
    CAST(coalesce(sum(d.events) FILTER (WHERE d.day > r.reg_day), 0) AS BIGINT) AS post_events,
    CAST(count(d.day) FILTER (WHERE d.day > r.reg_day) AS BIGINT) AS post_active_days,
    CAST(coalesce(sum(d.value_sum) FILTER (WHERE d.day > r.reg_day), 0) AS DECIMAL(28,2)) AS post_value_sum,
    """ + ",\n    ".join(
        f"CASE WHEN r.tenure >= {k} THEN CAST(coalesce(sum(d.events) FILTER (WHERE d.day = r.reg_day + {k - 1}), 0) AS BIGINT) END AS d{k}_events"
        for k in range(1, 6)) + """
  FROM rrows r LEFT JOIN daily d ON d.user_id = r.user_id AND d.day BETWEEN r.reg_day AND r.cutoff
  GROUP BY r.user_id, r.cutoff, r.tenure, r.reg_day
)
SELECT p.user_id, p.tenure, p.cutoff, g.* EXCLUDE (user_id), p.* EXCLUDE (user_id, tenure, cutoff)
FROM rpost p JOIN reg_feat g ON g.user_id = p.user_id"""

ROUTED_STANDIN_SCORES_SQL = RECENT_CTES + """,
rates AS (SELECT tenure, sum(label) / count(*) AS rate FROM single GROUP BY tenure)
SELECT f.user_id, f.cutoff, f.tenure,
  CASE WHEN r.rate IS NOT NULL THEN 'tenure_' || f.tenure ELSE 'main' END AS model,
  CASE WHEN r.rate IS NOT NULL THEN r.rate ELSE 1.0 / (1 + f.all_recency) END AS score
FROM ft f LEFT JOIN rates r ON r.tenure = f.tenure AND f.tenure <= 5
WHERE f.cutoff = 30"""
