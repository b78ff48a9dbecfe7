"""How long new users stay silent, from complete and unfinished weeks alike.

A user seen on their k-th day is followed day by day until they return or observation ends.
Whoever is still silent at the end counts as far as they were observed (the product-limit
estimate), so the newest users contribute although their labels are not known yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.config import HORIZON, MAX_RECENT_TENURE, PERIOD_DAYS


def hazard_by_day(users: DataFrame, daily: DataFrame, max_tenure: int = MAX_RECENT_TENURE, steps: int = HORIZON,
                  last_day: int = PERIOD_DAYS) -> DataFrame:
    """Per tenure and day after it: users still silent, those who return then, and the share silent after it.

    Each user's days meet their at most ``max_tenure`` cutoffs in one join by user. Everything later works
    on one row per tenure and step.
    """
    cutoffs = users.select("user_id", "reg_day", F.explode(F.sequence(F.lit(1), F.lit(max_tenure))).alias("tenure")).select(
        "user_id", "tenure", (F.col("reg_day") + F.col("tenure") - 1).alias("cutoff")).where(F.col("cutoff") < last_day)
    days = daily.select(F.col("user_id").alias("_uid"), "day")
    later = (F.col("user_id") == F.col("_uid")) & (F.col("day") > F.col("cutoff")) & (
        F.col("day") <= F.least(F.col("cutoff") + steps, F.lit(last_day)))
    followed = (cutoffs.join(days, later, "left").groupBy("user_id", "tenure", "cutoff")
                .agg((F.min("day") - F.col("cutoff")).alias("_back")))
    seen = F.least(F.coalesce("_back", F.lit(steps)), F.lit(last_day) - F.col("cutoff"))
    counts = (followed.select("tenure", "_back", F.explode(F.sequence(F.lit(1), seen)).alias("step")).groupBy("tenure", "step")
              .agg(F.count(F.lit(1)).alias("at_risk"), F.count_if(F.col("_back") == F.col("step")).alias("returned"))
              .withColumn("hazard", F.col("returned") / F.col("at_risk")))
    so_far = Window.partitionBy("tenure").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(F.col("tenure").cast("int"), F.col("step").cast("int"), "at_risk", "returned", "hazard",
                         F.product(1 - F.col("hazard")).over(so_far).alias("silent"))


def _hazard_sql() -> str:
    from churnlens.operators.align import BASE_CTES
    return BASE_CTES + """,
followed AS (
  SELECT u.user_id, k.tenure, u.reg_day + k.tenure - 1 AS cutoff, s.step
  FROM users u, (SELECT unnest([1, 2, 3, 4, 5]) AS tenure) k, (SELECT unnest([1, 2, 3, 4, 5, 6, 7]) AS step) s
  WHERE u.reg_day + k.tenure - 1 + s.step <= 30
),
counts AS (
  SELECT tenure, step, count(*) AS at_risk,
         count(*) FILTER (EXISTS (SELECT 1 FROM daily d WHERE d.user_id = f.user_id AND d.day = f.cutoff + f.step)) AS returned
  FROM followed f
  WHERE NOT EXISTS (SELECT 1 FROM daily d WHERE d.user_id = f.user_id AND d.day > f.cutoff AND d.day < f.cutoff + f.step)
  GROUP BY tenure, step
)
SELECT CAST(tenure AS INTEGER) AS tenure, CAST(step AS INTEGER) AS step, at_risk, returned, returned / at_risk AS hazard,
       product(1 - returned / at_risk) OVER (PARTITION BY tenure ORDER BY step) AS silent
FROM counts"""


# Silent and returning users counted step by step for every tenure (DuckDB).
SILENCE_BY_TENURE_SQL = _hazard_sql()
