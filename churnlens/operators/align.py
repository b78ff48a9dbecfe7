"""Align the activity log with registrations and roll it up per user and day.

Registering always involves a login, so every cohort user gets a ``launch`` on their
registration day if the log lacks one. Activity of unknown users, of users who were
already registered before the period, and from before a user's registration is
dropped. Everything downstream (features, labels, counts) reads this aligned log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.config import EVENT_TYPES

VALUE_TYPE = "decimal(18,2)"
SUM_TYPE = "decimal(28,2)"

DAILY_COLUMNS = (["user_id", "day", "events"] + [f"events_{t}" for t in EVENT_TYPES] + ["value_sum"])


def align_registration(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Activity rows of cohort users from their registration day on, plus stand-in logins.

    A multiset of ``(user_id, day, event_type, value)``; repeated rows stay.
    """
    reg = users.select("user_id", "reg_day")
    kept = (activity.join(reg, "user_id").filter(F.col("day") >= F.col("reg_day"))
            .select("user_id", "day", "event_type", "value"))
    reg_day_launches = (activity.filter(F.col("event_type") == "launch")
                        .select("user_id", F.col("day").alias("reg_day")))
    standins = (reg.join(reg_day_launches, ["user_id", "reg_day"], "left_anti")
                .select("user_id", F.col("reg_day").alias("day"), F.lit("launch").alias("event_type"),
                        F.lit(0).cast(VALUE_TYPE).alias("value")))
    return kept.unionByName(standins)


def daily_counts(activity: DataFrame, *keys: str) -> DataFrame:
    """Per (user_id, day), and ``keys`` if given: total rows, rows per event type and the exact value sum.

    Event types are listed explicitly, so no job runs to discover them; a partial
    aggregation combines rows of heavy accounts before the shuffle.
    """
    per_type = [F.count_if(F.col("event_type") == t).alias(f"events_{t}") for t in EVENT_TYPES]
    return activity.groupBy(*keys, "user_id", "day").agg(
        F.count(F.lit(1)).alias("events"), *per_type, F.sum("value").cast(SUM_TYPE).alias("value_sum"))


def daily_activity(activity: DataFrame, users: DataFrame) -> DataFrame:
    """One row per (user_id, day) of the aligned log, from the accepted activity log.

    Equal to rolling up ``align_registration(activity, users)``, but the log is
    aggregated per user and day before it meets the cohort: the join then sees at
    most one row per user and day, so a crawler with millions of actions costs no
    more than any other user. The registration-day login is added on the rolled-up
    rows: the launch count on ``reg_day`` becomes 1 where it was 0.
    """
    return align_daily_counts(daily_counts(activity), users)


def align_daily_counts(counts: DataFrame, users: DataFrame) -> DataFrame:
    """Aligned daily rows from per-(user_id, day) counts of the accepted log.

    Keeps cohort users' days from registration on and turns a registration day
    without a launch into one with a single stand-in launch.

    Every step after the join with the cohort stays inside the join's partitioning by
    user: each user meets their own count rows (or one empty row) in a left join, a
    window over the user tells whether the registration day has a row, and the
    stand-in row is emitted next to the user's first row. The result therefore comes
    out partitioned by user, ready for the per-user windows of the features and the
    joins with samples, with no further shuffle.
    """
    reg = users.select("user_id", "reg_day")
    c = counts.withColumnRenamed("user_id", "_uid")
    joined = reg.join(c, (F.col("user_id") == F.col("_uid")) & (F.col("day") >= F.col("reg_day")), "left")
    by_day = Window.partitionBy("user_id").orderBy("day")
    whole_user = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    on_reg = F.col("day") == F.col("reg_day")
    joined = joined.withColumns({
        "_has_reg_row": F.coalesce(F.max(on_reg.cast("int")).over(whole_user), F.lit(0)) == 1,
        "_first": F.row_number().over(by_day) == 1})
    has_reg_row, first = F.col("_has_reg_row"), F.col("_first")
    add = F.when(on_reg & (F.coalesce(F.col("events_launch"), F.lit(0)) == 0), F.lit(1)).otherwise(F.lit(0))

    def count_col(name: str) -> Column:
        base = F.coalesce(F.col(name), F.lit(0).cast("bigint"))
        return (base + add if name in ("events", "events_launch") else base).cast("bigint").alias(name)

    names = ["events"] + [f"events_{t}" for t in EVENT_TYPES]
    own = F.struct(F.col("day").cast("int").alias("day"), *[count_col(n) for n in names],
                   F.coalesce(F.col("value_sum"), F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE).alias("value_sum"))
    standin = F.struct(F.col("reg_day").cast("int").alias("day"),
                       *[F.lit(1 if n in ("events", "events_launch") else 0).cast("bigint").alias(n) for n in names],
                       F.lit(0).cast(SUM_TYPE).alias("value_sum"))
    rows = (F.when(F.col("day").isNull(), F.array(standin))
            .when(first & ~has_reg_row, F.array(own, standin))
            .otherwise(F.array(own)))
    return joined.select("user_id", F.explode(rows).alias("_row")).select("user_id", "_row.*")


# Equivalent SQL for tests (DuckDB): needs the CTEs of the ingest and cohort modules first ------

ALIGNED_CTE = """
aligned AS (
  SELECT a.user_id, a.day, a.event_type, a.value
  FROM activity a JOIN users u ON a.user_id = u.user_id
  WHERE a.day >= u.reg_day
  UNION ALL
  SELECT u.user_id, u.reg_day, 'launch', CAST(0 AS DECIMAL(18,2))
  FROM users u
  WHERE NOT EXISTS (SELECT 1 FROM activity a
                    WHERE a.user_id = u.user_id AND a.day = u.reg_day AND a.event_type = 'launch')
),
daily AS (
  SELECT user_id, day, CAST(count(*) AS BIGINT) AS events,
    CAST(count(*) FILTER (WHERE event_type = 'launch') AS BIGINT) AS events_launch,
    CAST(count(*) FILTER (WHERE event_type = 'upload') AS BIGINT) AS events_upload,
    CAST(count(*) FILTER (WHERE event_type = 'play') AS BIGINT) AS events_play,
    CAST(count(*) FILTER (WHERE event_type = 'like') AS BIGINT) AS events_like,
    CAST(count(*) FILTER (WHERE event_type = 'follow') AS BIGINT) AS events_follow,
    CAST(count(*) FILTER (WHERE event_type = 'share') AS BIGINT) AS events_share,
    CAST(count(*) FILTER (WHERE event_type = 'comment') AS BIGINT) AS events_comment,
    CAST(count(*) FILTER (WHERE event_type = 'report') AS BIGINT) AS events_report,
    CAST(sum(value) AS DECIMAL(28,2)) AS value_sum
  FROM aligned GROUP BY user_id, day
)"""


def _base_ctes() -> str:
    from churnlens.sources.cohort import COHORT_CTE
    from churnlens.sources.ingest import CLASSIFIED_ROWS_CTE
    return "WITH " + CLASSIFIED_ROWS_CTE + "," + COHORT_CTE + "," + ALIGNED_CTE


BASE_CTES = _base_ctes()

ALIGNED_ACTIVITY_SQL = BASE_CTES + "\nSELECT * FROM aligned"

DAILY_ACTIVITY_SQL = BASE_CTES + "\nSELECT * FROM daily"
