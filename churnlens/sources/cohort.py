"""The cohort of newly registered users, built from the raw registration log.

A user's registration is their earliest row. Re-installs register again later, often
with another channel or device, and a few users registered before the period: they
are not new users and are left out even when a later registration falls inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.config import PERIOD_DAYS, PERIOD_START
from churnlens.functions.columns import clean_label, day_index

USER_COLUMNS = ["user_id", "reg_day", "reg_ts", "reg_channel", "device_type", "segment", "nation"]


def earliest_registrations(registrations: DataFrame, period_start: str = PERIOD_START) -> DataFrame:
    """One row per user: the attributes of their earliest registration, any day.

    Rows equal in user_id and reg_ts are identical copies, so the earliest row is well
    defined; the other struct fields only make the choice repeatable. A ``min`` over a
    struct led by ``reg_ts`` is a partial aggregation, so re-registrations are combined
    before the shuffle.
    """
    first = F.min(F.struct("reg_ts", "reg_channel", "device_type", "segment", "nation")).alias("_r")
    return (registrations.filter(F.col("user_id").isNotNull() & F.col("reg_ts").isNotNull())
            .groupBy("user_id").agg(first)
            .select("user_id", day_index("_r.reg_ts", period_start).alias("reg_day"), F.col("_r.reg_ts").alias("reg_ts"),
                    clean_label("_r.reg_channel").alias("reg_channel"),
                    clean_label("_r.device_type").alias("device_type"), F.col("_r.segment").alias("segment"),
                    F.col("_r.nation").alias("nation")))


def build_user_cohort(registrations: DataFrame, period_start: str = PERIOD_START,
                      days: int = PERIOD_DAYS) -> DataFrame:
    """Users whose first registration falls on days ``1..days``, one row each."""
    users = earliest_registrations(registrations, period_start)
    return users.filter(F.col("reg_day").between(1, days)).select(*USER_COLUMNS)


def repeat_registrations(registrations: DataFrame) -> DataFrame:
    """Users registered more than once, and whether channel or device changed.

    ``changed`` compares the cleaned channel and device over all of a user's rows,
    NULL counting as a value of its own. Min and max of a NULL-tagged encoding keep
    the whole test inside one partial aggregation.
    """
    def tagged(c: str):
        cleaned = clean_label(c)
        return F.when(cleaned.isNull(), F.lit("n")).otherwise(F.concat(F.lit("v"), cleaned))

    per_user = registrations.groupBy("user_id").agg(
        F.count_distinct("reg_ts").alias("registrations"),
        F.min("reg_ts").alias("first_ts"), F.max("reg_ts").alias("last_ts"),
        F.min(tagged("reg_channel")).alias("_c_lo"), F.max(tagged("reg_channel")).alias("_c_hi"),
        F.min(tagged("device_type")).alias("_d_lo"), F.max(tagged("device_type")).alias("_d_hi"))
    return (per_user.filter(F.col("registrations") >= 2)
            .select("user_id", "registrations", "first_ts", "last_ts",
                    ((F.col("_c_lo") != F.col("_c_hi")) | (F.col("_d_lo") != F.col("_d_hi"))).alias("changed")))


# Equivalent SQL for tests (DuckDB, raw tables as views) --------------------------------------

COHORT_CTE = r"""
first_reg AS (
  SELECT user_id, reg_ts,
         lower(regexp_replace(reg_channel, '^\s+|\s+$', '', 'g')) AS reg_channel,
         lower(regexp_replace(device_type, '^\s+|\s+$', '', 'g')) AS device_type,
         segment, nation,
         CAST(date_diff('day', DATE '2025-02-28', CAST(reg_ts AS DATE)) AS INTEGER) AS reg_day
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id
               ORDER BY reg_ts, reg_channel, device_type, segment, nation) AS rnk
        FROM registrations WHERE user_id IS NOT NULL AND reg_ts IS NOT NULL)
  WHERE rnk = 1
),
users AS (
  SELECT user_id, reg_day, reg_ts, reg_channel, device_type, segment, nation
  FROM first_reg WHERE reg_day BETWEEN 1 AND 30
)"""

NEW_USER_COHORT_SQL = "WITH " + COHORT_CTE + "\nSELECT * FROM users"

REPEAT_REGISTRATIONS_SQL = r"""
WITH cleaned AS (
  SELECT user_id, reg_ts,
         lower(regexp_replace(reg_channel, '^\s+|\s+$', '', 'g')) AS ch,
         lower(regexp_replace(device_type, '^\s+|\s+$', '', 'g')) AS dev
  FROM registrations
)
SELECT user_id, CAST(count(DISTINCT reg_ts) AS BIGINT) AS registrations,
       min(reg_ts) AS first_ts, max(reg_ts) AS last_ts,
       (count(DISTINCT coalesce('v' || ch, 'n')) > 1 OR count(DISTINCT coalesce('v' || dev, 'n')) > 1) AS changed
FROM cleaned GROUP BY user_id
HAVING count(DISTINCT reg_ts) >= 2"""
