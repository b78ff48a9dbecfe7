"""Visits to the app: runs of one user's events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_SECONDS = 30 * 60


def app_sessions(events: DataFrame, users: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """One row per session of each cohort user, numbered from 1 in time order.

    ``events`` are accepted events with their time (``accepted_events``). A pause of exactly
    ``pause_seconds`` still continues a session. Events inside one clock interval of that length are
    never a pause apart, so they are summed up first; heavy accounts then reach the join and
    the per-user window with at most one row per interval and day.
    """
    of_source = {"launches": F.count_if(F.col("source") == "launches"),
                 "actions": F.count_if(F.col("source") == "video_actions")}
    watched = F.sum(F.when(F.col("source") == "video_actions", F.col("value")).otherwise(0))
    bursts = events.groupBy("user_id", "day", F.window("event_ts", f"{pause_seconds} seconds")).agg(
        F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"), F.count(F.lit(1)).alias("events"),
        *[c.alias(n) for n, c in of_source.items()], watched.alias("watch_s"))
    kept = bursts.join(users.select("user_id", "reg_day"), "user_id").where("day >= reg_day")
    in_time = Window.partitionBy("user_id").orderBy("start_ts")
    pause = F.col("start_ts") - F.lag("end_ts").over(in_time)
    opens = F.coalesce(pause > F.expr(f"make_dt_interval(0, 0, 0, {pause_seconds})"), F.lit(True))
    return (kept.withColumn("_opens", opens.cast("int")).withColumn("session", F.sum("_opens").over(in_time).cast("int"))
            .groupBy("user_id", "session").agg(
                F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                *[F.sum(c).alias(c) for c in ("events", "launches", "actions")],
                F.sum("watch_s").cast("decimal(28,2)").alias("watch_s")))


def _sessions_sql() -> str:
    from churnlens.operators.align import BASE_CTES
    return BASE_CTES + """,
timed AS (
  SELECT c.user_id, c.event_ts, c.source, c.value,
         CASE WHEN c.event_ts - lag(c.event_ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM classified c JOIN users u ON c.user_id = u.user_id AND c.day >= u.reg_day
  WHERE c.reason IS NULL
  WINDOW w AS (PARTITION BY c.user_id ORDER BY c.event_ts)
),
told AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS session FROM timed
)
SELECT user_id, CAST(session AS INTEGER) AS session, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       count(*) AS events, count(*) FILTER (WHERE source = 'launches') AS launches,
       count(*) FILTER (WHERE source = 'video_actions') AS actions, CAST(sum(value) AS DECIMAL(28,2)) AS watch_s
FROM told GROUP BY ALL"""


# Sessions found event by event (DuckDB, for tests).
SESSIONS_BY_EVENT_SQL = _sessions_sql()
