"""Validate the three raw activity logs and turn them into one clean activity log.

Rules, applied in this order to every raw row (the first failed rule is the reason):

1. ``duplicate``: a re-delivered video action. Copies share ``action_id``; only the
   copy with the earliest ``ingest_ts`` is considered.
2. ``null_user``: no ``user_id``.
3. ``null_time``: no event time (``launch_ts``, ``upload_ts`` or ``action_ts``).
4. ``out_of_period``: the event's day is outside ``1..days``.
5. ``bad_type``: a video action whose trimmed, lower-cased type is not a known action.
6. ``bad_value``: a negative ``watch_s``.

Accepted rows become ``(user_id, day, event_type, value)``; identical launches are
separate app starts and all stay. Rejected rows keep enough of the raw row to be
inspected in the quarantine table.

Scale notes: launches and uploads need no shuffle; their filters reach the Parquet
reader. Video actions are shuffled once by ``action_id`` (a key without skew, unlike
``user_id`` where one crawler holds a tenth of the rows) on the few columns the rules
read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.config import ACTION_TYPES, PERIOD_DAYS, PERIOD_START
from churnlens.functions.columns import clean_label, day_index, period_bounds

VALUE_TYPE = "decimal(18,2)"

_QUARANTINE_COLUMNS = ["source", "reason", "user_id", "event_ts", "ingest_ts", "action_id", "raw_type"]


ACTION_COLUMNS = ["action_id", "user_id", "action_ts", "action_type", "page", "video_id", "author_id",
                  "watch_s", "ingest_ts"]


def dedupe_video_actions(video_actions: DataFrame) -> DataFrame:
    """One row per ``action_id``: the copy that arrived first, otherwise untouched.

    A ``min`` over a struct led by ``ingest_ts`` is a partial aggregation: copies are
    combined map-side, so even an action delivered millions of times reaches its
    reducer as one row per map task. Copies share every column but ``ingest_ts``, so
    the struct's other fields only make ties (identical rows) resolve to one row.
    """
    present = [c for c in ACTION_COLUMNS if c in video_actions.columns and c != "action_id"]
    order = ["ingest_ts"] + [c for c in present if c != "ingest_ts"]
    first = F.min(F.struct(*order)).alias("_first")
    return (video_actions.groupBy("action_id").agg(first)
            .select("action_id", *[F.col(f"_first.{c}").alias(c) for c in present]))


def flag_redeliveries(video_actions: DataFrame) -> DataFrame:
    """The columns the rules read of every row, ``duplicate`` being true for all copies but the first delivered.

    One partial aggregation finds each action's first copy and how often it was delivered.
    Only actions delivered again are joined with their rows, where equal copies are counted
    before they move. A window would hold all copies of a hot action in one task.
    """
    values = ["ingest_ts", "user_id", "action_ts", "action_type", "watch_s"]
    rows = video_actions.select("action_id", *values)
    actions = rows.groupBy("action_id").agg(F.min(F.struct(*values)).alias("_first"), F.count(F.lit(1)).alias("_copies"))
    # Both uses keep the count, so that they share one shuffle of the actions.
    kept = actions.filter(F.col("_copies") > 0).select("action_id", "_first.*", F.lit(False).alias("duplicate"))
    again = actions.filter(F.col("_copies") > 1).select(F.col("action_id").alias("_id"), "_first")
    copies = (rows.join(again, F.col("action_id").eqNullSafe(F.col("_id")))
              .withColumn("_kept", F.struct(*values).eqNullSafe(F.col("_first")).cast("int"))
              .groupBy("action_id", *values, "_kept").agg(F.count(F.lit(1)).alias("_n")))
    later = F.explode(F.array_repeat(F.lit(True), (F.col("_n") - F.col("_kept")).cast("int")))
    return kept.unionByName(copies.select("action_id", *values, later.alias("duplicate")))


def launch_rows(launches: DataFrame) -> DataFrame:
    """Raw launches in the common raw-row shape (never duplicates)."""
    return launches.select(
        F.lit("launches").alias("source"), "user_id", F.col("launch_ts").alias("event_ts"), "ingest_ts",
        F.lit(None).cast("bigint").alias("action_id"), F.lit(None).cast("string").alias("raw_type"),
        F.lit("launch").alias("event_type"), F.lit(0).cast(VALUE_TYPE).alias("value"),
        F.lit(None).cast(VALUE_TYPE).alias("watch_s"), F.lit(False).alias("duplicate"))


def upload_rows(uploads: DataFrame) -> DataFrame:
    """Raw uploads in the common raw-row shape (never duplicates)."""
    return uploads.select(
        F.lit("uploads").alias("source"), "user_id", F.col("upload_ts").alias("event_ts"), "ingest_ts",
        F.lit(None).cast("bigint").alias("action_id"), F.lit(None).cast("string").alias("raw_type"),
        F.lit("upload").alias("event_type"), F.lit(0).cast(VALUE_TYPE).alias("value"),
        F.lit(None).cast(VALUE_TYPE).alias("watch_s"), F.lit(False).alias("duplicate"))


def action_rows(flagged_actions: DataFrame) -> DataFrame:
    """Video actions carrying a ``duplicate`` flag, in the common raw-row shape."""
    zero = F.lit(0).cast(VALUE_TYPE)
    return flagged_actions.select(
        F.lit("video_actions").alias("source"), "user_id", F.col("action_ts").alias("event_ts"), "ingest_ts",
        "action_id", F.col("action_type").alias("raw_type"), clean_label("action_type").alias("event_type"),
        F.coalesce("watch_s", zero).alias("value"), "watch_s", "duplicate")


def classify(rows: DataFrame, period_start: str = PERIOD_START, days: int = PERIOD_DAYS) -> DataFrame:
    """Raw rows (common shape) with ``day`` and ``reason``: NULL when accepted."""
    rows = rows.withColumn("day", day_index("event_ts", period_start))
    is_action = F.col("source") == "video_actions"
    reason = (F.when(F.col("duplicate"), "duplicate")
              .when(F.col("user_id").isNull(), "null_user")
              .when(F.col("event_ts").isNull(), "null_time")
              .when((F.col("day") < 1) | (F.col("day") > days), "out_of_period")
              .when(is_action & ~F.col("event_type").isin(*ACTION_TYPES), "bad_type")
              .when(is_action & (F.col("watch_s") < 0), "bad_value"))
    return rows.withColumn("reason", reason)


def accepted(classified: DataFrame) -> DataFrame:
    """Accepted rows as ``(user_id, day, event_type, value)``."""
    return classified.filter(F.col("reason").isNull()).select("user_id", "day", "event_type", "value")


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected rows in the quarantine shape."""
    return classified.filter(F.col("reason").isNotNull()).select(*_QUARANTINE_COLUMNS)


def classify_raw_rows(launches: DataFrame, uploads: DataFrame, video_actions: DataFrame,
                      period_start: str = PERIOD_START, days: int = PERIOD_DAYS) -> DataFrame:
    """Every raw row with ``reason``: NULL when accepted, else the first failed rule."""
    rows = (launch_rows(launches).unionByName(upload_rows(uploads))
            .unionByName(action_rows(flag_redeliveries(video_actions))))
    return classify(rows, period_start, days)


def ingest_activity_log(launches: DataFrame, uploads: DataFrame, video_actions: DataFrame,
                        period_start: str = PERIOD_START, days: int = PERIOD_DAYS) -> DataFrame:
    """Accepted events as ``(user_id, day, event_type, value)``, a multiset.

    Equivalent to ``classify_raw_rows(...)`` rows whose reason is NULL, but written so
    the user and time filters of launches and uploads reach the Parquet scan.
    """
    start, end = period_bounds(period_start, days)
    zero = F.lit(0).cast(VALUE_TYPE)

    def in_period(ts: str) -> Column:
        return F.col("user_id").isNotNull() & (F.col(ts) >= start) & (F.col(ts) < end)

    launch_rows = launches.filter(in_period("launch_ts")).select(
        "user_id", day_index("launch_ts", period_start).alias("day"),
        F.lit("launch").alias("event_type"), zero.alias("value"))
    upload_rows = uploads.filter(in_period("upload_ts")).select(
        "user_id", day_index("upload_ts", period_start).alias("day"),
        F.lit("upload").alias("event_type"), zero.alias("value"))
    first_copies = dedupe_video_actions(
        video_actions.select("action_id", "user_id", "action_ts", "action_type", "watch_s", "ingest_ts"))
    action_rows = (first_copies
                   .withColumn("event_type", clean_label("action_type"))
                   .filter(in_period("action_ts") & F.col("event_type").isin(*ACTION_TYPES)
                           & (F.col("watch_s").isNull() | (F.col("watch_s") >= 0)))
                   .select("user_id", day_index("action_ts", period_start).alias("day"),
                           "event_type", F.coalesce("watch_s", zero).alias("value")))
    return launch_rows.unionByName(upload_rows).unionByName(action_rows)


def accepted_events(launches: DataFrame, uploads: DataFrame, video_actions: DataFrame,
                    period_start: str = PERIOD_START, days: int = PERIOD_DAYS) -> DataFrame:
    """Accepted events with their source, time and first arrival, for jobs that need more than the day."""
    firsts = dedupe_video_actions(video_actions.drop("page", "video_id", "author_id")).withColumn("duplicate", F.lit(False))
    rows = launch_rows(launches).unionByName(upload_rows(uploads)).unionByName(action_rows(firsts))
    return (classify(rows, period_start, days).filter(F.col("reason").isNull())
            .select("user_id", "day", "event_ts", "ingest_ts", "source", "event_type", "value"))


def accepted_video_actions(video_actions: DataFrame, period_start: str = PERIOD_START, days: int = PERIOD_DAYS) -> DataFrame:
    """Accepted video actions, one row each, with their page, video and author."""
    firsts = dedupe_video_actions(video_actions)
    judged = firsts.withColumns({
        "source": F.lit("video_actions"), "event_ts": F.col("action_ts"), "event_type": clean_label("action_type"),
        "duplicate": F.lit(False)})
    return (classify(judged, period_start, days).filter(F.col("reason").isNull())
            .select("action_id", "user_id", "day", "page", "video_id", "author_id"))


def quarantine_bad_rows(launches: DataFrame, uploads: DataFrame, video_actions: DataFrame,
                        period_start: str = PERIOD_START, days: int = PERIOD_DAYS) -> DataFrame:
    """Every rejected raw row with the first rule it fails."""
    return rejected(classify_raw_rows(launches, uploads, video_actions, period_start, days))


def validation_report(launches: DataFrame, uploads: DataFrame, video_actions: DataFrame,
                      period_start: str = PERIOD_START, days: int = PERIOD_DAYS) -> DataFrame:
    """Rows per source and outcome ('accepted' or a reason) with their share of the source.

    The per-source totals come from the aggregated outcomes (a handful of rows), not
    from another pass over the logs.
    """
    return outcome_counts(classify_raw_rows(launches, uploads, video_actions, period_start, days))


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Rows per source and outcome of classified rows, with their share of the source."""
    counts = (classified.groupBy("source", F.coalesce("reason", F.lit("accepted")).alias("reason"))
              .agg(F.count(F.lit(1)).alias("rows")))
    per_source = Window.partitionBy("source")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_source))


def ingest_lag_profile(launches: DataFrame, uploads: DataFrame, video_actions: DataFrame) -> DataFrame:
    """How late raw rows arrive: rows and share per source and lag bucket.

    Every raw row with an event time counts, copies included. Buckets are half-open:
    under 1 hour (negative lags too), 1 hour to 1 day, 1 to 3 days, 3 days and more.
    """
    rows = (launches.select(F.lit("launches").alias("source"), F.col("launch_ts").alias("event_ts"), "ingest_ts")
            .unionByName(uploads.select(F.lit("uploads").alias("source"),
                                        F.col("upload_ts").alias("event_ts"), "ingest_ts"))
            .unionByName(video_actions.select(F.lit("video_actions").alias("source"),
                                              F.col("action_ts").alias("event_ts"), "ingest_ts"))
            .filter(F.col("event_ts").isNotNull()))
    lag = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("ingest_ts"))
    hour = 3_600_000_000
    bucket = (F.when(lag < hour, "under_1h").when(lag < 24 * hour, "1h_to_1d")
              .when(lag < 72 * hour, "1d_to_3d").otherwise("over_3d"))
    counts = rows.groupBy("source", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("source")))


def top_active_accounts(video_actions: DataFrame, k: int = 20, period_start: str = PERIOD_START) -> DataFrame:
    """The ``k`` accounts with most (de-duplicated) video actions, e.g. crawlers.

    A crawler concentrates rows on one key; counting is a partial aggregation, so its
    rows are combined map-side before the shuffle. Ties break on the smaller user_id.
    """
    rows = dedupe_video_actions(video_actions.select("action_id", "user_id", "action_ts", "action_type",
                                                     "watch_s", "ingest_ts"))
    rows = rows.filter(F.col("user_id").isNotNull())
    per_user = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct(day_index("action_ts", period_start)).alias("active_days"))
    total = rows.agg(F.count(F.lit(1))).scalar()
    top = per_user.orderBy(F.desc("actions"), "user_id").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("actions"), "user_id")))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "user_id", "actions", "active_days",
                         (F.col("actions") / total).alias("share"))


# Equivalent SQL for tests (DuckDB, raw tables as views) --------------------------------------

CLASSIFIED_ROWS_CTE = r"""
va_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY action_id
           ORDER BY ingest_ts, user_id, action_ts, action_type, watch_s) AS rnk
  FROM video_actions
),
raw_rows AS (
  SELECT 'launches' AS source, user_id, launch_ts AS event_ts, ingest_ts,
         CAST(NULL AS BIGINT) AS action_id, CAST(NULL AS VARCHAR) AS raw_type,
         'launch' AS event_type, CAST(0 AS DECIMAL(18,2)) AS value,
         CAST(NULL AS DECIMAL(18,2)) AS watch_s, FALSE AS dup
  FROM launches
  UNION ALL
  SELECT 'uploads', user_id, upload_ts, ingest_ts, NULL, NULL, 'upload',
         CAST(0 AS DECIMAL(18,2)), NULL, FALSE
  FROM uploads
  UNION ALL
  SELECT 'video_actions', user_id, action_ts, ingest_ts, action_id, action_type,
         lower(regexp_replace(action_type, '^\s+|\s+$', '', 'g')),
         coalesce(watch_s, CAST(0 AS DECIMAL(18,2))), watch_s, rnk > 1
  FROM va_ranked
),
classified AS (
  SELECT *,
    CASE WHEN dup THEN 'duplicate'
         WHEN user_id IS NULL THEN 'null_user'
         WHEN event_ts IS NULL THEN 'null_time'
         WHEN day < 1 OR day > 30 THEN 'out_of_period'
         WHEN source = 'video_actions'
              AND event_type NOT IN ('play', 'like', 'follow', 'share', 'comment', 'report') THEN 'bad_type'
         WHEN source = 'video_actions' AND watch_s < 0 THEN 'bad_value'
    END AS reason
  FROM (SELECT *, CAST(date_diff('day', DATE '2025-02-28', CAST(event_ts AS DATE)) AS INTEGER) AS day
        FROM raw_rows)
),
activity AS (
  SELECT user_id, day, event_type, value FROM classified WHERE reason IS NULL
)"""

ACCEPTED_ACTIVITY_SQL = "WITH " + CLASSIFIED_ROWS_CTE + "\nSELECT * FROM activity"

QUARANTINED_ROWS_SQL = "WITH " + CLASSIFIED_ROWS_CTE + """
SELECT source, reason, user_id, event_ts, ingest_ts, action_id, raw_type
FROM classified WHERE reason IS NOT NULL"""

LOAD_OUTCOME_COUNTS_SQL = "WITH " + CLASSIFIED_ROWS_CTE + """
SELECT source, reason, CAST(rows AS BIGINT) AS rows,
       rows / sum(rows) OVER (PARTITION BY source) AS share
FROM (SELECT source, coalesce(reason, 'accepted') AS reason, count(*) AS rows
      FROM classified GROUP BY ALL)"""

FIRST_DELIVERY_SQL = """
SELECT action_id, user_id, action_ts, action_type, page, video_id, author_id, watch_s, ingest_ts
FROM (SELECT *, row_number() OVER (PARTITION BY action_id
             ORDER BY ingest_ts, user_id, action_ts, action_type, watch_s) AS rnk
      FROM video_actions)
WHERE rnk = 1"""

LAG_BUCKET_COUNTS_SQL = """
WITH lags AS (
  SELECT 'launches' AS source, launch_ts AS event_ts, ingest_ts FROM launches
  UNION ALL SELECT 'uploads', upload_ts, ingest_ts FROM uploads
  UNION ALL SELECT 'video_actions', action_ts, ingest_ts FROM video_actions
), bucketed AS (
  SELECT source,
    CASE WHEN lag < 3600000000 THEN 'under_1h'
         WHEN lag < 86400000000 THEN '1h_to_1d'
         WHEN lag < 259200000000 THEN '1d_to_3d'
         ELSE 'over_3d' END AS bucket
  FROM (SELECT source, date_diff('microsecond', event_ts, ingest_ts) AS lag
        FROM lags WHERE event_ts IS NOT NULL)
)
SELECT source, bucket, CAST(rows AS BIGINT) AS rows,
       rows / sum(rows) OVER (PARTITION BY source) AS share
FROM (SELECT source, bucket, count(*) AS rows FROM bucketed GROUP BY ALL)"""

TOP_ACTION_ACCOUNTS_SQL = "WITH firsts AS (" + FIRST_DELIVERY_SQL + """
), per_user AS (
  SELECT user_id, count(*) AS actions,
         count(DISTINCT date_diff('day', DATE '2025-02-28', CAST(action_ts AS DATE))) AS active_days
  FROM firsts WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY actions DESC, user_id) AS INTEGER) AS rank, user_id,
       CAST(actions AS BIGINT) AS actions, CAST(active_days AS BIGINT) AS active_days,
       actions / (SELECT count(*) FROM firsts WHERE user_id IS NOT NULL) AS share
FROM per_user
ORDER BY actions DESC, user_id
LIMIT 20"""
