"""Per-sample activity features, registration-day features and the filled feature table.

Feature block over a sample's daily rows (prefix ``all_``; ``post_`` drops the
registration day, because registering is unusual behaviour of its own):

* ``events``, ``events_<type>``, ``value_sum``: sums, 0 with no rows
* ``active_days``: number of daily rows
* ``events_last_1/3/7``: events on the last n days up to the cutoff
* ``daily_mean``, ``daily_max``, ``daily_std`` (population): over active days
* ``recency``: cutoff minus the last active day
* ``gap_mean``, ``gap_max``: differences between consecutive active days
* ``longest_streak``: longest run of consecutive active days
* ``active_rate``: active days over ``min(W, tenure)`` (``min(W, tenure - 1)`` for post)

How it runs: runs of consecutive days and the previous active day are computed once
per user on the daily table (at most 30 rows per user). A run clipped to a window is a
streak inside it, and a gap lies inside the window exactly when the previous active
day does. So every block, the label and the registration-day block of all samples come
from one join of samples with daily rows on ``user_id`` and one aggregation, with no
window function per sample and no shuffle between the join and the aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.config import EVENT_TYPES, HORIZON, PERIOD_DAYS, VALIDATION_CUTOFF, WINDOW
from churnlens.operators.samples import label_expr, split_expr, window_start

SUM_TYPE = "decimal(28,2)"
LAST_N = (1, 3, 7)


def block_columns(prefix: str) -> list[str]:
    """Output columns of one feature block, in order."""
    return ([f"{prefix}_events"] + [f"{prefix}_events_{t}" for t in EVENT_TYPES]
            + [f"{prefix}_value_sum", f"{prefix}_active_days"]
            + [f"{prefix}_events_last_{n}" for n in LAST_N]
            + [f"{prefix}_daily_mean", f"{prefix}_daily_max", f"{prefix}_daily_std", f"{prefix}_recency",
               f"{prefix}_gap_mean", f"{prefix}_gap_max", f"{prefix}_longest_streak", f"{prefix}_active_rate"])


REG_COLUMNS = (["reg_events"] + [f"reg_events_{t}" for t in EVENT_TYPES]
               + [f"reg_share_{t}" for t in EVENT_TYPES] + ["reg_value_sum"])


def daily_with_runs(daily: DataFrame) -> DataFrame:
    """Daily rows with the previous active day and the bounds of their run of days."""
    by_day = Window.partitionBy("user_id").orderBy("day")
    d = daily.withColumn("prev_day", F.lag("day").over(by_day))
    d = d.withColumn("_run", F.sum((F.col("prev_day").isNull() | (F.col("day") - F.col("prev_day") > 1))
                                   .cast("int")).over(by_day))
    run = Window.partitionBy("user_id", "_run")
    return (d.withColumn("run_start", F.min("day").over(run))
            .withColumn("run_end", F.max("day").over(run)).drop("_run"))


def _block_aggs(prefix: str, window: int | None, post: bool) -> list[Column]:
    day, cutoff, events = F.col("day"), F.col("cutoff"), F.col("events")
    lo = window_start(window)
    if post:
        lo = F.greatest(lo, F.col("reg_day") + 1)
    inb = day.isNotNull() & (day >= lo) & (day <= cutoff)

    def total(c: Column, zero=F.lit(0)) -> Column:
        return F.coalesce(F.sum(F.when(inb, c)), zero)

    span = F.col("tenure") - 1 if post else F.col("tenure")
    divisor = span if window is None else F.least(F.lit(window), span)
    active = F.count(F.when(inb, F.lit(1)))
    gap = F.when(inb & (F.col("prev_day") >= lo), day - F.col("prev_day"))
    streak = F.when(inb, F.least(F.col("run_end"), cutoff) - F.greatest(F.col("run_start"), lo) + 1)
    return ([total(events).alias(f"{prefix}_events")]
            + [total(F.col(f"events_{t}")).alias(f"{prefix}_events_{t}") for t in EVENT_TYPES]
            + [total(F.col("value_sum"), F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE).alias(f"{prefix}_value_sum"),
               active.alias(f"{prefix}_active_days")]
            + [F.coalesce(F.sum(F.when(inb & (day > cutoff - n), events)), F.lit(0)).alias(f"{prefix}_events_last_{n}")
               for n in LAST_N]
            + [F.avg(F.when(inb, events)).cast("double").alias(f"{prefix}_daily_mean"),
               F.max(F.when(inb, events)).alias(f"{prefix}_daily_max"),
               F.stddev_pop(F.when(inb, events)).alias(f"{prefix}_daily_std"),
               (cutoff - F.max(F.when(inb, day))).cast("int").alias(f"{prefix}_recency"),
               F.avg(gap).cast("double").alias(f"{prefix}_gap_mean"),
               F.max(gap).cast("int").alias(f"{prefix}_gap_max"),
               F.coalesce(F.max(streak), F.lit(0)).cast("int").alias(f"{prefix}_longest_streak"),
               F.try_divide(active.cast("double"), divisor.cast("double")).alias(f"{prefix}_active_rate")])


def _reg_aggs() -> list[Column]:
    on_reg = F.col("day") == F.col("reg_day")

    def reg_total(c: Column, zero=F.lit(0)) -> Column:
        return F.coalesce(F.sum(F.when(on_reg, c)), zero)

    reg_events = reg_total(F.col("events"))
    return ([reg_events.alias("reg_events")]
            + [reg_total(F.col(f"events_{t}")).alias(f"reg_events_{t}") for t in EVENT_TYPES]
            + [F.try_divide(reg_total(F.col(f"events_{t}")).cast("double"), reg_events.cast("double"))
               .alias(f"reg_share_{t}") for t in EVENT_TYPES]
            + [reg_total(F.col("value_sum"), F.lit(0).cast(SUM_TYPE)).cast(SUM_TYPE).alias("reg_value_sum")])


def sample_blocks(samples: DataFrame, daily: DataFrame, window: int | None = WINDOW,
                  blocks: Sequence[str] = ("all", "post"), registration: bool = False,
                  horizon: int | None = None, last_day: int = PERIOD_DAYS,
                  label_types: Sequence[str] | None = None) -> DataFrame:
    """Feature blocks (and optionally the label and registration-day block) per sample.

    ``samples`` needs user_id, cutoff, reg_day and tenure. One join, one aggregation.
    """
    runs = daily_with_runs(daily).withColumnRenamed("user_id", "_uid")
    day = F.col("day")
    hi = F.col("cutoff") + (horizon if horizon is not None else 0)
    cond = (F.col("user_id") == F.col("_uid")) & (day >= window_start(window)) & (day <= hi)
    if registration:
        cond = (F.col("user_id") == F.col("_uid")) & (
            ((day >= window_start(window)) & (day <= hi)) | (day == F.col("reg_day")))
    joined = samples.select("user_id", "cutoff", "reg_day", "tenure").join(runs, cond, "left")
    aggs: list[Column] = []
    for block in blocks:
        if block not in ("all", "post"):
            raise ValueError(f"unknown feature block {block!r}")
        aggs += _block_aggs(block, window, post=(block == "post"))
    if registration:
        aggs += _reg_aggs()
    if horizon is not None:
        aggs.append(label_expr(horizon, last_day, label_types).alias("label"))
    return joined.groupBy("user_id", "cutoff", "reg_day", "tenure").agg(*aggs)


def window_features(samples: DataFrame, daily: DataFrame, window: int | None = WINDOW) -> DataFrame:
    """The ``all_`` block over every day of each sample's window."""
    out = sample_blocks(samples, daily, window, blocks=("all",))
    return out.select("user_id", "cutoff", *block_columns("all"))


def post_registration_features(samples: DataFrame, daily: DataFrame, window: int | None = WINDOW) -> DataFrame:
    """The ``post_`` block: as ``all_`` but without the registration day."""
    out = sample_blocks(samples, daily, window, blocks=("post",))
    return out.select("user_id", "cutoff", *block_columns("post"))


def registration_day_features(users: DataFrame, daily: DataFrame) -> DataFrame:
    """Counts, shares and value sum of each cohort user's registration day.

    Independent of any cutoff or window. Every cohort user has a registration-day
    row in the aligned log, so ``reg_events`` is at least 1.
    """
    d = daily.withColumnRenamed("user_id", "_uid")
    joined = users.select("user_id", "reg_day").join(
        d, (F.col("user_id") == F.col("_uid")) & (F.col("day") == F.col("reg_day")), "left")
    return joined.groupBy("user_id").agg(*_reg_aggs())


def fill_features(df: DataFrame, window: int | None = WINDOW) -> DataFrame:
    """NULL recency becomes the window length; any other NULL feature becomes 0."""
    fills = {}
    for c in df.columns:
        if c.endswith("_recency"):
            fills[c] = F.coalesce(F.col(c), F.lit(window) if window is not None else F.col("tenure"))
        elif c.startswith(("all_", "post_", "reg_")):
            zero = F.lit(0).cast(df.schema[c].dataType)
            fills[c] = F.coalesce(F.col(c), zero)
    return df.withColumns(fills)


def feature_table(samples: DataFrame, daily: DataFrame, users: DataFrame, window: int | None = WINDOW,
                  horizon: int = HORIZON, last_day: int = PERIOD_DAYS,
                  val_cutoff: int = VALIDATION_CUTOFF) -> DataFrame:
    """One filled row per sample: label, split, user attributes and all three blocks.

    This is the table every model trains and scores on. ``label`` stays NULL when
    the label window is not fully observed; features are filled by ``fill_features``.
    """
    blocks = sample_blocks(samples, daily, window, blocks=("all", "post"), registration=True,
                           horizon=horizon, last_day=last_day)
    attrs = users.select("user_id", "segment", "nation")
    table = (blocks.join(attrs, "user_id", "left")
             .withColumn("split", split_expr(val_cutoff, horizon)))
    ordered = (["user_id", "cutoff", "reg_day", "tenure", "label", "split", "segment", "nation"]
               + block_columns("all") + block_columns("post") + REG_COLUMNS)
    return fill_features(table.select(*ordered), window)


def numeric_feature_columns(table: DataFrame) -> list[str]:
    """Feature columns a model may read: the three blocks, never ids or days."""
    return [c for c in table.columns if c.startswith(("all_", "post_", "reg_")) and c != "reg_day"]


# Equivalent SQL for tests (DuckDB): straightforward per-sample windows, no run arithmetic --------

def _block_sql(prefix: str, post: bool) -> str:
    extra = " AND d.day > s.reg_day" if post else ""
    divisor = "least(14, s.tenure - 1)" if post else "least(14, s.tenure)"
    types = ",\n    ".join(
        f"CAST(coalesce(sum(w.events_{t}), 0) AS BIGINT) AS {prefix}_events_{t}" for t in EVENT_TYPES)
    lasts = ",\n    ".join(
        f"CAST(coalesce(sum(w.events) FILTER (WHERE w.day > s.cutoff - {n}), 0) AS BIGINT) AS {prefix}_events_last_{n}"
        for n in LAST_N)
    return f"""
{prefix}_win AS (
  SELECT s.user_id, s.cutoff, d.day, d.events, d.value_sum,
         {", ".join(f"d.events_{t}" for t in EVENT_TYPES)},
         d.day - lag(d.day) OVER (PARTITION BY s.user_id, s.cutoff ORDER BY d.day) AS gap,
         d.day - row_number() OVER (PARTITION BY s.user_id, s.cutoff ORDER BY d.day) AS grp
  FROM samples s JOIN daily d ON d.user_id = s.user_id
   AND d.day BETWEEN s.cutoff - 13 AND s.cutoff{extra}
),
{prefix}_streak AS (
  SELECT user_id, cutoff, max(n) AS longest
  FROM (SELECT user_id, cutoff, grp, count(*) AS n FROM {prefix}_win GROUP BY user_id, cutoff, grp)
  GROUP BY user_id, cutoff
),
{prefix}_feat AS (
  SELECT s.user_id, s.cutoff,
    CAST(coalesce(sum(w.events), 0) AS BIGINT) AS {prefix}_events,
    {types},
    CAST(coalesce(sum(w.value_sum), 0) AS DECIMAL(28,2)) AS {prefix}_value_sum,
    CAST(count(w.day) AS BIGINT) AS {prefix}_active_days,
    {lasts},
    avg(w.events) AS {prefix}_daily_mean,
    CAST(max(w.events) AS BIGINT) AS {prefix}_daily_max,
    stddev_pop(w.events) AS {prefix}_daily_std,
    CAST(s.cutoff - max(w.day) AS INTEGER) AS {prefix}_recency,
    avg(w.gap) AS {prefix}_gap_mean,
    CAST(max(w.gap) AS INTEGER) AS {prefix}_gap_max,
    CAST(coalesce(max(st.longest), 0) AS INTEGER) AS {prefix}_longest_streak,
    CASE WHEN {divisor} = 0 THEN NULL ELSE count(w.day) / {divisor} END AS {prefix}_active_rate
  FROM samples s
  LEFT JOIN {prefix}_win w ON w.user_id = s.user_id AND w.cutoff = s.cutoff
  LEFT JOIN {prefix}_streak st ON st.user_id = s.user_id AND st.cutoff = s.cutoff
  GROUP BY s.user_id, s.cutoff, s.tenure
)"""


REG_FEATURES_CTE = """
reg_feat AS (
  SELECT u.user_id, CAST(coalesce(d.events, 0) AS BIGINT) AS reg_events,
    """ + ",\n    ".join(f"CAST(coalesce(d.events_{t}, 0) AS BIGINT) AS reg_events_{t}" for t in EVENT_TYPES) + """,
    """ + ",\n    ".join(f"CASE WHEN coalesce(d.events, 0) = 0 THEN NULL ELSE coalesce(d.events_{t}, 0) / d.events END AS reg_share_{t}"
                         for t in EVENT_TYPES) + """,
    CAST(coalesce(d.value_sum, 0) AS DECIMAL(28,2)) AS reg_value_sum
  FROM users u LEFT JOIN daily d ON d.user_id = u.user_id AND d.day = u.reg_day
)"""

# A compact feature table for the stand-in scores of the evaluation queries.
FEATURE_TABLE_CTE = """
ft AS (
  SELECT s.user_id, s.cutoff, s.reg_day, s.tenure, l.label, u.segment, u.nation,
         coalesce(f.all_recency, 14) AS all_recency, f.all_active_days,
         CASE WHEN s.cutoff = 23 THEN 'validation' WHEN s.cutoff + 7 <= 23 THEN 'train' ELSE 'unused' END AS split
  FROM samples s
  JOIN labels l ON l.user_id = s.user_id AND l.cutoff = s.cutoff
  JOIN users u ON u.user_id = s.user_id
  JOIN all_feat f ON f.user_id = s.user_id AND f.cutoff = s.cutoff
)"""


def _feature_ctes() -> str:
    from churnlens.operators.samples import SAMPLE_CTES
    return (SAMPLE_CTES + "," + _block_sql("all", False) + "," + _block_sql("post", True)
            + "," + REG_FEATURES_CTE + "," + FEATURE_TABLE_CTE)


FEATURE_CTES = _feature_ctes()

WINDOW_FEATURE_BLOCK_SQL = FEATURE_CTES + "\nSELECT * FROM all_feat"

POST_REGISTRATION_BLOCK_SQL = FEATURE_CTES + "\nSELECT * FROM post_feat"

REGISTRATION_DAY_BLOCK_SQL = FEATURE_CTES + "\nSELECT * FROM reg_feat"


def _feature_table_sql() -> str:
    def filled(block: str, alias: str) -> list[str]:
        return [f"coalesce({alias}.{c}, {14 if c.endswith('_recency') else 0}) AS {c}" for c in block_columns(block)]

    cols = (["s.user_id", "s.cutoff", "s.reg_day", "s.tenure", "CAST(l.label AS INTEGER) AS label",
             "CASE WHEN s.cutoff = 23 THEN 'validation' WHEN s.cutoff + 7 <= 23 THEN 'train' ELSE 'unused' END AS split",
             "u.segment", "u.nation"]
            + filled("all", "a") + filled("post", "p") + [f"coalesce(g.{c}, 0) AS {c}" for c in REG_COLUMNS])
    return FEATURE_CTES + "\nSELECT " + ",\n  ".join(cols) + """
FROM samples s
JOIN labels l ON l.user_id = s.user_id AND l.cutoff = s.cutoff
JOIN users u ON u.user_id = s.user_id
JOIN all_feat a ON a.user_id = s.user_id AND a.cutoff = s.cutoff
JOIN post_feat p ON p.user_id = s.user_id AND p.cutoff = s.cutoff
JOIN reg_feat g ON g.user_id = s.user_id"""


# Every sample's filled feature row: NULL recency becomes 14, any other NULL feature 0.
FILLED_FEATURE_TABLE_SQL = _feature_table_sql()
