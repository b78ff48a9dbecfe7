"""Sliding-window samples, their feature rows, labels and the temporal split.

A sample is a cohort user seen at a cutoff day ``c``. Its feature window is days
``c-W+1 .. c`` and its label window days ``c+1 .. c+H``; a label exists only when the
whole label window has been observed. Every join here carries ``user_id`` equality,
so range conditions stay residual filters of a co-partitioned join and never turn
into nested loops.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.config import CUTOFFS, EVENT_TYPES, HORIZON, PERIOD_DAYS, VALIDATION_CUTOFF, WINDOW


def sliding_samples(users: DataFrame, cutoffs: Iterable[int] = CUTOFFS) -> DataFrame:
    """One row per user and cutoff with ``reg_day <= cutoff``; silent users included.

    The cutoffs are a literal array exploded per user, so no shuffle is needed.
    """
    days = sorted(set(int(c) for c in cutoffs))
    return (users.select("user_id", "reg_day",
                         F.explode(F.array(*[F.lit(c) for c in days])).alias("cutoff"))
            .filter(F.col("reg_day") <= F.col("cutoff"))
            .select("user_id", "cutoff", "reg_day",
                    (F.col("cutoff") - F.col("reg_day") + 1).alias("tenure")))


def window_start(window: int | None) -> Column:
    """First day of a sample's feature window; since registration when ``window`` is None."""
    if window is None:
        return F.col("reg_day")
    return F.col("cutoff") - F.lit(window - 1)


def window_rows(samples: DataFrame, daily: DataFrame, window: int | None = WINDOW) -> DataFrame:
    """Each sample's daily rows inside its feature window, never after the cutoff."""
    d = daily.select(F.col("user_id").alias("_uid"), "day", "events", "value_sum")
    cond = ((F.col("user_id") == F.col("_uid")) & (F.col("day") >= window_start(window))
            & (F.col("day") <= F.col("cutoff")))
    return samples.join(d, cond).select("user_id", "cutoff", "day", "events", "value_sum")


def label_condition(label_types: Sequence[str] | None) -> Column:
    """True for a daily row that counts as activity (any row, or rows of the types)."""
    if not label_types:
        return F.col("events") > 0
    unknown = set(label_types) - set(EVENT_TYPES)
    if unknown:
        raise ValueError(f"unknown event types: {sorted(unknown)}")
    return sum((F.col(f"events_{t}") for t in label_types), F.lit(0)) > 0


def label_expr(horizon: int, last_day: int, label_types: Sequence[str] | None) -> Column:
    """Aggregate expression for the label of a (sample x daily rows) group."""
    in_horizon = ((F.col("day") > F.col("cutoff")) & (F.col("day") <= F.col("cutoff") + horizon)
                  & label_condition(label_types))
    seen = F.coalesce(F.max(F.when(in_horizon, F.lit(1))), F.lit(0))
    return F.when(F.col("cutoff") + horizon > last_day, F.lit(None)).otherwise(seen).cast("int")


def label_active(samples: DataFrame, daily: DataFrame, horizon: int = HORIZON,
                 last_day: int = PERIOD_DAYS, label_types: Sequence[str] | None = None) -> DataFrame:
    """1 if the user is active on days ``c+1..c+H``, 0 if not, NULL past ``last_day``.

    Activity on the cutoff itself never counts.
    """
    cols = ["day", "events"] + [f"events_{t}" for t in EVENT_TYPES]
    d = daily.select(F.col("user_id").alias("_uid"), *cols)
    cond = ((F.col("user_id") == F.col("_uid")) & (F.col("day") > F.col("cutoff"))
            & (F.col("day") <= F.col("cutoff") + horizon))
    return (samples.select("user_id", "cutoff").join(d, cond, "left")
            .groupBy("user_id", "cutoff").agg(label_expr(horizon, last_day, label_types).alias("label")))


def temporal_split(samples: DataFrame, val_cutoff: int = VALIDATION_CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """'validation' at the validation cutoff, 'train' when the label ends by it, else 'unused'.

    Samples of one user overlap across cutoffs, so a random split would leak; the
    split is by time only.
    """
    return samples.select("user_id", "cutoff", split_expr(val_cutoff, horizon).alias("split"))


def split_expr(val_cutoff: int = VALIDATION_CUTOFF, horizon: int = HORIZON) -> Column:
    return (F.when(F.col("cutoff") == val_cutoff, "validation")
            .when(F.col("cutoff") + horizon <= val_cutoff, "train").otherwise("unused"))


# Equivalent SQL for tests (DuckDB): needs the base CTEs of the align module first ---------------

SAMPLES_CTE = """
cutoffs AS (SELECT unnest([14, 15, 16, 23, 30]) AS cutoff),
samples AS (
  SELECT u.user_id, CAST(c.cutoff AS INTEGER) AS cutoff, u.reg_day,
         CAST(c.cutoff - u.reg_day + 1 AS INTEGER) AS tenure
  FROM users u JOIN cutoffs c ON u.reg_day <= c.cutoff
),
labels AS (
  SELECT s.user_id, s.cutoff,
    CASE WHEN s.cutoff + 7 > 30 THEN NULL
         WHEN EXISTS (SELECT 1 FROM daily d WHERE d.user_id = s.user_id
                      AND d.day BETWEEN s.cutoff + 1 AND s.cutoff + 7) THEN 1 ELSE 0 END AS label
  FROM samples s
)"""


def _with_samples() -> str:
    from churnlens.operators.align import BASE_CTES
    return BASE_CTES + "," + SAMPLES_CTE


SAMPLE_CTES = _with_samples()

SLIDING_SAMPLES_SQL = SAMPLE_CTES + "\nSELECT * FROM samples"

WINDOW_DAILY_ROWS_SQL = SAMPLE_CTES + """
SELECT s.user_id, s.cutoff, d.day, d.events, d.value_sum
FROM samples s JOIN daily d ON d.user_id = s.user_id AND d.day BETWEEN s.cutoff - 13 AND s.cutoff"""

ACTIVITY_LABELS_SQL = SAMPLE_CTES + "\nSELECT user_id, cutoff, CAST(label AS INTEGER) AS label FROM labels"

TIME_SPLIT_SQL = SAMPLE_CTES + """
SELECT user_id, cutoff,
  CASE WHEN cutoff = 23 THEN 'validation' WHEN cutoff + 7 <= 23 THEN 'train' ELSE 'unused' END AS split
FROM samples"""
