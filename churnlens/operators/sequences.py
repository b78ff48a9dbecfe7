"""Fixed-length daily sequences per sample and fixed-filter summaries of them.

The sequence models read each sample's window as arrays, oldest day first. The
summaries stand in for learned layers with fixed filters: two 1-D convolutions
(``sum3`` = x[i]+x[i+1]+x[i+2] and ``diff3`` = x[i+2]-x[i], no padding, ReLU, then max
and mean) and two decayed states ``h = a*h + (1-a)*x`` from ``h = 0`` with a = 0.5 and
0.8. All of it is built-in array functions evaluated in the JVM; collected arrays
never exceed the window length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.config import WINDOW

CHANNELS = ("events", "value_sum")
DECAYS = (0.5, 0.8)


def activity_sequences(samples: DataFrame, daily: DataFrame, window: int = WINDOW) -> DataFrame:
    """``seq_events``, ``seq_value_sum`` (doubles) and ``mask`` over each sample's window.

    Days without a daily row, before registration or before day 1 hold 0; the mask
    is 1 from the registration day on (and from day 1 on).
    """
    d = daily.select(F.col("user_id").alias("_uid"), "day", "events", "value_sum")
    lo = F.col("cutoff") - (window - 1)
    cond = (F.col("user_id") == F.col("_uid")) & (F.col("day") >= lo) & (F.col("day") <= F.col("cutoff"))
    joined = samples.select("user_id", "cutoff", "reg_day").join(d, cond, "left")

    def day_map(c: str) -> Column:
        entry = F.when(F.col("day").isNotNull(), F.struct(F.col("day"), F.col(c).cast("double")))
        return F.map_from_entries(F.collect_list(entry))

    grouped = joined.groupBy("user_id", "cutoff", "reg_day").agg(
        day_map("events").alias("_m_events"), day_map("value_sum").alias("_m_value_sum"))
    days = F.sequence(F.col("cutoff") - (window - 1), F.col("cutoff"))

    def filled(m: str) -> Column:
        return F.transform(days, lambda x: F.coalesce(F.try_element_at(F.col(m), x), F.lit(0.0)))

    mask = F.transform(days, lambda x: F.when((x >= F.col("reg_day")) & (x >= 1), 1).otherwise(0))
    return grouped.select("user_id", "cutoff", filled("_m_events").alias("seq_events"),
                          filled("_m_value_sum").alias("seq_value_sum"), mask.alias("mask"))


def _conv(x: Column, kind: str) -> Column:
    n = F.size(x)
    positions = F.sequence(F.lit(1), n - 2)
    if kind == "sum3":
        def term(i):
            return F.element_at(x, i) + F.element_at(x, i + 1) + F.element_at(x, i + 2)
    else:
        def term(i):
            return F.element_at(x, i + 2) - F.element_at(x, i)
    return F.transform(positions, lambda i: F.greatest(term(i), F.lit(0.0)))


def _mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v) / F.size(arr)


def _decayed_state(x: Column, a: float) -> Column:
    """Final ``h`` of ``h = a*h + (1-a)*x_i`` over the array, oldest first, from 0."""
    def step(h: Column, v: Column) -> Column:
        return F.lit(a) * h + F.lit(1.0 - a) * v
    return F.aggregate(x, F.lit(0.0), step)


def sequence_features(sequences: DataFrame) -> DataFrame:
    """Convolution max/mean and final decayed states of both channels, per sample."""
    cols = []
    for channel in CHANNELS:
        x = F.col(f"seq_{channel}")
        for kind in ("sum3", "diff3"):
            conv = _conv(x, kind)
            cols += [F.array_max(conv).alias(f"{channel}_conv_{kind}_max"),
                     _mean(conv).alias(f"{channel}_conv_{kind}_mean")]
        for a in DECAYS:
            tag = str(a).replace("0.", "0")
            cols.append(_decayed_state(x, a).alias(f"{channel}_decay_{tag}"))
    return sequences.select("user_id", "cutoff", *cols)


# Equivalent SQL for tests (DuckDB): needs the feature CTEs --------------------------------------

SEQUENCE_CTE = """
seq_days AS (
  SELECT s.user_id, s.cutoff, s.reg_day, k, s.cutoff - 14 + k AS day
  FROM samples s CROSS JOIN range(1, 15) t(k)
),
seq_values AS (
  SELECT sd.user_id, sd.cutoff, sd.k, sd.day, sd.reg_day,
         CAST(coalesce(d.events, 0) AS DOUBLE) AS e, CAST(coalesce(d.value_sum, 0) AS DOUBLE) AS v
  FROM seq_days sd LEFT JOIN daily d ON d.user_id = sd.user_id AND d.day = sd.day
),
seqs AS (
  SELECT user_id, cutoff, list(e ORDER BY k) AS seq_events, list(v ORDER BY k) AS seq_value_sum,
         list(CAST(CASE WHEN day >= reg_day AND day >= 1 THEN 1 ELSE 0 END AS INTEGER) ORDER BY k) AS mask
  FROM seq_values GROUP BY user_id, cutoff
),
seq_conv AS (
  SELECT a.user_id, a.cutoff,
         greatest(a.e + b.e + c.e, 0) AS e_sum3, greatest(c.e - a.e, 0) AS e_diff3,
         greatest(a.v + b.v + c.v, 0) AS v_sum3, greatest(c.v - a.v, 0) AS v_diff3
  FROM seq_values a
  JOIN seq_values b ON b.user_id = a.user_id AND b.cutoff = a.cutoff AND b.k = a.k + 1
  JOIN seq_values c ON c.user_id = a.user_id AND c.cutoff = a.cutoff AND c.k = a.k + 2
),
seq_decay AS (
  SELECT user_id, cutoff,
         sum(0.5 * pow(0.5, 14 - k) * e) AS events_decay_05, sum(0.2 * pow(0.8, 14 - k) * e) AS events_decay_08,
         sum(0.5 * pow(0.5, 14 - k) * v) AS value_sum_decay_05, sum(0.2 * pow(0.8, 14 - k) * v) AS value_sum_decay_08
  FROM seq_values GROUP BY user_id, cutoff
)"""


def _sequence_ctes() -> str:
    from churnlens.operators.features import FEATURE_CTES
    return FEATURE_CTES + "," + SEQUENCE_CTE


SEQUENCE_CTES = _sequence_ctes()

DAILY_SEQUENCES_SQL = SEQUENCE_CTES + "\nSELECT * FROM seqs"

SEQUENCE_SUMMARY_SQL = SEQUENCE_CTES + """
SELECT c.user_id, c.cutoff,
  max(e_sum3) AS events_conv_sum3_max, avg(e_sum3) AS events_conv_sum3_mean,
  max(e_diff3) AS events_conv_diff3_max, avg(e_diff3) AS events_conv_diff3_mean,
  any_value(d.events_decay_05) AS events_decay_05, any_value(d.events_decay_08) AS events_decay_08,
  max(v_sum3) AS value_sum_conv_sum3_max, avg(v_sum3) AS value_sum_conv_sum3_mean,
  max(v_diff3) AS value_sum_conv_diff3_max, avg(v_diff3) AS value_sum_conv_diff3_mean,
  any_value(d.value_sum_decay_05) AS value_sum_decay_05, any_value(d.value_sum_decay_08) AS value_sum_decay_08
FROM seq_conv c JOIN seq_decay d ON d.user_id = c.user_id AND d.cutoff = c.cutoff
GROUP BY c.user_id, c.cutoff"""
