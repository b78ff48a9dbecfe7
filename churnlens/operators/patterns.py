"""Frequent sequences of events over days, with how many of their users stay.

A user's history is one set of event types per active day. A pattern is a list of such sets,
and a history contains it if later and later days hold at least the types of its sets.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.config import EVENT_TYPES, WINDOW
from churnlens.session import cut_lineage


def daily_type_sets(samples: DataFrame, daily: DataFrame, window: int = WINDOW) -> DataFrame:
    """(``user_id``, ``cutoff``, ``history``): the event types of each active day of the window, in day order.

    A sample without any active day has an empty history.
    """
    types = F.array_compact(F.array(*[F.when(F.col(f"events_{t}") > 0, F.lit(t)) for t in sorted(EVENT_TYPES)]))
    days = daily.select(F.col("user_id").alias("_uid"), F.struct("day", types.alias("types")).alias("_day"))
    inside = ((F.col("user_id") == F.col("_uid")) & (F.col("_day.day") > F.col("cutoff") - window)
              & (F.col("_day.day") <= F.col("cutoff")))
    return (samples.select("user_id", "cutoff").join(days, inside, "left").groupBy("user_id", "cutoff")
            .agg(F.sort_array(F.collect_list("_day"))["types"].alias("history")))


def _supports(histories: DataFrame, least: int, total: int, max_types: int, name: str) -> DataFrame:
    """(``pattern``, ``name``): all patterns that at least ``least`` of the ``total`` histories contain."""
    # Half a history below the wanted number, so that rounding cannot move the threshold.
    miner = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=max_types, sequenceCol="history")
    sets = F.transform("sequence", lambda types: F.array_join(F.array_sort(types), "+"))
    return miner.findFrequentSequentialPatterns(histories).select(
        F.array_join(sets, ">").alias("pattern"), F.col("freq").alias(name))


def activity_patterns(histories: DataFrame, min_share: float = 0.05, max_types: int = 4) -> DataFrame:
    """Patterns in at least ``min_share`` of all histories: samples, positives, label rate and lift over all samples.

    ``histories`` holds ``history`` and ``label``. A pattern has at most ``max_types`` types in all, so the
    number of patterns is bounded by the event types, not by the users. ``lift`` is NULL if no sample is positive.
    """
    histories = cut_lineage(histories.select("history", "label"))
    total, positive = histories.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
    if not total:
        return histories.sparkSession.createDataFrame(
            [], "pattern string, samples bigint, positives bigint, rate double, lift double")
    found = _supports(histories, max(1, math.ceil(Fraction(str(min_share)) * total)), total, max_types, "samples")
    if positive:
        stayed = _supports(histories.where("label = 1"), 1, positive, max_types, "_stayed")
        found = found.join(stayed, "pattern", "left")
    else:
        found = found.withColumn("_stayed", F.lit(0))
    positives = F.coalesce("_stayed", F.lit(0)).cast("bigint")
    rate = positives / F.col("samples")
    return found.select("pattern", "samples", positives.alias("positives"), rate.alias("rate"),
                        F.try_divide(rate, F.lit(positive / total)).alias("lift"))
