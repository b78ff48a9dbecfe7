"""Distinct active users over rolling weeks and months, from one small stored sketch per day.

Distinct users cannot be added up over days. Sketches of them can be united and intersected, so a new
day needs only its own rows: its sketch is stored, and every rolling count comes from at most 30 sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.config import PERIOD_DAYS
from churnlens.sources.keyed_table import KeyedTable

# 2^14 hashes a sketch: counts up to that are exact, larger ones within about 2 %.
LOG_HASHES = 14
SKETCH_SCHEMA = T.StructType([T.StructField("day", T.IntegerType()), T.StructField("users", T.BinaryType())])


class ActiveUserSketches:
    """The stored sketches of one aligned activity log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, ["day"], SKETCH_SCHEMA)

    def add(self, activity: DataFrame) -> None:
        """Fold rows (user_id, day) into their days' sketches; late and repeated rows may come at any time."""
        new = activity.groupBy("day").agg(F.theta_sketch_agg("user_id", LOG_HASHES).alias("users"))
        both = new.unionByName(self.table.read().join(new.select("day"), "day", "left_semi"))
        self.table.merge(both.groupBy("day").agg(F.theta_union_agg("users", LOG_HASHES).alias("users")))

    def report(self, last_day: int = PERIOD_DAYS) -> DataFrame:
        """Per day 1..``last_day``: users active in the last 7 and 30 days, and those of both this week and the one before."""
        stored = self.table.read()

        def over(first: int, last: int, name: str) -> DataFrame:
            """The union of the sketches from ``first`` to ``last`` days back, for each day."""
            serves = F.explode(F.sequence(F.col("day") + last, F.col("day") + first)).alias("for_day")
            return stored.select(serves, "users").groupBy("for_day").agg(F.theta_union_agg("users", LOG_HASHES).alias(name))

        days = stored.sparkSession.range(1, last_day + 1).select(F.col("id").cast("int").alias("for_day"))
        for part in (over(6, 0, "week"), over(29, 0, "month"), over(13, 7, "before")):
            days = days.join(part, "for_day", "left")

        def users(sketch) -> F.Column:
            return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")

        return days.select(F.col("for_day").alias("day"), users("week").alias("active_7"), users("month").alias("active_30"),
                           users(F.theta_intersection("week", "before")).alias("returned_7"))
