"""The prepared inputs every query starts from, built lazily from one folder of raw logs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from churnlens.config import CUTOFFS, HORIZON, PERIOD_DAYS, PERIOD_START, VALIDATION_CUTOFF, WINDOW
from churnlens.operators.align import daily_activity
from churnlens.operators.features import feature_table
from churnlens.operators.samples import sliding_samples
from churnlens.session import new_workspace
from churnlens.sources.cohort import build_user_cohort
from churnlens.sources.ingest import ingest_activity_log
from churnlens.sources.tables import RawLogs


@dataclass
class Prepared:
    """Cohort, activity, daily rollup, samples and feature table of one load.

    Each attribute is a lazy DataFrame; nothing runs until an action. Jobs of
    several Spark actions call ``materialised`` first, so that the raw logs are read once.
    """

    spark: SparkSession
    logs: RawLogs
    cutoffs: tuple[int, ...] = CUTOFFS
    window: int = WINDOW
    horizon: int = HORIZON
    last_day: int = PERIOD_DAYS
    val_cutoff: int = VALIDATION_CUTOFF
    period_start: str = PERIOD_START

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "Prepared":
        return cls(spark, RawLogs.read(spark, folder), **kwargs)

    def materialised(self) -> "Prepared":
        """The same inputs with the cohort and the daily rollup written once below the checkpoint folder."""
        return self.with_tables(*[self._written(name) for name in ("users", "daily")])

    def _written(self, name: str) -> DataFrame:
        df, folder = getattr(self, name), new_workspace(self.spark, name)
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def with_tables(self, users: DataFrame, daily: DataFrame, **changes) -> "Prepared":
        """These inputs over a given cohort and daily rollup, with other cutoffs if ``changes`` names some."""
        other = replace(self, **changes)
        other.users, other.daily = users, daily
        return other

    @cached_property
    def users(self) -> DataFrame:
        return build_user_cohort(self.logs.registrations, self.period_start, self.last_day)

    @cached_property
    def activity(self) -> DataFrame:
        return ingest_activity_log(self.logs.launches, self.logs.uploads, self.logs.video_actions,
                                   self.period_start, self.last_day)

    @cached_property
    def daily(self) -> DataFrame:
        return daily_activity(self.activity, self.users)

    @cached_property
    def samples(self) -> DataFrame:
        return sliding_samples(self.users, self.cutoffs)

    @cached_property
    def features(self) -> DataFrame:
        return feature_table(self.samples, self.daily, self.users, self.window, self.horizon,
                             self.last_day, self.val_cutoff)
