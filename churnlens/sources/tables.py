"""Declared schemas of the raw logs and a checked reader.

Raw tables are read from ``<folder>/<name>.parquet``. Each one is checked against its
declared schema before any job uses it, so a drifted export fails loudly instead of
producing silently wrong features.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "registrations": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("reg_ts", T.TimestampNTZType()),
        T.StructField("reg_channel", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("nation", T.IntegerType()),
    ]),
    "launches": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("launch_ts", T.TimestampNTZType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("network", T.StringType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]),
    "video_actions": T.StructType([
        T.StructField("action_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("action_ts", T.TimestampNTZType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("video_id", T.LongType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("watch_s", T.DecimalType(18, 2)),
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]),
    "uploads": T.StructType([
        T.StructField("video_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("upload_ts", T.TimestampNTZType()),
        T.StructField("duration_s", T.IntegerType()),
        T.StructField("caption", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("ingest_ts", T.TimestampNTZType()),
    ]),
    "nation": T.StructType([
        T.StructField("n_nationkey", T.IntegerType()),
        T.StructField("n_name", T.StringType()),
        T.StructField("n_regionkey", T.IntegerType()),
    ]),
}


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` reduced to the declared columns of table ``name``, or raise."""
    declared = RAW_SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` and check its schema."""
    return check_schema(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), name)


@dataclass(frozen=True)
class RawLogs:
    """The four raw logs of one load."""

    registrations: DataFrame
    launches: DataFrame
    video_actions: DataFrame
    uploads: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RawLogs":
        return cls(*(read_table(spark, folder, n)
                     for n in ("registrations", "launches", "video_actions", "uploads")))
