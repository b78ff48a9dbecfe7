"""Writing results: prediction files, small text files and resumable stages."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PREDICTION_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("cutoff", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path for it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return fs.exists(p)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole or not at all; one of that name must not exist."""
    fs, part = hadoop_path(spark, path + ".part")
    out = fs.create(part, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    final = hadoop_path(spark, path)[1]
    if fs.exists(final) or not fs.rename(part, final):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = hadoop_path(spark, path)
    data = fs.open(p)
    try:
        return bytes(data.readAllBytes()).decode()
    finally:
        data.close()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files below these paths: names, sizes and times of change."""
    seen = []
    for path in paths:
        fs, p = hadoop_path(spark, path)
        found = fs.listStatus(p)
        seen += sorted((s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in found)
    return hashlib.sha256(repr(seen).encode()).hexdigest()[:16]


def write_predictions(df: DataFrame, folder: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``folder`` as Parquet or CSV (with header), replacing its contents.

    Returns the rows read back with the written schema. Doubles written to CSV use
    the shortest decimal text that reads back to the same value.
    """
    spark = df.sparkSession
    if fmt == "parquet":
        df.write.mode("overwrite").parquet(folder)
        return spark.read.parquet(folder)
    if fmt == "csv":
        df.write.mode("overwrite").option("header", True).csv(folder)
        return spark.read.schema(df.schema).option("header", True).csv(folder)
    raise ValueError(f"unsupported format {fmt!r}")


class StageStore:
    """Resumable stages of a job: each stage's output is written once and then reused.

    ``stage(name, build)`` returns the written table if a previous run completed that
    stage, otherwise builds, writes and reads it back. Reading back also cuts the
    lineage, so a lost executor recomputes from the stage output, not from raw logs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def done(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if not self.done(name):
            build().write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))


def _prediction_sqls() -> tuple[str, str]:
    from churnlens.operators.features import FEATURE_CTES
    written = FEATURE_CTES + """
SELECT user_id, cutoff, 'recency' AS model, 1.0 / (1 + all_recency) AS score FROM ft WHERE cutoff = 30"""
    merged = FEATURE_CTES + """
SELECT user_id, cutoff, 'recency' AS model, 1.0 / (1 + all_recency) AS score FROM ft WHERE cutoff = 23
UNION ALL
SELECT user_id, cutoff, 'recency', 1.0 / (2 + all_recency) FROM ft WHERE cutoff = 30
UNION ALL
SELECT user_id, cutoff, 'days', all_active_days / 14 FROM ft WHERE cutoff = 30"""
    return written, merged


# Recency scores at the scoring cutoff, as written and read back.
# The keyed table after merging the two score batches (the second one twice).
RECENCY_PREDICTIONS_SQL, MERGED_SCORE_BATCHES_SQL = _prediction_sqls()
