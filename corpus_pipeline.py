"""From raw documents to training shards, in five stages.

Each stage takes (spark, documents, folder), works on all that the stage before it kept and
returns documents again. The last adds the shard. ``run`` writes every stage's result below
the shared checkpoint folder and starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.sizing import broadcast_if_small
from churnlens.llm import benchmarks, mixing, near_duplicates, quality, sharding
from churnlens.llm.tables import stored

SHARD_BYTES = 64 << 20


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those ids; rows that have no id stay."""
    return docs.join(broadcast_if_small(stored(ids, "dropped")), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules, weighed by their estimated accuracy, call good."""
    judged = quality.judge_quality(docs.select(F.struct("*").alias("document")), "document.text")
    return judged.where("kept").select("document.*")


def keep_one_of_each_family(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("not kept").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark table."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, benchmarks.benchmark_matches(docs, items).select("doc_id").distinct())


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in files whose order interleaves the sources by weight."""
    placed = mixing.mix_sources(docs.select(F.struct("*").alias("document"), "source", "doc_id"))
    return mixing.in_mixed_order(placed).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the shard they belong to, each of about 64 MB of text, and their place in the mix.

    A shard read in the order of ``mix_place`` interleaves its sources as the whole corpus does.
    """
    placed = docs.withColumn("mix_place", mixing.place_in_files(docs))
    return sharding.shard_documents(placed, target_bytes=SHARD_BYTES).sortWithinPartitions("shard", "mix_place")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_family),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
