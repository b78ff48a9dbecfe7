"""The corpus operators applied to the tables of a data folder, with production parameters.

Each function takes the session and the folder, reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import (
    benchmarks, bpe, licenses, line_runs, mixing, near_duplicates, quality, sharding, substrings, warc)
from churnlens.llm.tables import numbered, stored
from churnlens.session import new_workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def metadata_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal bytes, each numbered from 0."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "text", "source", "lang", sharding.text_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = stored(sharding.shard_documents(docs, shards=8)
                    .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard"), "sharded")
    return numbered(placed, ["shard"], F.col("doc_id"), "slot").withColumn("grown_shard", F.lit(None).cast("int"))


def voted_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality signals, posterior and verdict of every document."""
    judged = quality.judge_quality(_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses to passages of earlier ones, with a digest of the rest."""
    cut = substrings.cut_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_families(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, linked on two-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    return mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "source"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and described from the records read back."""
    archives = new_workspace(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    page = r"<urn:page:(-?\d+)>"
    return warc.read_archives(spark, archives).select(
        F.regexp_extract("record_id", page, 1).cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.regexp_extract("refers_to", page, 1).try_cast("bigint").alias("refers_to"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses to runs that stand earlier in the corpus."""
    kept = line_runs.delete_repeated_runs(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or with other values."""
    return benchmarks.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents state."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, with digests of its ids and of the text they decode to.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = bpe.Bpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = _table(spark, folder, "documents").select("doc_id", tokenizer.encode("text").alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"))
