"""WARC archives written from pages and read back in parallel from any split.

A reader that starts in the middle of an archive finds records by their first line, but that
line may also stand inside a payload. So every occurrence is only a candidate: its header
says where the next record would start. Starting from the first byte of each file and
following these links keeps exactly the real records. Inside a split a task follows them itself;
from split to split they are followed by pointer jumping, with one row for each place where a
split may be entered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.sizing import broadcast_if_small
from churnlens.llm.tables import ROWS_PER_BUCKET, stored
from churnlens.session import cut_lineage

MAGIC, END = "WARC/1.0\r\n", "\r\n\r\n"
# Shorter payloads are stored again rather than referred to.
MIN_SHARED_BYTES = 1000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_bytes bigint, payload_digest string")


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row below ``folder``, one archive per partition.

    Of rows with equal payloads of at least 1000 bytes, the one with the largest id is stored
    as a response and the others as revisits that refer to it. A NULL payload is empty, and a NULL
    url is left out. Blanks and line breaks in a url are escaped.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(url_col, r"[\x00-\x20]", "%20").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"),
                        F.octet_length(payload).alias("bytes"))
    shared = (rows.where(F.col("bytes") >= MIN_SHARED_BYTES).groupBy("digest", "bytes")
              .agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies"))
    rows = rows.join(broadcast_if_small(shared), ["digest", "bytes"], "left")
    revisit = F.col("first").isNotNull() & (F.col("first") != F.col("id"))

    def line(name: str, *value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.lit("<urn:page:"), F.col("first"), F.lit(">")),
                                 line("WARC-Profile", F.lit(REVISIT)))).otherwise(""),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")), line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", END).text(folder)


def _parsed(record: bytes) -> tuple[int | None, tuple]:
    """Bytes of a record without its first line, and the RECORD fields; (None, ...) if it is none.

    The payload fields are NULL when the bytes at hand end before the record does.
    """
    head, found, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))}
    if not found or not re.fullmatch(r"\d{1,15}", fields.get("content-length", "")):
        return None, (None,) * 6
    size = int(fields["content-length"])
    about = [fields.get(k) for k in ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")]
    if len(rest) < size:
        return len(head) + 4 + size + 4, (*about, None, None)
    payload = rest[:size]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    return len(head) + 4 + size + 4, (*about, len(payload), hashlib.sha1(payload).hexdigest())


_FIELDS = [x.split()[0] for x in RECORD.split(", ")]
SEGMENTS = "at bigint, size bigint, leaves bigint, " + RECORD
_SEGMENT = pa.struct([("at", pa.int64()), ("size", pa.int64()), ("leaves", pa.int64()),
                      *[(f, pa.int64() if f == "payload_bytes" else pa.string()) for f in _FIELDS]])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per split: its bytes and what stands behind each first line in it.

    ``at`` is the place behind the first line, and ``leaves`` where the chain from there leaves the split. It
    is NULL if the chain breaks off, as it does when a payload only looks like a record.
    """
    def row(split: tuple, end: int, found: list[dict]) -> pa.RecordBatch:
        leaves = {}
        for x in reversed(found):
            following = None if x["size"] is None else x["at"] + x["size"] + len(MAGIC)
            x["leaves"] = following if following is None or following >= end else leaves.get(following)
            leaves[x["at"]] = x["leaves"]
        return pa.RecordBatch.from_arrays(
            [pa.array([split[0]]), pa.array([split[1]], pa.int64()), pa.array([end], pa.int64()), pa.array([found], pa.list_(_SEGMENT))],
            ["file", "block", "bytes", "segments"])

    split, at, found = None, 0, []
    for batch in batches:
        for file, block, value in zip(*batch.columns):
            if split != (now := (file.as_py(), block.as_py())):
                if found:
                    yield row(split, at, found)
                split, at, found = now, 0, []
            size, about = _parsed(value.as_py())
            found.append({"at": at, "size": size} | dict(zip(_FIELDS, about)))
            at += len(value.as_buffer()) + len(MAGIC)
    if found:
        yield row(split, at, found)


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records on the chain from the place where each split is entered."""
    for batch in batches:
        for file, base, entry, segments in zip(*batch.columns):
            known = {x["at"].as_py(): x for x in segments.values if x["size"].is_valid}
            at, real = entry.as_py(), []
            while at in known:
                real.append(known[at].as_py())
                at += real[-1]["size"] + len(MAGIC)
            yield pa.RecordBatch.from_arrays(
                [pa.array([file.as_py()] * len(real)), pa.array([base.as_py() + x["at"] - len(MAGIC) for x in real]),
                 *[pa.array([x[f] for x in real], pa.int64() if f == "payload_bytes" else pa.string()) for f in _FIELDS]],
                ["file", "start", *_FIELDS])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stands between two first lines, with its place in the split."""
    split, at = None, 0
    for batch in batches:
        places = []
        for file, block, value in zip(*batch.columns):
            if split != (now := (file.as_py(), block.as_py())):
                split, at = now, 0
            places.append(at)
            at += len(value.as_buffer()) + len(MAGIC)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(places, pa.int64()), batch.column(2)],
                                         ["file", "block", "at", "value"])


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records put together again from the pieces of their payloads."""
    for batch in batches:
        fields = [_parsed(MAGIC.encode().join(p["value"] for p in pieces))[1] for pieces in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], *[pa.array([f[i] for f in fields], pa.int64() if i == 4 else pa.string()) for i in range(6)]],
            ["file", "start", *_FIELDS])


def reachable(candidates: DataFrame) -> DataFrame:
    """(``file``, ``start``) of candidates on the chain from byte 0, by pointer jumping.

    Every round doubles the length of the jumps, so a chain of n records takes log2(n) rounds.
    """
    starts = candidates.select("file", F.col("start").alias("next"))
    # A few bytes for each split of the archives: many small files would only cost space.
    few = max(1, candidates.count() // ROWS_PER_BUCKET)
    reached = cut_lineage(candidates.where("start = 0").select("file", "start").coalesce(few))
    jumps = cut_lineage(candidates.select("file", "start", "next").join(starts, ["file", "next"], "left_semi").coalesce(few))
    while True:
        # A chain only moves forward, so what a longer jump reaches is always new.
        further = cut_lineage(reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
                              .coalesce(few))
        if further.isEmpty():
            return reached
        reached = reached.union(further)
        after = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = cut_lineage(jumps.join(after, ["file", "next"]).select("file", "start", F.col("after").alias("next"))
                            .coalesce(few))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all archives in ``folder``: ``file``, ``start`` and the RECORD fields.

    ``start`` is the record's first byte. Payload size and digest are computed from the bytes read;
    a revisit shows those of the record it refers to. Archives are read uncompressed and in splits.
    """
    raw = spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary"))
    found = stored(raw.mapInArrow(_described, f"file string, block bigint, bytes bigint, segments array<struct<{SEGMENTS}>>"),
                   "warc-splits")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = found.select("file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    splits = broadcast_if_small(stored(splits, "warc-offsets"))
    # Places are counted from the first byte of the file, where its first record starts.
    placed = (found.join(splits, ["file", "block"]).select("file", "block", "base", F.inline(F.transform(
        "segments", lambda x: F.struct(x["at"].alias("at"), x["size"].alias("size"), x["leaves"].alias("leaves")))))
        .withColumns({"start": F.col("base") + F.col("at") - len(MAGIC), "next": F.col("base") + F.col("leaves") - len(MAGIC)}))
    candidates = placed.where("size is not null and start >= 0").select("file", "start", "next", "block", "base", "at")
    entered = candidates.where("next is not null").select("file", F.col("next").alias("start")).distinct()
    entries = stored(candidates.join(broadcast_if_small(entered), ["file", "start"], "left_semi")
                     .union(candidates.where("start = 0")), "warc-entries")
    real = entries.join(reachable(entries), ["file", "start"]).select("file", "block", "base", "at")
    records = stored(found.join(broadcast_if_small(stored(real, "warc-entered")), ["file", "block"])
                     .select("file", "base", "at", "segments").mapInArrow(_followed, f"file string, start bigint, {RECORD}"),
                     "warc-records")

    broken = records.where("payload_digest is null").select("file", "start")
    if not broken.isEmpty():
        inside = Window.partitionBy("file").orderBy("from").rowsBetween(Window.unboundedPreceding, 0)
        owners = (placed.select("file", "block", "at", F.col("start").alias("from"))
                  .join(records.select("file", F.col("start").alias("from"), F.col("start").alias("own")), ["file", "from"], "left")
                  .withColumn("start", F.last("own", ignorenulls=True).over(inside))
                  .join(broken, ["file", "start"], "left_semi").select("file", "block", "at", "start"))
        pieces = (raw.mapInArrow(_pieces, "file string, block bigint, at bigint, value binary")
                  .join(broadcast_if_small(stored(owners, "warc-pieces")), ["file", "block", "at"])
                  .groupBy("file", "start").agg(F.sort_array(F.collect_list(F.struct("block", "at", "value"))).alias("pieces")))
        mended = pieces.mapInArrow(_whole, f"file string, start bigint, {RECORD}")
        records = stored(records.where("payload_digest is not null").union(mended), "warc-mended")

    revisits = records.where("record_type = 'revisit'")
    stored_once = records.where("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("n"), F.col("payload_digest").alias("d"))
    # Only records that a revisit names are looked up; all others stay where they are.
    named = broadcast_if_small(revisits.select("refers_to").distinct())
    whole = revisits.join(stored_once.join(named, "refers_to", "left_semi").dropDuplicates(["refers_to"]), "refers_to", "left")
    return records.where("record_type is null or record_type <> 'revisit'").select("file", "start", *_FIELDS).union(
        whole.withColumns({"payload_bytes": F.coalesce("n", "payload_bytes"), "payload_digest": F.coalesce("d", "payload_digest")})
        .select("file", "start", *_FIELDS))
