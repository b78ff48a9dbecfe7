"""Repeated passages: words inside 13-word windows that an earlier document also has are cut.

Most windows of a corpus occur once, and moving them all would cost more than the corpus
itself. A count-min sketch therefore comes first. Every task counts its windows in a sketch
of fixed size, and the merged sketches overestimate each count but never underestimate it.
A second pass sends only windows that may be repeated to an exact grouping by 128-bit
fingerprint, so no repeat is lost.

To fill the sketch less, a window is counted by the smallest hash among its eight-word runs.
Equal windows share it, and neighbouring windows mostly do as well.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.words import mixed, texts_together, window_hashes, word_hashes

WINDOW, RUN = 13, 8
# The sketch: rows of 2**CELL_BITS counters that stop at 2, handled in chunks.
ROWS, CELL_BITS, CHUNK_BITS = 2, 27, 21
# Windows or cells a task holds before it passes them on.
HELD = 2_000_000


def _cells(marks: np.ndarray, row: int) -> np.ndarray:
    return (mixed(marks + np.uint64(row + 1)) >> np.uint64(64 - CELL_BITS)).astype(np.uint32)


def _documents(batch: pa.RecordBatch, window: int):
    """(ids, starts of documents, both window hashes, marks) of texts taken together.

    Windows that would span two documents are left out.
    """
    run = min(RUN, window)
    for ids, lists in texts_together(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        first, second = word_hashes([w for words in lists for w in words])
        if len(first) < window:
            continue
        runs = window_hashes(first, run)
        marks = runs[:len(first) - window + 1].copy()
        for k in range(1, window - run + 1):
            np.minimum(marks, runs[k:k + len(marks)], out=marks)
        doc = np.repeat(np.arange(len(ids)), counts)
        place = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
        whole = doc[:len(marks)] == doc[window - 1:]
        yield (np.array(ids, np.int64)[doc[:len(marks)][whole]], place[:len(marks)][whole],
               window_hashes(first, window)[whole], window_hashes(second, window)[whole], marks[whole])


def _chunks(cells: list[np.ndarray], row: int) -> Iterator[tuple[int, bytes]]:
    """Sorted cells cut into chunks and stored as compressed gaps."""
    ordered = np.sort(np.concatenate(cells))
    chunk = ordered >> np.uint32(CHUNK_BITS)
    for part in np.split(ordered, np.flatnonzero(np.diff(chunk)) + 1):
        if len(part):
            yield ((row << (CELL_BITS - CHUNK_BITS)) + int(part[0] >> np.uint32(CHUNK_BITS)),
                   zlib.compress(np.diff(part & np.uint32((1 << CHUNK_BITS) - 1), prepend=np.uint32(0)).tobytes(), 1))


def _sketched(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[] for _ in range(ROWS)]

        def flush():
            rows = [x for row in range(ROWS) if held[row] for x in _chunks(held[row], row)]
            held[:] = [[] for _ in range(ROWS)]
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()),
                                               pa.array([r[1] for r in rows], pa.binary())], ["chunk", "cells"])

        for batch in batches:
            for docs, _, _, _, marks in _documents(batch, window):
                new = np.ones(len(marks), bool)
                new[1:] = (marks[1:] != marks[:-1]) | (docs[1:] != docs[:-1])
                for row in range(ROWS):
                    held[row].append(_cells(marks[new], row))
                if sum(map(len, held[0])) >= HELD:
                    yield flush()
        yield flush()
    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk, in order, one bit per cell that was counted twice or more."""
    at, counts = None, None

    def bits():
        return pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array(
            [zlib.compress(np.packbits(counts >= 2).tobytes(), 1)], pa.binary())], ["chunk", "cells"])

    for batch in batches:
        for chunk, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if chunk != at:
                if at is not None:
                    yield bits()
                at, counts = chunk, np.zeros(1 << CHUNK_BITS, np.uint8)
            found = np.cumsum(np.frombuffer(zlib.decompress(cells), np.uint32), dtype=np.int64)
            once = np.ones(len(found), bool)
            once[1:] = found[1:] != found[:-1]
            twice = found[~once]
            counts[found[once]] = np.minimum(counts[found[once]], 1) + 1
            counts[twice] = 2
    if at is not None:
        yield bits()


def repeat_sketch(texts: DataFrame, window: int) -> dict[int, bytes]:
    """The merged sketch of all windows: per chunk, compressed bits of the repeated cells.

    At most ROWS * 2**CELL_BITS bits, 32 MB, however large the corpus is.
    """
    cells = texts.mapInArrow(_sketched(window), "chunk int, cells binary")
    merged = cells.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(_merged, cells.schema)
    return {r.chunk: r.cells for r in merged.collect()}


def _claims(sketch, window: int):
    """Windows that may be repeated, cut down to the first document of each in this task.

    Later documents of the same task are settled here: their windows leave as runs, under a
    fingerprint of their own. One window thus costs a row per task, not one per copy.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(ROWS << (CELL_BITS - 3), np.uint8)
        for chunk, packed in sketch.value.items():
            table[chunk << (CHUNK_BITS - 3):(chunk + 1) << (CHUNK_BITS - 3)] = np.frombuffer(
                zlib.decompress(packed), np.uint8)
        held: list[tuple[np.ndarray, ...]] = []

        def rows(a, b, doc, start, length):
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(doc),
                 pa.array((start << 32) + length)], ["a", "b", "doc_id", "span"])

        def flush():
            a, b, doc, start = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.lexsort((start, doc, b, a))
            a, b, doc, start = a[order], b[order], doc[order], start[order]
            new = np.ones(len(a), bool)
            new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
            later = doc > doc[np.maximum.accumulate(np.where(new, np.arange(len(a)), 0))]
            yield rows(a[~later], b[~later], doc[~later], start[~later], np.zeros_like(start[~later]))
            order = np.lexsort((start[later], doc[later]))
            doc, start = doc[later][order], start[later][order]
            cut = np.ones(len(doc), bool)
            cut[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
            at = np.flatnonzero(cut)
            doc, start, length = doc[at], start[at], np.diff(np.append(at, len(doc)))
            yield rows(mixed(doc.view(np.uint64)), start.view(np.uint64), doc, start, length)

        for batch in batches:
            for docs, places, a, b, marks in _documents(batch, window):
                maybe = np.ones(len(marks), bool)
                for row in range(ROWS):
                    cell = _cells(marks, row).astype(np.int64) + (row << CELL_BITS)
                    maybe &= (table[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
                held.append((a[maybe], b[maybe], docs[maybe], places[maybe]))
                if sum(len(h[0]) for h in held) >= HELD:
                    yield from flush()
        if held:
            yield from flush()
    return run


def _without_spans(window: int):
    """Cut the words that the spans cover: (start << 32) + number of windows, 0 meaning one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, spans in zip(batch.column("_text"), batch.column("_spans")):
                words = (text.as_py() or b"").split()
                if spans.is_valid and len(spans):
                    spans = spans.values.to_numpy()
                    start = np.minimum(spans >> 32, len(words))
                    end = np.minimum(start + np.maximum(spans & 0xFFFFFFFF, 1) + window - 1, len(words))
                    depth = np.bincount(start, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
                    stay = np.cumsum(depth)[:len(words)] == 0
                    left = [w for w, s in zip(words, stay.tolist()) if s]
                else:
                    left = words
                total.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            rest = [c for c in batch.schema.names if c not in ("_text", "_spans")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in rest], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], [*rest, "n_words", "n_removed", "kept_text"])
    return run


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = WINDOW) -> DataFrame:
    """``docs`` without its text, plus ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if it lies in a window of ``window`` words that also starts in a document
    with a smaller id. All windows are judged on the input. Words are separated by ASCII white
    space and compared unchanged; the kept ones are joined by one space. A NULL text has no
    words. Documents without an id stay as they are. Rows that share an id count as one document.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    sketch = docs.sparkSession.sparkContext.broadcast(repeat_sketch(texts, window))
    claims = texts.mapInArrow(_claims(sketch, window), "a bigint, b bigint, doc_id bigint, span bigint")
    first = F.min("doc_id").over(Window.partitionBy("a", "b"))
    spans = (claims.withColumn("first", first).where("first < doc_id or (span & 4294967295) > 0")
             .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list("span").alias("_spans")))
    rest = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed", "kept_text")]
    joined = (docs.select(*rest, F.col(text_col).cast("binary").alias("_text"))
              .join(spans, F.col(id_col) == F.col("_doc"), "left").drop("_doc"))
    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest]
    return joined.mapInArrow(_without_spans(window), ", ".join(
        [*kinds, "n_words bigint", "n_removed bigint", "kept_text string"]))
