"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's signature keeps 16 bits of each of 64 MinHash values of its word shingles. Two
documents with similarity 0.8 differ in about a fifth of the 64 places, and in more than 28
with a chance under one in 100,000. The signature is split into 15 chunks. By the pigeonhole
principle, signatures that differ in at most 29 places have a chunk with at most one
difference. So each chunk yields a key for every place left out of it, and all pairs within
the distance share a key.

Pairs inside a large group of copies are not all listed. Each document is first checked
against the earlier document it shares most keys with, which joins most of a group. Then
only documents of different parts are compared, by signature, and those that may be alike form
families. A family's shingle sets are compared inside tasks, which report only the links that join
two parts. Large keys and families are dealt over blocks, and every two blocks meet in a task of
their own. Every link is confirmed on full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.sizing import broadcast_if_small
from churnlens.llm.components import components
from churnlens.llm.tables import stored
from churnlens.llm.words import mixed, window_hashes, word_hashes

PLACES, CHUNKS, DISTANCE = 64, 15, 29
# A longer signature of 8-bit places tells apart the documents of a family that stay unlinked.
LONG_PLACES, LONG_DISTANCE = 512, 143
_RNG = np.random.default_rng(11)
_MULTIPLIERS = _RNG.integers(1, 2**63, size=PLACES, dtype=np.uint64) | np.uint64(1)
_LONG_MULTIPLIERS = _RNG.integers(1, 2**63, size=LONG_PLACES, dtype=np.uint64) | np.uint64(1)
_BOUNDS = [round(i * PLACES / CHUNKS) for i in range(CHUNKS + 1)]
# Shingles hashed, and pairs compared, at a time.
_PIECE = 1 << 12
_PAIRS = 1 << 16
# Texts whose shingle sets a task holds before it passes them on.
_TEXTS = 200
# Documents of one key, and bytes of one family's shingle sets, in a block.
_KEY_ROWS, _FAMILY_BYTES = 20_000, 8 << 20
# Texts and shingles a task keeps while it compares pairs.
_HELD_BYTES = 32 << 20


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Hashes of the distinct ``size``-word shingles, sorted; a shorter text is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words)[0], min(size, len(words))))


def _signature(found: np.ndarray, multipliers: np.ndarray = _MULTIPLIERS, kind: type = np.uint16) -> np.ndarray:
    """The low bits of the smallest value under each of the hashes."""
    low = np.full(len(multipliers), np.iinfo(np.uint64).max)
    with np.errstate(over="ignore"):
        for i in range(0, len(found), _PIECE):
            scaled = found[i:i + _PIECE, None] * multipliers
            np.minimum(low, (scaled ^ (scaled >> np.uint64(32))).min(axis=0), out=low)
    return mixed(low).astype(kind)


def _signed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, signatures = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), size)
                counts.append(len(found))
                with np.errstate(over="ignore"):
                    keys.append(np.array([found.sum(), mixed(found).sum()], np.uint64).tobytes() if len(found) else None)
                signatures.append(_signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_key", "signature"])
    return run


def _long_signed(size: int):
    """The longer signature, and the sorted shingle hashes, of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                some = batch.slice(start, _TEXTS)
                found = [shingles(t.as_py(), size) for t in some.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array([_signature(f, _LONG_MULTIPLIERS, np.uint8).tobytes() for f in found], pa.binary()),
                     pa.array([f.tobytes() for f in found], pa.binary())], ["doc_id", "marks", "shingles"])
    return run


def _in_blocks(rows: DataFrame, group: str, blocks: Column) -> DataFrame:
    """``rows`` once for every task of their group, sorted by ``task``.

    A group of n blocks has a task for every two of them and one for each alone. ``side`` tells the
    two blocks of a task apart and is 0 in a task of one block.
    """
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    return (rows.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
            .withColumns({"task": F.xxhash64(group, low, high), "side": F.when(F.col("_own") == F.col("_other"), 0)
                          .when(F.col("_own") < F.col("_other"), 1).otherwise(2)}).drop("_own", "_other")
            .repartition("task").sortWithinPartitions("task"))


class _Parts:
    """Which numbers have been joined so far."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (up := self.above.get(x, x)) != x:
            self.above[x] = x = self.above.get(up, up)
        return x

    def join(self, a: int, b: int) -> bool:
        """Whether they were apart until now."""
        a, b = self.root(a), self.root(b)
        self.above[max(a, b)] = min(a, b)
        return a != b


def _places(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint16).reshape(-1, PLACES)


def _all_keys(places: np.ndarray) -> np.ndarray:
    """64 keys of each signature: for every place, the rest of its chunk."""
    with np.errstate(over="ignore"):
        terms = mixed((places.astype(np.uint64) + np.uint64(1)) * _MULTIPLIERS)
        return np.concatenate(
            [mixed(terms[:, a:b].sum(axis=1)[:, None] - terms[:, a:b] + np.arange(a, b, dtype=np.uint64))
             for a, b in zip(_BOUNDS, _BOUNDS[1:])], axis=1).view(np.int64)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _all_keys(_places(batch.column(1).to_pylist()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel()), pa.array(np.repeat(batch.column(0).to_numpy(), PLACES))], ["key", "doc_id"])


def _first_common_key(places: np.ndarray, differs: np.ndarray) -> np.ndarray:
    """The first key that each row's signature shares with one differing in these places."""
    errors = np.add.reduceat(differs, _BOUNDS[:-1], axis=1, dtype=np.int64)
    chunk = np.argmax(errors <= 1, axis=1)
    at = np.arange(PLACES)
    inside = (at >= np.array(_BOUNDS)[chunk][:, None]) & (at < np.array(_BOUNDS)[chunk + 1][:, None])
    wrong = np.argmax(inside & differs, axis=1)
    place = np.where(errors[np.arange(len(chunk)), chunk] == 0, np.array(_BOUNDS)[chunk], wrong)
    return _all_keys(places)[np.arange(len(place)), place]


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within the signature distance."""
    for batch in batches:
        near = (_places(batch.column(2).to_pylist()) != _places(batch.column(3).to_pylist())).sum(axis=1) <= DISTANCE
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(near)) for c in batch.columns[:2]], ["a", "b"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of whole key groups from sorted batches, a batch's last group going into the next."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(0)[-1].as_py() != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _across(similarity: float):
    """Pairs of one key group whose parts differ, within the signature distance and size bounds.

    Only documents outside a group's largest part are compared with the others, so a group
    that is already joined costs nothing. Each pair counts under its first common key, and only
    pairs that connect documents not yet connected in this task are reported.
    """
    def pairs(left: np.ndarray, start: np.ndarray, count: np.ndarray):
        """(i, j) for each left row i and every row j of its group, in pieces."""
        cuts = np.searchsorted(np.cumsum(count), np.arange(0, count.sum(), _PAIRS), side="right")
        for a, b in zip(cuts, np.append(cuts[1:], len(left))):
            n = count[a:b]
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield np.repeat(left[a:b], n), np.repeat(start[a:b], n) + inside

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined = _Parts()
        for table in _groups(batches):
            tasks, keys, side, docs, parts, sizes = (table.column(i).to_numpy() for i in range(6))
            marks = _places(table.column(6).to_pylist())
            long_marks = np.frombuffer(b"".join(table.column(7).to_pylist()), np.uint8).reshape(-1, LONG_PLACES)
            group = np.cumsum(np.append(True, tasks[1:] != tasks[:-1])) - 1
            count = np.bincount(group)
            start = np.cumsum(count) - count
            order = np.lexsort((parts, group))
            change = np.flatnonzero(np.append(True, (parts[order][1:] != parts[order][:-1]) | (
                group[order][1:] != group[order][:-1])))
            length = np.diff(np.append(change, len(order)))
            rank = np.lexsort((parts[order][change], -length, group[order][change]))
            largest = parts[order][change][rank][np.append(True, np.diff(group[order][change][rank]) > 0)]
            small = parts != largest[group]
            left = np.flatnonzero(small)
            for i, j in pairs(left, start[group[left]], count[group[left]]):
                near = (parts[i] != parts[j]) & (~small[j] | (docs[i] < docs[j])) & ((side[i] == 0) | (side[i] != side[j])) & (
                    np.minimum(sizes[i], sizes[j]) >= similarity * np.maximum(sizes[i], sizes[j]))
                i, j = i[near], j[near]
                differs = marks[i] != marks[j]
                near = differs.sum(axis=1) <= DISTANCE
                i, j, differs = i[near], j[near], differs[near]
                near = _first_common_key(marks[i], differs) == keys[i]
                i, j = i[near], j[near]
                near = (long_marks[i] != long_marks[j]).sum(axis=1) <= LONG_DISTANCE
                new = [p for p in zip(docs[i[near]].tolist(), docs[j[near]].tolist()) if joined.join(*p)]
                if new:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*new)], ["a", "b"])
    return run


def _joining(similarity: float):
    """Links between parts of one family, found on whole shingle sets; none joins what another did in this task."""
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            tasks = table.column(0).to_numpy()
            cuts = np.flatnonzero(np.append(True, tasks[1:] != tasks[:-1])).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(tasks)]):
                rows = table.slice(a, b - a)
                side, docs, parts = (rows.column(i).to_numpy() for i in range(1, 4))
                parts = parts.copy()
                marks = np.frombuffer(b"".join(rows.column(4).to_pylist()), np.uint8).reshape(-1, LONG_PLACES)
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column(5)]
                sizes, links = np.array([len(x) for x in sets]), []
                for i in range(len(docs) - 1):
                    j = np.arange(i + 1, len(docs))
                    j = j[(parts[j] != parts[i]) & ((side[j] == 0) | (side[j] != side[i])) & (
                        np.minimum(sizes[i], sizes[j]) >= similarity * np.maximum(sizes[i], sizes[j]))]
                    j = j[(marks[j] != marks[i]).sum(axis=1) <= LONG_DISTANCE]
                    for k in j.tolist():
                        if parts[k] == parts[i]:
                            continue
                        both = len(np.intersect1d(sets[i], sets[k], assume_unique=True))
                        if 100 * both >= percent * (sizes[i] + sizes[k] - both):
                            links.append((docs[i], docs[k]))
                            parts[parts == parts[k]] = parts[i]
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])
    return run


def _alike(similarity: float, size: int):
    """Pairs whose full shingle sets reach the similarity."""
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, np.ndarray] = {}
        held = 0

        def found(text: bytes) -> np.ndarray:
            """The text's shingles, kept for the other pairs of its family up to a fixed size."""
            nonlocal held
            if text not in known:
                if held > _HELD_BYTES:
                    known.clear()
                    held = 0
                known[text] = shingles(text, size)
                held += len(text) + known[text].nbytes
            return known[text]

        for batch in batches:
            near = []
            for first, second in zip(batch.column(2), batch.column(3)):
                one, other = found(first.as_py()), found(second.as_py())
                both = len(np.intersect1d(one, other, assume_unique=True))
                near.append(100 * both >= percent * (len(one) + len(other) - both))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(near, pa.bool_())) for c in batch.columns[:2]], ["a", "b"])
    return run


def _confirmed(pairs: DataFrame, texts: DataFrame, similarity: float, size: int) -> DataFrame:
    """The pairs (a, b) that are alike on their whole texts."""
    pairs = stored(pairs, "near-pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    used = texts.join(broadcast_if_small(ids), "doc_id", "left_semi")
    first = pairs.join(used.toDF("a", "first"), "a")
    both = first.join(used.toDF("b", "second"), "b").select("a", "b", "first", "second")
    return stored(both.mapInArrow(_alike(similarity, size), "a bigint, b bigint"), "near-links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``, ``kept``) for each row with an id.

    Documents are linked when their sets of ``shingle_words``-word shingles, with A-Z in lower
    case, have a Jaccard similarity of ``similarity`` (0.8 or more) or higher.
    ``component_id`` is the smallest id that links reach, and that document is kept. Shorter texts
    are one shingle; texts without words, and NULL ones, link to nothing. Rows that repeat an
    id give one row, for the first of their texts.
    """
    if similarity < 0.8:
        raise ValueError("the signature distance covers similarities of 0.8 and more")
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(_signed(shingle_words),
                                     "doc_id bigint, n_shingles bigint, set_key binary, signature binary"), "signatures")
    signed = signed.groupBy("doc_id").agg(F.min_by(F.struct("n_shingles", "set_key", "signature"),
                                                   F.coalesce("set_key", F.lit(b""))).alias("x")).select("doc_id", "x.*")
    same = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"))
    first = stored(same, "distinct-sets")
    each = first.select(F.col("first_id").alias("doc_id"), "n_shingles", "signature")

    keyed = each.select("doc_id", "signature").mapInArrow(_keyed, "key bigint, doc_id bigint")
    group = Window.partitionBy("key").orderBy("doc_id")
    shared = stored(keyed.withColumns({"hub": F.first("doc_id").over(group), "next": F.lead("doc_id").over(group)})
                    .where("hub <> doc_id or next is not null").select("key", "doc_id", "hub"), "shared-keys")
    closest = (shared.where("hub <> doc_id").groupBy("doc_id", "hub").count()
               .groupBy("doc_id").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("hub")))
    marks = each.select("doc_id", "n_shingles", "signature")
    pairs = (closest.join(marks, "doc_id").join(marks.toDF("hub", "n", "other"), "hub")
             .where(F.least("n", "n_shingles") >= similarity * F.greatest("n", "n_shingles"))
             .select(F.col("hub").alias("a"), F.col("doc_id").alias("b"), "signature", "other")
             .mapInArrow(_close, "a bigint, b bigint"))
    links = _confirmed(pairs, texts, similarity, shingle_words)
    parts = components(links)

    placed = (each.join(parts, each.doc_id == parts.node, "left")
              .select("doc_id", F.coalesce("component", "doc_id").alias("part"), "n_shingles", "signature"))
    open_keys = (shared.select("key", "doc_id").join(placed.select("doc_id", "part"), "doc_id")
                 .groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count(F.lit(1)).alias("docs"))
                 .where("low <> high").select("key", F.ceil(F.col("docs") / _KEY_ROWS).alias("blocks")))
    opened = stored(shared.join(open_keys, "key").select("key", "doc_id", "blocks"), "open-keys")
    used = texts.join(broadcast_if_small(opened.select("doc_id").distinct()), "doc_id", "left_semi")
    # A repeated id may bring several texts; any of them will do for a first comparison.
    marked = stored(used.mapInArrow(_long_signed(shingle_words), "doc_id bigint, marks binary, shingles binary"), "long-signatures")
    rest = (opened.join(placed.join(marked.select("doc_id", "marks").dropDuplicates(["doc_id"]), "doc_id"), "doc_id"))
    across = stored(_in_blocks(rest, "key", F.col("blocks"))
                    .select("task", "key", "side", "doc_id", "part", "n_shingles", "signature", "marks")
                    .mapInArrow(_across(similarity), "a bigint, b bigint"), "family-links")

    family = components(across)
    members = across.select(F.col("a").alias("doc_id")).union(across.select("b")).distinct()
    members = (members.join(family, members.doc_id == family.node, "left")
               .select("doc_id", F.coalesce("component", "doc_id").alias("family"))
               .join(placed.select("doc_id", "part"), "doc_id").join(marked, "doc_id"))
    sizes = members.groupBy("family").agg(F.ceil(F.sum(F.octet_length("shingles")) / _FAMILY_BYTES).alias("blocks"))
    links = links.union(stored(_in_blocks(members.join(sizes, "family"), "family", F.col("blocks"))
                               .select("task", "side", "doc_id", "part", "marks", "shingles")
                               .mapInArrow(_joining(similarity), "a bigint, b bigint"), "family-joins"))

    parts = components(links)
    whole = first.join(parts, first.first_id == parts.node, "left").select(
        F.col("set_key").alias("_set"), F.coalesce("component", "first_id").alias("component_id"))
    return (signed.join(whole, F.col("set_key") == F.col("_set"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
