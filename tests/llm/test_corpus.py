"""The corpus operators against brute force, on small made-up rows and on the sample tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlens.llm import (benchmarks, chat, components, licenses, line_runs, mixing, near_duplicates, quality, queries,
                           sharding, substrings, tables, warc)
from tests.support import scale_dir

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def seq(n, start=0, stem="w"):
    return " ".join(f"{stem}{i}" for i in range(start, start + n))


# Made up: copies, near copies, repeats, NULL, empty, blank and very long texts, and ties.
ODD_TEXTS = [
    seq(40), seq(40), seq(39) + " changed", None, "", " \n\t ", "one", "ONE", seq(30, 100) + " " + seq(20),
    seq(20) + " " + seq(30, 200), "a b c " * 50, "a\nb\nc\nd", "x\na\nb\nc\ny", seq(30_000, stem="long"),
    "ünï cødé wide \x0b space", seq(14, 5), seq(40) + "\n" + seq(40),
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def sample(spark):
    return spark.read.parquet(os.path.join(scale_dir("sf0.001"), "documents.parquet"))


@pytest.fixture(params=["odd", "sample"])
def docs(request):
    return request.getfixturevalue(request.param)


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repeated_passages_match_brute_force(docs):
    texts = {r.doc_id: words(r.text) for r in docs.collect()}
    first = {}
    for d in sorted(texts):
        for i in range(len(texts[d]) - 12):
            first.setdefault(tuple(texts[d][i:i + 13]), d)
    found = rows_of(substrings.cut_repeated_passages(docs.select("doc_id", "text", "source")))
    assert len(found) == len(texts)
    for d, w in texts.items():
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < d for j in range(i, i + 13)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (found[d].n_words, found[d].n_removed, found[d].kept_text) == (len(w), len(gone), kept), d


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_brute_force(docs, size):
    def shingles(text):
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())

    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    parts = {d: d for d in sets}

    def root(d):
        while parts[d] != d:
            d = parts[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parts[y] = x
    found = rows_of(near_duplicates.near_duplicates(docs, shingle_words=size))
    assert {d: (len(s), root(d), root(d) == d) for d, s in sets.items()} == {
        d: (r.n_shingles, r.component_id, r.kept) for d, r in found.items()}


def test_a_large_family_of_near_copies_is_linked_as_by_brute_force(spark):
    # Made up: copies of one text, each with other words changed, many of them near the threshold.
    texts = {}
    for i in range(120):
        w = seq(100).split()
        for k in range(i % 14):
            w[(i * 7 + k * 11) % 100] = f"new{i}-{k}"
        texts[i] = w
    sets = {d: set(zip(w, w[1:])) for d, w in texts.items()}
    parts = dict.fromkeys(sets)
    for d in sets:
        if parts[d] is None:
            parts[d], todo = d, [d]
            while todo:
                x = todo.pop()
                for y in sets:
                    if parts[y] is None and 100 * len(sets[x] & sets[y]) >= 80 * len(sets[x] | sets[y]):
                        parts[y] = d
                        todo.append(y)
    df = spark.createDataFrame([(d, " ".join(w)) for d, w in texts.items()], "doc_id bigint, text string")
    found = rows_of(near_duplicates.near_duplicates(df, shingle_words=2))
    assert {d: r.component_id for d, r in found.items()} == parts


def test_components_of_chains_rings_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 102), (102, 100)] + [(299, i) for i in range(200, 299)]
    df = spark.createDataFrame([*links, (7, 7), (None, 3)], "a bigint, b bigint")
    found = {r.node: r.component for r in components.components(df).collect()}
    assert found == {**{i: 0 for i in range(1, 51)}, 101: 100, 102: 100, **{i: 200 for i in range(201, 300)}}


def test_quality_signals_match_brute_force(docs):
    found = rows_of(quality.judge_quality(docs))
    for r in docs.collect():
        w, got = words(r.text), found[r.doc_id]
        count = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        again = {j for i in range(len(w) - 4) if count[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (r.text or "").split("\n") if words(x)]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(again))
        assert got.base_failed == (len(w) < 10 or 100 * len(again) > 20 * len(w))
        assert not (got.base_failed and got.kept)


def test_quality_verdicts_agree_with_held_out_labels(spark):
    folder = scale_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("quality", "label")
    judged = quality.judge_quality(spark.read.parquet(f"{folder}/documents.parquet")).join(labels, "doc_id")
    counts = {(r.label, r.kept): r["count"] for r in judged.where("n_words >= 10").groupBy("label", "kept").count().collect()}
    assert counts[1, True] >= 0.99 * (counts[1, True] + counts.get((1, False), 0))
    assert counts[0, False] >= 0.95 * (counts[0, False] + counts.get((0, True), 0))


def test_shards_hold_equal_bytes_and_keep_copies_together(spark):
    shards = queries.metadata_shards(spark, scale_dir("sf0.01"))
    rows, texts = shards.collect(), {r.doc_id: r.text for r in spark.read.parquet(scale_dir("sf0.01") + "/documents.parquet").collect()}
    size, slots, places = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len(texts[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        places[texts[r.doc_id]].add(r.shard)
    assert len(rows) == len(texts) and set(size) == set(range(8))
    assert max(size.values()) <= 1.05 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())


def test_tasks_finish_small_parts_as_the_whole_tree_would(spark, monkeypatch):
    docs = spark.read.parquet(scale_dir("sf0.01") + "/documents.parquet")

    def placed():
        return {r.doc_id: r.shard for r in sharding.shard_documents(docs, shards=37).select("doc_id", "shard").collect()}
    whole = placed()
    assert set(whole.values()) == set(range(37))
    monkeypatch.setattr(sharding, "OPEN_PARTS", 4)
    assert placed() == whole


def test_sharding_takes_odd_rows(odd):
    found = sharding.shard_documents(odd.withColumn("shard", F.lit("old")), shards=3).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(ODD_TEXTS))) and {r.shard for r in found} <= {0, 1, 2}


@pytest.mark.parametrize("weights,counts", [
    (None, {"s0": 400, "s1": 250, "s2": 90, None: 33}), ({"s0": 5, "s1": 3, "s2": 1, None: 1}, {"s0": 400, "s1": 250, "s2": 90, None: 33}),
    ({"big": 0.9, "small": 0.1}, {"big": 90_000, "small": 12_000}), ({"a": 2 ** 0.5, "b": 3 ** 0.5, "c": 1e-3}, {"a": 9000, "b": 9000, "c": 60})])
def test_mix_stays_within_a_block_of_the_given_weights(spark, weights, counts):
    rows = [(i, s) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    df = spark.createDataFrame(rows, "doc_id bigint, source string")
    mixed = sorted(mixing.mix_sources(df, weights, block_rows=4).collect(), key=lambda r: r.position)
    assert [r.position for r in mixed] == list(range(len(rows))) and len({r.doc_id for r in mixed}) == len(rows)
    weights = weights or {s: n ** 0.5 for s, n in counts.items()}
    order = {r.slot: r.source for r in mixed}
    left = {s: -(-n // 4) for s, n in counts.items()}
    # What each source should have by now: its share of every slot among the sources not used up.
    given, wanted, limit = Counter(), Counter(), 1
    for slot in range(len(order)):
        live = {s: weights[s] for s, n in left.items() if n}
        for s, w in live.items():
            wanted[s] += w / sum(live.values())
        given[order[slot]] += 1
        left[order[slot]] -= 1
        assert all(abs(given[s] - wanted[s]) < limit + 1e-6 for s in live), slot
        limit += not left[order[slot]]  # a source that leaves hands what it was ahead or behind to the others


def test_many_sources_are_mixed_and_large_corpora_have_larger_blocks(spark):
    rows = [(i, f"s{i % 1500}") for i in range(6000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string"), block_rows=1, max_blocks=3000).collect()
    assert sorted(r.position for r in mixed) == list(range(6000)) and max(r.slot for r in mixed) == 2999
    firsts = sorted(mixed, key=lambda r: r.position)[:3000]
    assert len({r.source for r in firsts}) == 1500


def test_mixed_files_follow_the_order(spark, sample):
    mixed = mixing.in_mixed_order(mixing.mix_sources(sample), rows_per_file=37)
    stored = tables.stored(mixed, "mixed")
    files = defaultdict(list)
    for r in stored.select("position", F.input_file_name().alias("f")).collect():
        files[r.f].append(r.position)
    assert sorted(p for f in files.values() for p in f) == list(range(sample.count()))
    assert all(max(f) - min(f) == len(f) - 1 for f in files.values())


def test_numbering_is_gapless_over_many_buckets(spark):
    df = spark.range(1000).withColumn("g", F.when(F.col("id") < 700, "hot").when(F.col("id") < 900, "b"))
    got = defaultdict(list)
    for r in tables.numbered(df, ["g"], F.col("id"), "n", rows_per_bucket=50).collect():
        got[r.g].append(r.n)
    assert {g: sorted(n) for g, n in got.items()} == {"hot": list(range(700)), "b": list(range(200)), None: list(range(100))}


def test_archives_return_every_page_despite_records_inside_payloads(spark):
    fake = warc.MAGIC + "WARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"  # made up: a record in a payload
    texts = [None, "", "short", "x" * 1500, "x" * 1500, "x" * 1500, fake, "before " + fake * 3 + warc.MAGIC + "after" * 400,
             warc.MAGIC, "é" * 900, warc.MAGIC + "Content-Length: 999999\r\n\r\n", *[f"page {i} " * (i % 90) for i in range(200)]]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a.example/{i}\r\nx: y", t) for i, t in enumerate(texts)],
                                  "page_id bigint, url string, html string").repartition(2)
    folder = tables.new_workspace(spark, "archives")
    warc.write_archives(pages, folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7001")
    try:
        found = {int(r.record_id[10:-1]): r for r in warc.read_archives(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    last = {t: i for i, t in enumerate(texts)}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        data = (t or "").encode()
        again = len(data) >= 1000 and last[t] != i
        r = found[i]
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (
            len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response",
            f"<urn:page:{last[t]}>" if again else None), i


def test_line_runs_match_brute_force(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    seen, gone = {}, defaultdict(set)
    for d in sorted(texts):
        lines = [(i, x) for i, x in enumerate((texts[d] or "").split("\n")) if re.search(r"\w", x)]
        for (i, one), (j, other) in zip(lines, lines[1:]):
            if seen.setdefault((one, other), (d, i)) != (d, i):
                gone[d] |= set(range(i, j + 1))
        for i, line in lines:
            if len(words(line)) >= line_runs.LONG_LINE_WORDS and seen.setdefault(line, (d, i)) != (d, i):
                gone[d].add(i)
    found = rows_of(line_runs.delete_repeated_runs(docs.select("doc_id", "text")))
    for d, t in texts.items():
        lines = t.split("\n") if t is not None else []
        kept = None if t is None else "\n".join(x for i, x in enumerate(lines) if i not in gone[d])
        assert (found[d].n_lines, found[d].n_removed, found[d].text) == (len(lines), len(gone[d]), kept), d


def test_line_runs_report_their_whole_length(spark):
    lines = [f"line {i}" for i in range(30)]
    df = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(["x", *lines[3:26], "y"]))], "doc_id bigint, text string")
    longest = max(line_runs.repeated_runs(df).collect(), key=lambda r: r.lines)
    assert (longest.doc, longest.line, longest.lines, tuple(longest["first"])) == (2, 1, 23, (1, 3))


def test_long_single_lines_and_runs_behind_shorter_ones_are_deleted(spark):
    texts = ["a\nb\nx", "a\nb\nc\ny", "a\nb\nc\nz", seq(50), seq(50), seq(49), seq(49)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = rows_of(line_runs.delete_repeated_runs(df, min_lines=3))
    assert [found[i].n_removed for i in range(7)] == [0, 0, 3, 0, 1, 0, 0]


def test_blank_lines_and_brackets_alone_are_no_run(spark):
    # Made up: paragraphs two blank lines apart, code that ends in brackets, and a run with blanks inside.
    texts = ["a b\n\n\nc d\n}\n}", "e f\n\n\ng h\n}\n}", "\n\ni\nx\n\ny\n\nj", "k\n}\nx\n}\ny\n\nl"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [rows_of(line_runs.delete_repeated_runs(df))[i].text for i in range(4)] == [*texts[:3], "k\n}\n\nl"]


def test_short_benchmark_items_are_listed_and_not_sought(spark):
    docs = spark.createDataFrame([(1, "We met 5 people there"), (2, "The answer is yes, of course")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "12"), (2, "Yes"), (3, "what is the answer to all of this")], "item_id bigint, text string")
    assert benchmarks.benchmark_matches(docs, items).collect() == []
    assert {r.item_id for r in benchmarks.items_too_short(items).collect()} == {1, 2}


def test_licenses_with_named_owners_and_added_conditions(spark):
    two, three = (next(t for name, _, t in licenses.WORDINGS if name == f"BSD-{n}-Clause") for n in (2, 3))
    named = three.replace("the copyright holder nor", "Example Inc. nor").replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "EXAMPLE INC.")
    listed = two.replace("Redistributions of", "1. Redistributions of").replace("Redistributions in", "2. Redistributions in")
    added = two.replace("THIS SOFTWARE", "All advertising must name us. THIS SOFTWARE")  # made up: a further condition
    docs = spark.createDataFrame(list(enumerate([named, listed, added])), "doc_id bigint, text string")
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()} == {(0, "BSD-3-Clause"), (1, "BSD-2-Clause")}


def test_benchmark_items_are_found_with_changed_values(spark):
    item = "If Anna drives 12 km in 30 minutes, how far does Anna drive in 90 minutes at the same speed on the road?"
    # Made up: the item inside a text, with new values, with values that don't agree, and other texts.
    texts = ["Some words before. " + item + " And after.", item.replace("Anna", "Boris").replace("12", "45"),
             item.replace("Anna", "Boris", 1), "Nothing of the kind is asked in this text about roads and driving.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (8, "Short one here?"), (9, None)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in benchmarks.benchmark_matches(docs, items).collect()}
    assert found == {(0, 7): 0, (1, 7): 3}
    assert not benchmarks.benchmark_matches(docs, items.where("item_id = 9")).collect()


def test_a_benchmark_item_is_found_behind_a_text_of_the_same_form(spark):
    item = "If Anna drives 12 km in 30 minutes, how far does Anna drive in 90 minutes at the same speed on the road?"
    # Made up: first the item with values that don't agree, then word for word.
    docs = spark.createDataFrame([(1, item.replace("Anna", "Boris", 1) + " " + item)], "doc_id bigint, text string")
    found = benchmarks.benchmark_matches(docs, spark.createDataFrame([(7, item)], "item_id bigint, text string")).collect()
    assert [tuple(r) for r in found] == [(1, 7, 1.0, 0)]


@pytest.mark.parametrize("length", [11, 15, 19, 20, 40])
def test_benchmark_items_are_found_with_one_word_edited_anywhere(spark, length):
    item = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(length)]
    # Made up: the item with a word put in, replaced or left out at every place, and a text with a few of its words.
    texts = [" ".join(["before", *item[:i], *new, *item[i + gone:], "after"])
             for i in range(length) for new, gone in ((["new"], 0), (["new"], 1), ([], 1))]
    docs = spark.createDataFrame(list(enumerate([*texts, " ".join(item[:5]) + " and more"])), "doc_id bigint, text string")
    found = benchmarks.benchmark_matches(docs, spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(len(texts)))


def test_benchmark_passages_of_the_sample_are_found_and_no_others(spark):
    folder = scale_dir("sf0.01")
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    leaks = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").collect() if any(t in r.text for t in items)}
    assert leaks and {r.doc_id for r in queries.benchmark_leaks(spark, folder).collect()} == leaks


def test_licenses_need_their_sentences_in_order(spark):
    full = next(t for name, kind, t in licenses.WORDINGS if (name, kind) == ("MIT", "text"))
    parts = full.split("\n\n")
    texts = ["Copyright 2020 A. Nobody\n\n" + full, "\n\n".join(reversed(parts)), parts[0], "a line\nReleased under the MIT License.\nmore",
             "We like licences.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {(r.doc_id, r.license, r.kind) for r in licenses.find_licenses(docs).collect()} == {
        (0, "MIT", "text"), (3, "MIT", "notice")}


def test_chat_examples_read_back_and_write_out(spark):
    # Made up: turns with control strings and escapes, NULLs, a conversation without a reply.
    turns = [(1, 0, "system", "be <|end|> kind"), (1, 1, "user", "a\\p|b"), (1, 2, "assistant", "<|assistant|>\\\\|"),
             (1, 3, "user", None), (1, 4, "assistant", ""), (1, 5, "assistant", "fin\\"), (2, 0, "user", "alone"), (3, 0, None, None)]
    examples = chat.prefix_target_examples(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    found = rows_of(chat.conversation_digests(examples), "conv_id")
    for conv in (1, 2, 3):
        mine = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in mine if r == "assistant")
        assert tuple(found[conv])[1:5] == (
            len(mine), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest(), len(loss),
            hashlib.sha256(loss.encode()).hexdigest())
    full = {r.piece: r for r in chat.written_out(examples).collect()}
    assert set(full) == {2, 4, 5} and [chat.unescaped(full[i].target) for i in (2, 4, 5)] == ["<|assistant|>\\\\|", "", "fin\\"]
    assert full[4].context == full[2].context + full[2].target + "<|end|><|user|><|end|><|assistant|>"


def test_every_reply_is_an_example_with_its_whole_context(spark):
    # Made up: two replies, then a question without one.
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "assistant", "c"), (1, 3, "user", "d")]
    rows = chat.prefix_target_examples(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    first, second = "<|user|>a<|end|><|assistant|>", "b<|end|><|assistant|>"
    assert [(r.piece, r.context, r.target, r.ends) for r in rows.orderBy("piece").collect()] == [
        (1, first, "b", False), (2, first + second, "c", False), (3, first + second + "c<|end|><|user|>d<|end|>", None, True)]


@pytest.mark.parametrize("call", [
    quality.judge_quality, substrings.cut_repeated_passages, near_duplicates.near_duplicates, licenses.find_licenses,
    line_runs.delete_repeated_runs, mixing.mix_sources, lambda d: sharding.shard_documents(d, target_bytes=100),
    lambda d: benchmarks.benchmark_matches(d, d.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_tables_and_clashing_columns(spark, odd, call):
    assert call(spark.createDataFrame([], DOCS)).collect() == []
    more = {c: F.lit("mine") for c in ("n_words", "kept", "quality", "shard", "position", "n_lines", "item_id", "hash", "key", "block")}
    twice = odd.union(odd).union(spark.createDataFrame([(None, seq(40), None, None, None)], DOCS)).withColumns(more)
    call(twice).collect()


def test_pipeline_keeps_columns_and_acts_at_every_stage(spark):
    folder = scale_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = tables.stored(stage(spark, docs, folder), "stage")
        assert docs.columns[:len(columns)] == columns
        left.append(docs.count())
    assert left[0] > left[1] > left[2] > left[3] == left[4] == left[5] > 0 and docs.columns == [*columns, "mix_place", "shard"]
    # Each shard, read in the order of the mix, alternates between sources as the weights ask.
    rows = sorted(docs.collect(), key=lambda r: r.mix_place)
    assert len({r.mix_place for r in rows}) == len(rows)
    counts = Counter(r.source for r in rows)
    half = Counter(r.source for r in rows[:len(rows) // 2])
    total = sum(n ** 0.5 for n in counts.values())
    assert all(abs(half[s] - min(n, len(rows) / 2 * n ** 0.5 / total)) <= 40 for s, n in counts.items())


def test_pipeline_takes_odd_and_empty_tables(spark, odd):
    for docs in (odd.union(odd), odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = tables.stored(stage(spark, docs, scale_dir("sf0.001")), "stage")
        assert docs.columns[-1] == "shard"
