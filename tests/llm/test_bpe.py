"""Byte-pair encoding against the tokenizer library, and its automaton against brute force."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm import bpe
from tests.support import scale_dir

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def encoder():
    with open(PATH, encoding="utf-8") as file:
        return bpe.TextEncoder(file.read())


def test_automaton_finds_every_string_that_ends_at_a_place():
    rng = random.Random(3)
    strings = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 6))): n for n in range(60)}
    automaton = bpe.Automaton(strings)
    for _ in range(300):
        word = "".join(rng.choice("abcd") for _ in range(20))
        expected = [sorted(((len(s), n) for s, n in strings.items() if word[:i].endswith(s)), reverse=True) for i in range(1, 21)]
        assert [list(found) for found in automaton.ending(word)] == expected


def test_made_up_words_are_encoded_as_by_the_library(encoder, library):
    rng = random.Random(5)
    # Made up: runs of one letter, common letters in any order, and letters from all scripts.
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 40)))
             for letters in ("a", "ab", "etaoinshr", "lo'stre ", "ABÇéß") for _ in range(400)]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0x7ff), rng.randrange(1, 0xd7ff), rng.randrange(0xe000, 0x1ffff)]))
                      for _ in range(12)) for _ in range(2000)]
    texts += ["ΣΑΣ Σ", "İstanbul", "x<|endoftext|>y <|startoftext|>", "é é", "1234 ½²", "don't 'RE"]
    assert [t for t in texts if encoder.ids(t) != library.encode(t, add_special_tokens=False).ids] == []


def test_letters_split_here_are_split_alike_by_the_library(encoder):
    for block in (range(0x530), range(0x2010, 0x2028), range(0x3041, 0x30fb), range(0x4e00, 0x9fa6), range(0xac00, 0xd7a4)):
        for c in filter(encoder.settled.fullmatch, map(chr, block)):
            text = f"a{c}a {c}{c} 1{c}.{c}́"
            assert encoder._split(text) == [
                w for w, _ in encoder.splitter.pre_tokenize_str(encoder.normalizer.normalize_str(text))], hex(ord(c))


def test_small_memory_changes_nothing(encoder, library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    text = "several words that are forgotten again, several times over"
    assert encoder.ids(text * 3) == library.encode(text * 3, add_special_tokens=False).ids


def test_documents_and_odd_rows_read_back(spark, library):
    # Made up: NULL, empty, blank and very long texts, repeated rows, and columns with the names used inside.
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n"), (-4, "long word " * 30_000), (-4, "long word " * 30_000)],
                                "doc_id bigint, text string")
    docs = spark.read.parquet(os.path.join(scale_dir("sf0.001"), "documents.parquet")).select("doc_id", "text").union(odd)
    tokenizer = bpe.Bpe(spark, PATH)
    rows = docs.withColumn("batches", F.lit(1)).withColumn("ids", tokenizer.encode("text")).withColumn(
        "decoded", tokenizer.decode("ids")).collect()
    assert len(rows) == 205
    for r in rows:
        expected = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == expected and r.decoded == library.decode(expected, skip_special_tokens=False)
    assert odd.limit(0).select(tokenizer.encode("text")).collect() == []
    assert spark.range(1).select(tokenizer.decode(F.lit(None).cast("array<int>")).alias("x")).first().x == ""


def test_other_kinds_of_tokenizers_are_refused(spark):
    with pytest.raises((ValueError, KeyError, TypeError)):
        bpe.Bpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
