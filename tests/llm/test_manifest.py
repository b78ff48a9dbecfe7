"""Merkle manifests against trees built one after the other."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from churnlens.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def steps(levels, i):
    out = []
    for level in levels[:-1]:
        run = i - i % 3
        out.append((i % 3, level[run:i] + level[i + 1:run + 3]))
        i //= 3
    return out


def test_roots_and_proofs_match_trees_built_at_once(spark):
    # Made up: groups around the sizes at which a level is added, a NULL group, and clashing columns.
    sizes = {None: 1, "a": 2, "b": 3, "c": 4, "d": 81, "e": 82, "é": 700, "": 10}
    rows = [(g, n, digest(str(g), str(n))) for g, size in sizes.items() for n in range(size)]
    df = spark.createDataFrame(rows, "g string, n int, leaf string").repartition(7).withColumns(
        {"root": F.lit("old"), "at": F.lit(5), "node": F.lit("mine"), "level_0": F.lit(1), "group": F.lit("x")})
    found = manifest.dataset_manifest(df, "g", ["n"]).withColumn("folded", manifest.folded("leaf", "proof")).collect()
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for x, _, leaf in rows if x == g]) for g in groups}
    top = tree([trees[g][-1][0] for g in groups])
    assert len(found) == len(rows)
    for r in found:
        assert r.subroot == trees[r.g][-1][0] and r.root == r.folded == top[-1][0] and (r.at, r.node) == (5, "mine")
        assert [tuple(s) for s in r.proof] == steps(trees[r.g], r.n) + steps(top, groups.index(r.g))


def test_a_changed_row_leads_to_another_root(spark):
    df = spark.range(100).withColumn("leaf", manifest.row_digest("id")).withColumn("g", F.lit("all"))
    rows = manifest.dataset_manifest(df, "g", ["id"])
    changed = manifest.folded(manifest.row_digest(F.col("id") + 1), "proof") != F.col("root")
    assert rows.where(changed).count() == 100 and rows.select("root").distinct().count() == 1


def test_row_digests_tell_null_empty_and_shifted_values_apart(spark):
    rows = [("a", "b"), ("ab", ""), ("", "ab"), ("ab", None), (None, "ab"), (None, None), ("-", None), ("é", "1:a")]
    df = spark.createDataFrame(rows, "x string, y string").select("x", "y", manifest.row_digest("x", "y").alias("d"))
    values = {(r.x, r.y): r.d for r in df.collect()}
    assert len(set(values.values())) == len(rows)
    assert values["é", "1:a"] == digest("2:é3:1:a") and values["ab", None] == digest("2:ab-")


@pytest.mark.parametrize("repeats", [0, 1, 3])
def test_empty_tables_and_repeated_rows(spark, repeats):
    df = spark.createDataFrame([(1, "a", None)] * repeats, "n int, leaf string, g string") if repeats else spark.createDataFrame(
        [], "n int, leaf string, g string")
    found = manifest.dataset_manifest(df, "g", ["n"]).collect()
    assert [r.root for r in found] == [tree(["a"] * repeats)[-1][0]] * repeats if repeats else found == []
