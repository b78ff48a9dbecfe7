"""Repeated runs of lines across a corpus, found by prefix doubling; later copies are deleted.

Two places of the corpus belong to the same bucket of the suffix array for length n if the
same n lines start there. Buckets for 2n follow from those for n: the same two buckets, n
lines apart. A bucket is named after its earliest place, which says at once whether a place
repeats an earlier one. Places alone in their bucket drop out, so each step handles only what
repeats. Going back through the buckets gives the longest common prefix of a place and the
earlier one, which is the length of the repeated run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.tables import stored
from churnlens.session import cut_lineage

# A single line, such as a greeting, often recurs by chance, unless it has many words.
MIN_LINES = 2
LONG_LINE_WORDS = 50
# Blank lines and lone brackets recur everywhere. They are skipped over when runs are compared.
SAYS_SOMETHING = r"[\p{L}\p{N}]"


def telling_lines(text: F.Column) -> F.Column:
    """(``text``, ``at``) of the lines with a letter or digit, ``at`` counting all lines from 0."""
    return F.filter(F.transform(F.split(text, "\n"), lambda x, i: F.struct(x.alias("text"), i.alias("at"))),
                    lambda x: F.regexp_like(x["text"], F.lit(SAYS_SOMETHING)))


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` (doc, line) whose ``keys`` occur at several places, with the earliest as ``first``."""
    place = F.struct("doc", "line")
    several = (rows.groupBy(*keys).agg(F.min(place).alias("first"), F.max(place).alias("last"))
               .where("first <> last").drop("last"))
    return rows.join(several, keys).drop(*keys)


def _joined(level: DataFrame, apart: int) -> DataFrame:
    """Buckets of longer runs: places in the same bucket of ``level`` both here and ``apart`` lines on."""
    after = level.select("doc", (F.col("line") - apart).alias("line"), F.col("first").alias("then"))
    pairs = level.join(after, ["doc", "line"]).withColumn("key", F.struct("first", "then"))
    return cut_lineage(_shared(pairs.select("doc", "line", "key"), ["key"]))


def line_buckets(docs: DataFrame, id_col: str, text_col: str) -> list[DataFrame]:
    """Per power of two, (doc, line, first): places whose next 1, 2, 4, ... lines recur.

    The first level also says which lines are ``long``.
    """
    lines = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.posexplode(telling_lines(F.col(text_col))).alias("line", "x")
                        ).select("doc", "line", "x.text")
    level = stored(_shared(lines.select("doc", "line", F.unhex(F.md5("text")).alias("key"),
                                        (F.regexp_count("text", F.lit(r"\S+")) >= LONG_LINE_WORDS).alias("long")), ["key"])
                   .dropDuplicates(["doc", "line"]), "line-buckets")
    levels, length = [], 1
    while not level.isEmpty():
        levels.append(level)
        level = _joined(level, length)
        length *= 2
    return levels


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_lines: int = MIN_LINES) -> DataFrame:
    """(``doc``, ``line``, ``lines``, ``first``): runs of lines that an earlier place also has.

    Only lines with a letter or digit are compared and counted; ``line`` is the place among them.

    Runs have at least ``min_lines`` lines, or are a single line of ``LONG_LINE_WORDS`` words or more.
    ``first`` (doc, line) is where the run occurred before; documents count in order of their ids.
    """
    levels = line_buckets(docs, id_col, text_col)
    found = None
    for power in reversed(range(len(levels))):
        length, level = 1 << power, levels[power]
        if length < min_lines < 2 * length:
            # The earliest place with as many lines may be another than that of the shorter run.
            length, level = min_lines, _joined(level, min_lines - length)
        elif length < min_lines:
            level = level.where("long" if power == 0 else "false")
        level = level.where("first <> struct(doc, line)")
        if found is not None:
            # Places known from longer runs grow by this level where both copies go on alike.
            here = levels[power].select("doc", F.col("line").alias("end"), F.col("first").alias("name"))
            there = levels[power].select(F.col("doc").alias("from"), F.col("line").alias("from_end"), F.col("first").alias("same"))
            grown = (found.withColumns({"end": F.col("line") + F.col("lines"), "from": F.col("first.doc"),
                                        "from_end": F.col("first.line") + F.col("lines")})
                     .join(here, ["doc", "end"], "left").join(there, ["from", "from_end"], "left"))
            found = grown.select("doc", "line", "first", F.when(F.col("name") == F.col("same"), F.col("lines") + (1 << power))
                                 .otherwise(F.col("lines")).alias("lines"))
            level = level.join(found.select("doc", "line"), ["doc", "line"], "left_anti")
        new = level.select("doc", "line", "first", F.lit(length).alias("lines"))
        found = cut_lineage(new if found is None else found.union(new))
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc bigint, line int, first struct<doc: bigint, line: int>, lines int")
    return found


def delete_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_lines: int = MIN_LINES) -> DataFrame:
    """``docs`` without later copies of line runs, plus ``n_lines`` and ``n_removed``.

    A run has at least ``min_lines`` lines with a letter or digit, or is one line of many words, and its
    first occurrence stays. Blank lines and brackets inside a run go with it. A NULL text stays NULL with 0 lines. Documents without an id stay as they are; rows that
    share an id share their deletions, so ids should be unique.
    """
    runs = repeated_runs(docs.where(F.col(id_col).isNotNull()), id_col, text_col, min_lines)
    before = Window.partitionBy("doc").orderBy("line", "lines").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(F.col("line") + F.col("lines")).over(before), F.lit(0))
    # Kept stretches lie between the end of all runs so far and the start of the next.
    gaps = (runs.withColumn("from", covered).withColumn("to", F.col("line") + F.col("lines")).groupBy("doc")
            .agg(F.sort_array(F.collect_list(F.when(F.col("line") >= F.col("from"), F.struct("from", F.col("line").alias("to")))))
                 .alias("_gaps"), F.max("to").alias("_end")))
    lines = F.split(text_col, "\n")
    count = F.greatest(F.coalesce(F.size(lines), F.lit(0)), F.lit(0))
    rest = F.concat(F.col("_gaps"), F.array(F.struct(F.col("_end").alias("from"), F.greatest("_end", "n_lines").alias("to"))))

    def stretch(x: F.Column, g: F.Column) -> F.Column:
        """The lines of a kept stretch, from behind the last deleted line up to the next."""
        start = F.coalesce(F.get(x["told"], g["from"] - 1) + 1, F.lit(0))
        return F.slice(x["lines"], start + 1, F.coalesce(F.get(x["told"], g["to"]), F.col("n_lines")) - start)

    told = F.transform(telling_lines(F.col(text_col)), lambda x: x["at"])
    kept = F.get(F.transform(F.array(F.struct(lines.alias("lines"), told.alias("told"))),
                             lambda x: F.flatten(F.transform(rest, lambda g: stretch(x, g)))), F.lit(0))
    return (docs.withColumn("n_lines", count).join(gaps.withColumnRenamed("doc", id_col), id_col, "left")
            .withColumn("_kept", F.when(F.col("_end").isNotNull(), kept))
            .withColumn("n_removed", F.when(F.col("_end").isNotNull(), F.col("n_lines") - F.size("_kept")).otherwise(0))
            .withColumn(text_col, F.when(F.col("_end").isNotNull(), F.array_join("_kept", "\n")).otherwise(F.col(text_col)))
            .drop("_gaps", "_end", "_kept"))
