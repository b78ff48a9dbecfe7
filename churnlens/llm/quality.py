"""Quality rules as weak supervision: rules vote, their accuracies are estimated, documents judged.

No single rule tells a good document from a bad one. Each rule here votes good, votes bad
or abstains. Expectation-maximisation over the counts of vote patterns estimates how often
each rule casts each vote on good and on bad documents, without any labels. A document's
posterior probability of being good then decides, so one wrong vote costs no good document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.tables import small_table, stored

WORD_BREAKS = r"[\x20\x09-\x0D]+"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_distinct_words", "n_lines", "n_ended_lines", "n_capitals", "n_exclamations"]


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it in a loop."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five that occur twice or more in the text."""
    count = F.size(words) - (REPEAT_WINDOW - 1)

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(ordered, lambda rows: F.transform(
            F.filter(rows, lambda x, i: (x["h"] == F.get(rows, i + 1)["h"])
                     | ((i > 0) & (x["h"] == F.get(rows, F.greatest(i - 1, F.lit(0)))["h"]))),
            lambda x: x["i"]))
        first = F.struct(F.lit(-REPEAT_WINDOW).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(F.sort_array(starts), first, lambda acc, i: F.struct(
            i.alias("last"), (acc["words"] + F.least(F.lit(REPEAT_WINDOW), i - acc["last"])).alias("words")),
            lambda acc: acc["words"])

    def from_hashes(hashes: Column) -> Column:
        windows = F.transform(F.slice(hashes, F.lit(1), F.greatest(count, F.lit(0))), lambda h, i: F.xxhash64(
            h, *[F.get(hashes, i + k) for k in range(1, REPEAT_WINDOW)]))
        return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))

    return F.when(count > 1, _let(F.transform(words, lambda w: F.xxhash64(w)), from_hashes)).otherwise(0)


def with_signals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts in ``SIGNALS`` as columns; a NULL or empty text counts 0 of each.

    Words are runs without blanks, tabs or line breaks. Lines count if they hold a word.
    Columns of ``docs`` that carry a signal's name are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, WORD_BREAKS), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = _let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        F.size(F.array_distinct(w)).alias("n_distinct_words"), _repeated_words(w).alias("n_repeat_words")))
    laid_out = _let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        F.size(F.filter(x, lambda y: y.rlike(r"[.!?\"')\]][\x20\x09-\x0D]*$"))).alias("n_ended_lines")))
    return (docs.withColumns({"_words": counted, "_lines": laid_out})
            .withColumns({
                **{n: F.col(f"_words.{n}").cast("bigint")
                   for n in ("n_words", "word_chars", "n_distinct_words", "n_repeat_words")},
                **{n: F.col(f"_lines.{n}").cast("bigint") for n in ("n_lines", "n_dup_lines", "n_ended_lines")},
                "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
                "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("bigint"),
                "n_exclamations": F.regexp_count(text, F.lit("!")).cast("bigint")})
            .drop("_words", "_lines"))


def _vote(bad: Column, good: Column | None = None) -> Column:
    return F.when(bad, -1).when(good if good is not None else F.lit(False), 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules over the signal columns: 1 votes good, -1 votes bad, 0 abstains.

    Most rules know one defect and have nothing to say about a text without it.
    """
    def share(n: str, of: str) -> Column:
        return F.when(F.col(of) > 0, F.col(n) / F.col(of))

    ended, length = share("n_ended_lines", "n_lines"), share("word_chars", "n_words")
    variety = F.when(F.col("n_words") >= 50, share("n_distinct_words", "n_words"))
    return {
        "symbols": _vote(share("n_symbols", "n_words") > 0.1),
        "shouting": _vote(share("n_exclamations", "n_words") > 0.2),
        "capitals": _vote(share("n_capitals", "word_chars") > 0.4),
        "repeated_phrases": _vote(share("n_repeat_words", "n_words") > 0.2),
        "repeated_lines": _vote(share("n_dup_lines", "n_lines") > 0.3),
        "odd_word_length": _vote((length < 2) | (length > 12)),
        "whole_sentences": _vote(ended < 0.2, ended > 0.8),
        "varied_words": _vote(variety < 0.15, variety > 0.4),
    }


# What a bad document suffers from, and the rules that notice it.
DEFECTS = {
    "symbols": ("symbols",),
    "shouting": ("shouting", "capitals"),
    "repetition": ("repeated_phrases", "repeated_lines", "varied_words"),
    "fragments": ("odd_word_length", "whole_sentences"),
}


@dataclass(frozen=True)
class VoteModel:
    """For good documents and each defect: its share, and how often each rule casts each vote."""

    shares: dict[str, float]
    votes: dict[str, dict[str, dict[int, float]]]

    def posterior(self, pattern: tuple[int, ...]) -> float:
        """Probability that a document with these votes, in order of the rules, is good."""
        weight = {k: self.shares[k] * math.prod(rule[v] for rule, v in zip(self.votes[k].values(), pattern))
                  for k in self.shares}
        return weight["good"] / sum(weight.values())


def fit_votes(patterns: dict[tuple[int, ...], int], rules: list[str], steps: int = 50) -> VoteModel:
    """Estimate by expectation-maximisation how each rule votes on good documents and on each defect.

    ``patterns`` counts the documents per combination of votes. At the start a document is good
    unless a rule objects, and then it has the defect that the rule knows. What the rules are
    expected to do weighs as much as a quarter of the documents, so that a rule that objects
    alone is still believed, and a rule that never votes, or an empty table, stays defined.
    """
    kinds = ["good", *DEFECTS]
    belongs: dict[tuple[int, ...], dict[str, float]] = {}
    for pattern in patterns:
        objects = {r for r, v in zip(rules, pattern) if v < 0}
        weight = {k: 0.02 + len(objects.intersection(known)) for k, known in DEFECTS.items()}
        weight["good"] = 0.05 if objects else 4.0
        belongs[pattern] = {k: w / sum(weight.values()) for k, w in weight.items()}
    shares, votes = {}, {}
    for _ in range(steps):
        for kind in kinds:
            size = sum(belongs[p][kind] * n for p, n in patterns.items())
            shares[kind] = (size + 1) / (sum(patterns.values()) + len(kinds))
            votes[kind], belief = {}, 1 + size / 4
            for i, rule in enumerate(rules):
                bad = 0.002 if kind == "good" else 0.6 if rule in DEFECTS[kind] else 0.05
                start = {-1: bad, 0: (1 - bad) / 2, 1: (1 - bad) / 2}
                votes[kind][rule] = {v: (sum(belongs[p][kind] * n for p, n in patterns.items() if p[i] == v)
                                         + start[v] * belief) / (size + belief) for v in start}
        for pattern in patterns:
            weight = {k: shares[k] * math.prod(votes[k][r][v] for r, v in zip(rules, pattern)) for k in kinds}
            belongs[pattern] = {k: w / sum(weight.values()) for k, w in weight.items()}
    return VoteModel(shares, votes)


def judge_quality(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` with the signals, ``base_failed``, ``quality`` (posterior) and ``kept``.

    Texts under ten words, or with over a fifth of their words in repeated five-word
    windows, fail outright; the others are kept when their posterior reaches
    ``threshold``. NULL and empty texts fail. Every row stays, repeated ones included.
    """
    rules = rule_votes()
    votes = F.array(*rules.values())
    measured = stored(with_signals(docs, text_col), "quality-signals").withColumn("_votes", votes)
    # At most 3 to the power of the number of rules, however many documents vote.
    patterns = {tuple(r["_votes"]): r["count"] for r in measured.groupBy("_votes").count().collect()}
    model = fit_votes(patterns, list(rules))
    verdicts = small_table(docs.sparkSession, [(p, model.posterior(p)) for p in patterns],
                           {"_votes": "array<int>", "quality": "double"})
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (measured.drop("quality").join(F.broadcast(verdicts), "_votes").drop("_votes").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))
