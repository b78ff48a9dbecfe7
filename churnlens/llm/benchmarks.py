"""Benchmark items inside documents, also with other numbers, names and units.

Texts are reduced to templates: numbers, names and units become typed placeholders. Windows of
template words that a document shares with an item are lined up, and the values in the slots are
compared. A question asked again with new values replaces each old value by one new value
throughout; a text that only happens to have the same form does not.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.sizing import broadcast_if_small
from churnlens.llm.tables import stored

WINDOW = 10
# Share of an item's words that a document must hold in one place, inside windows that match.
MIN_SHARE = 0.5
# Items with fewer plain words, such as "12" or "Yes", stand in any text by chance.
MIN_PLAIN_WORDS = 5
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons "
         "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks "
         "month months year years cent cents dollar dollars euro euros percent degrees").split()
TOKEN = r"[0-9]+(?:[.,:/][0-9]+)*|[\p{L}\p{M}]+|[.!?]"
NUMBER, NAME, UNIT = "#", "*", "@"


def _once(value: Column, build: Callable[[Column], Column]) -> Column:
    """``build`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), build), F.lit(0))


def _typed(tokens: Column) -> Column:
    """(word, value) per token: placeholders keep their value, other words are lower-cased.

    Capitals count as a name unless they start a sentence. Sentence ends are dropped.
    """
    def one(token: Column, i: Column) -> Column:
        last = F.get(tokens, F.greatest(i - 1, F.lit(0)))
        number = (token >= "0") & (token < ":")
        name = (F.lower(token) != token) & (i > 0) & ~last.isin(".", "!", "?")
        unit = (i > 0) & (last >= "0") & (last < ":") & F.lower(token).isin(UNITS)
        return F.when(number, NUMBER).when(unit, UNIT).when(name, NAME).otherwise(F.lower(token))

    return F.filter(F.transform(tokens, lambda t, i: F.struct(one(t, i).alias("word"), F.lower(t).alias("value"))),
                    lambda x: ~x["word"].isin(".", "!", "?"))


def template(text: str) -> Column:
    """The template words of a text with their values, as an array."""
    tokens = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(TOKEN), F.lit(0))
    return F.get(F.transform(F.array(tokens), _typed), F.lit(0))


def _windows(words: Column, sizes: Sequence[int]) -> Column:
    """For each size, in rising order, the hashes of all windows of so many template words.

    Hashes of 1, 2, 4, ... words are built from each other, and a window joins the two runs that cover it,
    so all sizes share the work. An array shorter than a window has none of it.
    """
    def joined(runs: Column, step: int) -> Column:
        return F.transform(F.slice(runs, F.lit(1), F.greatest(F.size(runs) - step, F.lit(0))),
                           lambda h, i: F.xxhash64(h, F.get(runs, i + step), F.lit(step)))

    def longer(runs: Column, length: int, wanted: list[int]) -> Column:
        windows = F.array(*[joined(runs, n - length) for n in wanted if n <= 2 * length]).cast("array<array<bigint>>")
        rest = [n for n in wanted if n > 2 * length]
        return F.concat(windows, _once(joined(runs, length), lambda x: longer(x, 2 * length, rest))) if rest else windows

    return _once(F.transform(words, lambda x: F.xxhash64(x["word"])), lambda codes: longer(codes, 1, sorted(sizes)))


def _plain_words(words: Column) -> Column:
    """How many template words are no placeholders."""
    return F.size(F.filter(words, lambda x: ~x["word"].isin(NUMBER, NAME, UNIT)))


def items_too_short(items: DataFrame, item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The items that ``benchmark_matches`` cannot look for, with their number of plain words."""
    return (items.withColumn("plain_words", _plain_words(template(item_text_col)))
            .where((F.col("plain_words") < MIN_PLAIN_WORDS) | F.col(item_col).isNull()))


def benchmark_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                      min_share: float = MIN_SHARE) -> DataFrame:
    """(``doc_id``, ``item_id``, ``share``, ``changed``) for each item found in a document.

    ``share`` is the part of the item's words found in one place, at least ``min_share``, and
    ``changed`` the number of slots with another value. Slots must agree: one value of the item is always
    replaced by the same value. Words may be replaced, left out or put in between, as long as the
    parts of the item move by less than a quarter of its length. Items of up to ``window`` words match as a
    whole; those of less than two windows are sought in half windows and may miss one of these. Items of fewer than
    ``MIN_PLAIN_WORDS`` plain words are not sought; ``items_too_short`` lists them. Texts
    that are NULL or have no words match nothing, and rows without an id are not reported.
    """
    asked = stored(items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item_id"), template(item_text_col).alias("words"))
                   .where(_plain_words(F.col("words")) >= MIN_PLAIN_WORDS).withColumn("item", F.monotonically_increasing_id()), "benchmark-templates")
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    length = F.size("words")
    size = F.when(length >= 2 * window, window).when(length > window, window // 2).otherwise(length)
    sizes, item = sorted(r[0] for r in asked.select(size).distinct().collect()), Window.partitionBy("item")
    if not sizes:
        return docs.sparkSession.createDataFrame([], f"doc_id {dict(docs.dtypes)[id_col]}, "
                                                 f"item_id {dict(items.dtypes)[item_col]}, share double, changed bigint")
    # A window that recurs in its item counts once, so a monotonous text costs no pairs of places.
    own = F.get(_windows(F.col("words"), sizes), F.array_position(F.array(*map(F.lit, sizes)), F.col("size")).cast("int") - 1)
    known = (asked.withColumn("size", size).select("item", "size", F.posexplode(own).alias("item_at", "hash"))
             .groupBy("item", "size", "hash").agg(F.min("item_at").alias("item_at"))
             .withColumn("n", F.least("size", F.lead("item_at").over(item.orderBy("item_at")) - F.col("item_at")))
             .withColumn("total", F.sum("n").over(item)).drop("n"))
    found = (texts.select("doc_id", F.explode(_windows(template("text"), sizes)).alias("hashes"))
             .select("doc_id", F.posexplode("hashes").alias("at", "hash")).join(broadcast_if_small(known), "hash")
             .select("doc_id", "item", (F.col("at") - F.col("item_at")).alias("shift"), "item_at", "total", "size"))
    # A word put in or left out moves the rest of the item. So besides each shift alone, all shifts of a band
    # count together. Bands overlap by half and are half an item wide, too narrow for two copies in a row.
    band = F.floor(F.col("shift") / F.greatest(F.floor(F.col("total") / 4), F.lit(1)))
    alone, first, second = (F.struct(F.lit(joint).alias("joint"), at.cast("bigint").alias("at"))
                            for joint, at in ((False, F.col("shift")), (True, band - 1), (True, band)))
    regions = (found.groupBy("doc_id", "item", "shift", "total", "size").agg(F.collect_set("item_at").alias("starts"))
               .withColumn("region", F.explode(F.array(alone, first, second)))
               .groupBy("doc_id", "item", "region", "total", "size").agg(
                   F.collect_list(F.struct("shift", "starts")).alias("lines"),
                   F.max_by("shift", F.struct(F.size("starts"), -F.col("shift"))).alias("main"))
               .where(~F.col("region.joint") | (F.size("lines") > 1)))
    # A window found at several shifts of a band counts at the one nearest to the band's fullest.
    hits = F.array_sort(F.flatten(F.transform("lines", lambda x: F.transform(x["starts"], lambda at: F.struct(
        at.alias("item_at"), F.abs(x["shift"] - F.col("main")).alias("off"), x["shift"].alias("shift"))))))
    hits = _once(hits, lambda x: F.filter(x, lambda hit, i: (i == 0) | (hit["item_at"] != F.get(x, i - 1)["item_at"])))
    parts = _once(hits, lambda x: F.transform(x, lambda hit, i: F.struct(
        hit["item_at"].alias("item_at"), hit["shift"].alias("shift"),
        F.least(F.col("size"), F.get(x, i + 1)["item_at"] - hit["item_at"]).alias("n"))))
    covered = F.aggregate("parts", F.lit(0), lambda n, part: n + part["n"])
    places = stored(regions.withColumn("parts", parts).withColumn("covered", covered)
                    .where((F.col("covered") >= min_share * F.col("total"))
                           & ((F.col("size") >= window) | (F.col("covered") >= F.col("total") - F.col("size"))))
                    .groupBy("doc_id", "item").agg(F.collect_list(F.struct(
                        (F.col("covered") / F.col("total")).alias("share"), "parts")).alias("places")), "benchmark-places")
    held = texts.join(broadcast_if_small(places.select("doc_id").distinct()), "doc_id", "left_semi").select(
        "doc_id", template("text").alias("here"))

    def judged(place: Column) -> Column:
        """(share, -changed) of a place whose slots agree, else NULL."""
        pairs = F.flatten(F.transform(place["parts"], lambda part: F.transform(
            F.sequence(part["item_at"], part["item_at"] + part["n"] - 1), lambda i: F.struct(
                F.get("words", i).alias("asked"), F.get("here", i + part["shift"]).alias("here")))))
        return _once(F.filter(pairs, lambda x: x["asked"]["word"].isin(NUMBER, NAME, UNIT)), lambda slots: F.when(
            F.size(F.array_distinct(F.transform(slots, lambda x: x["asked"]))) == F.size(F.array_distinct(slots)),
            F.struct(place["share"].alias("share"), (-F.size(F.filter(
                slots, lambda x: x["asked"]["value"] != x["here"]["value"]))).alias("same"))))

    # All places of an item are checked beside one copy of the document; the best that passes counts.
    best = F.array_max(F.transform("places", judged))
    return (places.join(broadcast_if_small(asked), "item").join(held, "doc_id").select("doc_id", "item_id", best.alias("best"))
            .where("best is not null").groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
            .select("doc_id", "item_id", "best.share", (-F.col("best.same")).cast("bigint").alias("changed")))
