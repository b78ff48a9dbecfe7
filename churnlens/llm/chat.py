"""Chat transcripts as training examples: every assistant turn learns from all turns before it.

An example is one reply with the whole conversation so far as context, and only the reply is
trained on. Examples are written out in full, so a conversation of n turns takes up to n * n / 2
turns of text.

Turns look like ``<|role|>text<|end|>``. Inside roles and texts the bar is escaped, so that
no text can open or close a turn, and ``unescaped`` gives back the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>"


def escaped(text: Column) -> Column:
    r"""The text without any bar: a backslash becomes ``\\`` and a bar ``\p``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\p"))


def unescaped(text: str) -> str:
    return "\\".join(part.replace("\\p", "|") for part in text.split("\\\\"))


def prefix_target_examples(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per reply: ``context``, all that comes before it, and ``target``, the text trained on.

    ``piece`` is the turn's number in its conversation, from 0. Turns after the last reply teach
    nothing, but are kept: the last of them has a row with the whole conversation as context and
    ``target`` NULL. ``ends`` marks the row that completes a conversation. Turns sort by
    number, then role and text, NULL first. NULL roles and texts are empty; repeated rows are repeated turns.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = conversations.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                                 role.alias("role"), text.alias("text"))
    formatted = turns.withColumns({"opening": F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("|>")),
                                   "body": escaped(F.col("text"))})
    so_far = F.collect_list(F.concat("opening", "body", F.lit(END))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = formatted.select(
        "conv_id", (F.row_number().over(order) - 1).alias("piece"), so_far.alias("before"), "opening", "body",
        (F.col("role") == "assistant").alias("reply"), F.lead(F.lit(True)).over(order).isNull().alias("ends"))
    rest = F.when(~F.col("reply"), F.concat("body", F.lit(END))).otherwise("")
    return placed.where("reply or ends").select(
        "conv_id", "piece", F.concat(F.array_join("before", ""), "opening", rest).alias("context"),
        F.when(F.col("reply"), F.col("body")).alias("target"), "ends")


def written_out(examples: DataFrame) -> DataFrame:
    """(``conv_id``, ``piece``, ``context``, ``target``) of the examples that have something to learn."""
    return examples.where("target is not null").select("conv_id", "piece", "context", "target")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's targets in order, and its turns from the row that completes it."""
    at: object = ()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    for batch in batches:
        rows = []
        for conv, target, length, whole in zip(*(c.to_pylist() for c in batch.columns)):
            if conv != at:
                at, trained, chars, loss = conv, 0, 0, hashlib.sha256()
            chars += length
            if target is not None:
                reply = unescaped(target)
                loss.update(reply.encode())
                trained += len(reply)
            if whole is not None:
                turns, every = whole.split(END)[:-1], hashlib.sha256()
                for turn in turns:
                    role, text = turn[2:].split("|>", 1)
                    every.update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
                rows.append((conv, len(turns), every.hexdigest(), trained, loss.hexdigest(), chars))
        kinds = [batch.column(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*rows), kinds)], names)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples say when read back: counts and SHA-256 digests.

    Only targets and the one text that holds the whole conversation move, not every context.
    """
    kind = examples.schema["conv_id"].dataType.simpleString()
    whole = F.concat("context", F.when(F.col("target").isNull(), "").otherwise(F.concat("target", F.lit(END))))
    length = F.length("context") + F.coalesce(F.length("target"), F.lit(0))
    return (examples.select("conv_id", "piece", "target", length.alias("chars"), F.when(F.col("ends"), whole).alias("whole"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "piece").select("conv_id", "target", "chars", "whole")
            .mapInArrow(_digests, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                        "loss_sha256 string, formatted_chars bigint"))
