"""Preference pairs as training text: one shared prompt and two masked completions.

The chosen and the rejected conversation of a pair usually begin alike. Their
longest common prefix of turns is rendered once as the prompt; what follows is rendered
as two completions, each with the character spans of the assistant's turns. Only
those are trained on; the rest is masked.

A conversation of many turns is rendered in pieces of ``PIECE_TURNS`` turn numbers, so that no
task holds a whole long one. The pieces of a pair, joined in order, are its texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_TURNS = 512


def render(turns: Column, opening: str = "<|{role}|>\n", closing: str = "<|end|>\n") -> Column:
    """The text of an array of turns: each between an opening with its role and a closing."""
    before, after = opening.split("{role}")
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(before), t["role"], F.lit(after), t["text"], F.lit(closing))), "")


def trained_spans(turns: Column, trained_role: str = "assistant", opening: str = "<|{role}|>\n", closing: str = "<|end|>\n") -> Column:
    """Start and end (exclusive), in characters of the rendered text, of what the trained role wrote.

    A span includes the closing, so that a model learns to end its turn.
    """
    fixed = len(opening) - len("{role}")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans"))

    def step(done: Column, t: Column) -> Column:
        begin = done["at"] + fixed + F.char_length(t["role"])
        end = begin + F.char_length(t["text"]) + len(closing)
        span = F.array(F.struct(begin.cast("bigint").alias("start"), end.cast("bigint").alias("end")))
        spans = F.when(t["role"] == trained_role, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.cast("bigint").alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda done: done["spans"])


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Rows of ``pair_id``, ``side`` (chosen or rejected), ``turn``, ``role``, ``text`` as training text.

    Returns ``pair_id``, ``piece`` (turn number over ``PIECE_TURNS``; -1 without one), ``prompt``, ``chosen``, ``rejected``, and ``chosen_spans`` and
    ``rejected_spans``, the trained characters of the completions in this piece.

    Turns are ordered by number; a null number comes first. Repeated rows count once, and different
    rows with one number stay, ordered by role and text. Null roles and texts
    count as empty. Where both sides are equal, all is prompt; a pair with one side only has no prompt.
    Rows with a null pair or another side are left out. Other columns are ignored.
    """
    number = F.coalesce(F.col("turn").cast("bigint"), F.lit(-(1 << 62)))
    said = F.struct(number.alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.where(F.col("pair_id").isNotNull() & F.col("side").isin("chosen", "rejected")).select("pair_id", "side", said.alias("said"))

    def side(name: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("side") == name, F.col("said")))).alias(name)

    block = F.when(F.col("said.turn") < 0, F.lit(-1).cast("bigint")).otherwise(F.floor(F.col("said.turn") / PIECE_TURNS))
    pieces = rows.groupBy("pair_id", block.alias("block")).agg(side("chosen"), side("rejected"))
    # The first turn number whose rows differ; null if the piece is the same on both sides.
    sides = F.array_union(F.array_except("chosen", "rejected"), F.array_except("rejected", "chosen"))
    pieces = pieces.withColumn("parting", F.array_min(F.transform(sides, lambda t: t["turn"])))
    starts = pieces.groupBy("pair_id").agg(F.min("parting").alias("parted"))
    joined = pieces.drop("parting").join(starts, "pair_id")
    later = F.coalesce("parted", F.lit((1 << 63) - 1))
    completion = {s: F.filter(s, lambda t: t["turn"] >= later) for s in ("chosen", "rejected")}
    return joined.select(
        "pair_id",
        F.col("block").alias("piece"),
        render(F.filter("chosen", lambda t: t["turn"] < later)).alias("prompt"),
        *[render(turns).alias(s) for s, turns in completion.items()],
        *[trained_spans(turns, trained_role).alias(f"{s}_spans") for s, turns in completion.items()],
    )
