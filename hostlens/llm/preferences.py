"""Preference pairs as one prompt and two completions.

Two conversations that begin alike differ from some turn on.  What they share is
rendered once, as the prompt; the rest of each is its completion, with the places
of the assistant's words, the only ones to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"


def plain(text: Column) -> Column:
    """``text`` without anything that reads as a mark: ``<|`` gets a backslash in its
    middle, and one more if it has any, so that taking one away gives the text back."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def rendered(turns: Column) -> Column:
    """Turns as text: each has its role, its words and an end mark."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>\n"))), "")


def learned(turns: Column) -> Column:
    """Start and end, in characters of the rendered turns, of what the assistant
    says with its end mark."""
    head = lambda t: F.length(t["role"]) + 5
    body = lambda t: F.length(t["text"]) + 7
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        span = F.struct((state["at"] + head(t)).alias("start"), (state["at"] + head(t) + body(t)).alias("end"))
        spans = F.when(t["role"] == ASSISTANT, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + head(t) + body(t) + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_pairs(pairs: DataFrame) -> DataFrame:
    """Adds ``prompt``, ``chosen_text``, ``chosen_spans``, ``rejected_text`` and
    ``rejected_spans`` to ``pairs`` in place of ``chosen`` and ``rejected``
    (arrays of ``role`` and ``text``); columns of these names give way.

    Turns are alike if role and text are equal.  A null conversation is empty, a
    null turn, role or text is an empty one.  Marks inside a role or text are escaped,
    so that no text can pass for a turn.  Equal conversations are all prompt, with
    empty completions; without a common turn the prompt is empty."""
    whole = lambda c: F.transform(F.coalesce(c, F.array().cast("array<struct<role:string,text:string>>")), lambda t: F.struct(plain(t["role"]).alias("role"), plain(t["text"]).alias("text")))
    names = ["prompt", "chosen_text", "chosen_spans", "rejected_text", "rejected_spans"]
    rest = [c for c in pairs.columns if c not in ("chosen", "rejected", *names)]
    turns = pairs.select(*[F.col(f"`{c}`") for c in rest], whole(F.col("chosen")).alias("chosen"), whole(F.col("rejected")).alias("rejected"))
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int")
    after = lambda c: F.slice(c, shared + 1, F.greatest(F.size(c), F.lit(0)))
    return turns.select(
        *[F.col(f"`{c}`") for c in rest],
        rendered(F.slice("chosen", 1, shared)).alias("prompt"),
        rendered(after("chosen")).alias("chosen_text"),
        learned(after("chosen")).alias("chosen_spans"),
        rendered(after("rejected")).alias("rejected_text"),
        learned(after("rejected")).alias("rejected_spans"),
    )
