"""Positions of regular-expression matches as column expressions.

Positions count code points from 0, the end is exclusive. Patterns repeat possessively, so that
long runs of matching characters cost neither stack nor quadratic time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


@dataclass(frozen=True)
class Kind:
    """One kind of match: its pattern, and a test that a match has to pass."""

    name: str
    pattern: str
    passes: Callable[[Column], Column] = lambda value: F.lit(True)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def found_spans(text: Column, found: Column, kind: Kind, rank: int) -> Column:
    """The spans of `found`, all matches of kind.pattern in text, that pass the kind's test."""
    gaps = F.split(text, kind.pattern, -1)  # what stands before, between and after the matches

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.length(x["value"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), x["value"].alias("value")
        )
        spans = F.when(kind.passes(x["value"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda v, g: F.struct(v.alias("value"), F.length(g).alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    spans = F.aggregate(pairs, start, add, lambda state: state["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(SPAN))


def with_spans(df, kinds: list[Kind], name: str = "spans", text: str = "text"):
    """df with an array of the spans of all kinds, by start and then in the order of `kinds`."""
    found = df.withColumns(
        {f"_found_{k.name}": F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(k.pattern), F.lit(0)) for k in kinds}
    )
    each = [found_spans(F.col(text), F.col(f"_found_{k.name}"), k, rank) for rank, k in enumerate(kinds)]
    return found.withColumn(name, F.array_sort(F.concat(*each))).drop(*(f"_found_{k.name}" for k in kinds))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
