"""Positions of pattern matches, found with Spark's own string functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.functions.arrays import fold_entries, with_value

SPAN_TYPE = "struct<kind:string,start:int,end:int,value:string>"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN_TYPE}>")


def match_spans(text: Column, pattern: str | Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of a pattern as an array of spans.

    ``start`` and ``end`` (exclusive) count code points.  A null or empty text
    has no spans.

    Splitting at the pattern gives the text between the matches, so positions
    are running sums of lengths.
    """
    def place(values: Column) -> Column:
        lengths = F.zip_with(F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)),
                             F.transform(values, lambda value: F.length(value)),
                             lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

        def add(at: Column, part: Column) -> tuple[Column, Column]:
            start = at + F.coalesce(part["gap"], F.lit(0))
            return start + F.coalesce(part["value"], F.lit(0)), F.array(start)

        # Spark copies what it gathers at every step: numbers alone are cheap.
        starts = fold_entries(lengths, F.lit(0), add, "int")
        return F.zip_with(F.slice(starts, F.lit(1), F.size(values)), values,
                          lambda start, value: F.struct(
                              F.lit(kind).alias("kind"), start.alias("start"),
                              (start + F.length(value)).alias("end"), value.alias("value")))

    found = with_value(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(no_spans())


def replace_spans(text: Column, places: Column,
                  stand_in: Callable[[Column, Column], Column]) -> Column:
    """The text with other text in place of each span.

    ``places`` are structs with ``start`` and ``end``, in order of their start.
    Where spans overlap, each replaces what those before it have left.
    ``stand_in`` gives the replacement for a number of characters, and is told
    whether a new run of spans begins.
    """
    def add(at: Column, s: Column) -> tuple[Column, Column]:
        return F.greatest(at, s["end"]), F.array(at)

    def replace(at: Column, s: Column) -> Column:
        start, end = F.greatest(at, s["start"]), F.greatest(at, s["end"])
        return F.concat(F.substr(text, at + 1, start - at), stand_in(end - start, s["start"] >= at))

    bounds = F.transform(places, lambda s: F.struct(s["start"].alias("start"),
                                                    s["end"].alias("end")))
    parts = F.zip_with(fold_entries(bounds, F.lit(0), add, "int"), bounds, replace)
    last = F.array_max(bounds["end"])
    replaced = F.concat(F.array_join(parts, ""), F.substr(text, last + 1, F.length(text)))
    return F.when(F.size(places) > 0, replaced).otherwise(text)


def overlaps(span: Column, others: Column) -> Column:
    """Whether a span shares a character with any of an array of spans."""
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def digest(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
