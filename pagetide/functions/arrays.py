"""Folding over long arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression named inside a lambda is otherwise evaluated again for every
    array element.
    """
    return F.transform(F.array(value), body)[0]


def fold_entries(items: Column, start: Column,
                 step: Callable[[Column, Column], tuple[Column, Column]],
                 entry_type: str) -> Column:
    """Go through an array and gather entries on the way.

    ``step(carry, item)`` gives the next carry and an array of entries; all
    entries are returned as one array.  A growing array is copied whenever it
    grows, so entries gather within short blocks and are joined at the end.  With
    blocks as long as the cube root of twice the number of items, the copies
    within blocks and those of the list of blocks cost the same.  Entries should be
    small, as Spark copies them in full.
    """
    none = F.array().cast(f"array<{entry_type}>")

    def block_state(carry: Column, found: Column) -> Column:
        return F.struct(carry.alias("carry"), found.alias("found"))

    def fold(work: Column) -> Column:
        all_items, length = work["items"], work["length"]

        def add(state: Column, place: Column) -> Column:
            carry, entries = step(state["carry"], F.get(all_items, place))
            return block_state(carry, F.concat(state["found"], entries))

        def add_block(blocks: Column, number: Column) -> Column:
            # Slicing the items would go through all of them for every block.
            places = F.sequence(number * length,
                                F.least((number + 1) * length, F.size(all_items)) - 1)
            carry = F.get(blocks, F.size(blocks) - 1)["carry"]
            return F.concat(blocks, F.array(F.aggregate(places, block_state(carry, none), add)))

        last = F.floor((F.size(all_items) - 1) / length).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last), F.array(block_state(start, none)), add_block,
                           lambda blocks: F.flatten(blocks["found"]))

    length = F.greatest(F.lit(8), F.cbrt(2 * F.size(items))).cast("int")
    return with_value(F.struct(items.alias("items"), length.alias("length")),
                      lambda work: F.when(F.size(work["items"]) > 0, fold(work)).otherwise(none))
