"""Column expressions for item names and item arrays. Items are opaque strings, compared by code point."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_repeat,
    arrays_zip,
    coalesce,
    expr,
    lit,
    regexp_extract,
    size,
    sort_array,
    when,
)

# The recommender accepts item names made of this prefix followed by a numeric ID up to this maximum.
ITEM_PREFIX = "item"
MAX_ITEM_ID = 999


def no_items() -> Column:
    """Return an empty item array."""
    return array().cast("array<string>")


def non_null_items(items: Column | str = "items") -> Column:
    """Drop null items, preserving order and duplicates. A null array is treated as empty."""
    return coalesce(array_compact(items), no_items())


def distinct_items(items: Column | str = "items") -> Column:
    """Return the distinct non-null items of any type, in first-occurrence order. A null array is treated as empty."""
    return coalesce(array_except(items, array(lit(None))), array())


def array_length(items: Column | str = "items") -> Column:
    """Return the length of an array as a 64-bit integer."""
    return size(items).cast("long")


def has_duplicates(items: Column | str = "items") -> Column:
    """Check whether an array contains duplicate elements."""
    return size(array_distinct(items)) < size(items)


def item_frequencies(items: str = "items") -> Column:
    """Count each distinct non-null item, returning an ``array<struct<item, n>>`` sorted ascending by item.

    Most arrays have no duplicates or nulls and take a fast path that avoids higher-order functions, which Spark
    evaluates without codegen.
    """
    ones = array_repeat(lit(1).cast("long"), size(items))
    unit_counts = arrays_zip(sort_array(items).alias("item"), ones.alias("n"))
    return when(size(distinct_items(items)) == size(items), unit_counts).otherwise(
        _run_length_encode(items)
    )


def _run_length_encode(items: str) -> Column:
    """Compute ``item_frequencies`` for any array by sorting and run-length encoding it.

    Run boundaries are the positions where the sorted value changes. Nulls sort first and match the null returned
    by an out-of-bounds lookup, so they never start a run. The single-element arrays bind intermediate values so
    that each is evaluated only once.
    """
    return expr(f"""
        transform(array(sort_array(`{items}`)), ordered ->
            transform(
                array(filter(sequence(0, size(ordered)), i -> NOT get(ordered, i) <=> get(ordered, i - 1))),
                edges -> transform(
                    slice(edges, 2, size(edges)),
                    (edge, run) -> struct(ordered[edge - 1] AS item, bigint(edge - edges[run]) AS n))
            )[0]
        )[0]""")


def is_valid_item(
    item: Column | str, prefix: str = ITEM_PREFIX, max_id: int = MAX_ITEM_ID
) -> Column:
    """Check whether the name is exactly ``prefix`` plus ASCII digits in the range 0 to ``max_id``. Never null."""
    digits = regexp_extract(item, rf"\A{re.escape(prefix)}([0-9]+)\z", 1)
    return coalesce(digits.try_cast("long") <= max_id, lit(False))


def require_valid_item(
    item: str, prefix: str = ITEM_PREFIX, max_id: int = MAX_ITEM_ID
) -> None:
    """Validate a job argument against the ``is_valid_item`` rule before any data is read."""
    match = re.fullmatch(rf"{re.escape(prefix)}0*([0-9]{{1,19}})", item)
    if not match or int(match[1]) > max_id:
        raise ValueError(
            f"{item!r} is not an item name: expected {prefix}0 to {prefix}{max_id}"
        )
