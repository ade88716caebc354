"""Column expressions for parsing and formatting basket lines and count lines.

A basket line is ``id|item|item``, with no quoting or escaping. A count line is ``item_a item_b<TAB>count``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    rtrim,
    size,
    split,
    trim,
    try_element_at,
    when,
)

# Field delimiter for basket lines, whitespace characters for count lines, and the result file name prefix.
SEPARATOR = "|"
ASCII_WHITE_SPACE = " \t\n\v\f\r"
RESULT_FILE_PREFIX = "part-"


def split_fields(line: Column | str) -> Column:
    """Split a basket line into fields, including empty ones. There is always at least one field."""
    return split(line, "\\" + SEPARATOR)


def split_basket_fields(line: Column | str) -> Column:
    """Split a line for the counting jobs: drop trailing empty fields and preserve whitespace."""
    return split_fields(rtrim(line, lit(SEPARATOR)))


def split_audit_fields(line: Column | str) -> Column:
    """Split a line for the duplicate audit: trim the line and keep trailing empty fields."""
    return split_fields(trim(line, lit(ASCII_WHITE_SPACE)))


def drop_id_field(fields: Column) -> Column:
    """Drop the leading basket ID field."""
    return F.slice(fields, 2, size(fields))


def join_items(items: Column | str = "items") -> Column:
    """Join an item array into a string delimited by ``SEPARATOR``."""
    return array_join(items, SEPARATOR)


def format_basket_line(basket_id: Column, items: Column | str = "items") -> Column:
    """Format a basket as a line. Null items are omitted and a null ID is written as an empty string."""
    return concat_ws(SEPARATOR, coalesce(basket_id.cast("string"), lit("")), items)


def basket_line_error(basket_id: Column, items: Column) -> Column:
    """Return the reason the ID and non-null items cannot round-trip through a basket line, or null if they can."""
    has_separator = concat_ws("", basket_id.cast("string"), items).rlike(
        rf"[{SEPARATOR}\r\n]"
    )
    return when(has_separator, "separator").when(
        try_element_at(items, lit(-1)) == "", "empty_last"
    )


def is_unsafe_item(item: Column) -> Column:
    """Check whether an item is empty or contains whitespace, and so is not a single token in a count line."""
    return (item == "") | item.rlike(r"\s")


def has_unsafe_item(items: Column | str = "items") -> Column:
    """Check whether any item in an array satisfies ``is_unsafe_item``."""
    return array_contains(items, "") | array_join(items, "").rlike(r"\s")


def format_count_line(item_a: Column, item_b: Column, cnt: Column) -> Column:
    """Format a pair and its count as a line of a result file."""
    return concat(item_a, lit(" "), item_b, lit("\t"), cnt.cast("string"))


def tokens(line: Column | str) -> Column:
    """Split a line into non-empty tokens on ASCII whitespace."""
    return regexp_extract_all(line, lit(r"\S+"), 0)


def parse_count(token: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, returning null for any other input."""
    return when(token.rlike(r"\A[+-]?[0-9]+\z"), token.try_cast("long"))
