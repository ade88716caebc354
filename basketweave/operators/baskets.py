"""Build baskets from text lines and order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from basketweave.functions.items import non_null_items, distinct_items, array_length
from basketweave.functions.lines import drop_id_field, split_basket_fields, join_items
from basketweave.functions.nulls import all_not_null
from basketweave.functions.reuse import evaluate_once
from basketweave.operators.skew import lookup


def parse_baskets(lines: DataFrame, col: str = "line_text") -> DataFrame:
    """Parse each text line into ``basket_id`` and ``items`` columns. Lines with the same id are not merged."""
    fields = F.col("_fields")
    return (
        lines.withColumn("_fields", evaluate_once(split_basket_fields(col)))
        .withColumns({"basket_id": fields[0], "items": drop_id_field(fields)})
        .drop("_fields")
    )


def filter_baskets(baskets: DataFrame, min_items: int = 2) -> DataFrame:
    """Return baskets with at least ``min_items`` non-null items, counting duplicates."""
    return baskets.filter(size(non_null_items()) >= min_items)


def to_baskets(
    order_lines: DataFrame, basket_col: str, item_col: str, entry_col: str | None = None
) -> DataFrame:
    """Group order lines into ``basket_id, items``, sorting the items and keeping repeated ones.

    Lines with a null basket or item are dropped. If ``entry_col`` is given, lines with the same basket, item
    and entry are deduplicated.
    """
    if entry_col is None:
        items = collect_list(item_col)
    else:
        items = collect_set(struct(item_col, entry_col))[item_col]
    valid_lines = order_lines.filter(all_not_null(basket_col, item_col))
    return valid_lines.groupBy(F.col(basket_col).alias("basket_id")).agg(
        sort_array(items).alias("items")
    )


def group_into_baskets(entries: DataFrame) -> DataFrame:
    """Group order entries into ``basket_id, items``, with the distinct items of each ``order_id``.

    Items are deduplicated map-side, so an order's shuffle size depends on its distinct items, not its row count.
    """
    valid_entries = entries.filter(all_not_null("order_id", "item"))
    return valid_entries.groupBy(F.col("order_id").alias("basket_id")).agg(
        collect_set("item").alias("items")
    )


def explode_distinct_items(baskets: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per basket and distinct item, with ``keep_cols`` and ``item``."""
    return baskets.select(*keep_cols, explode(distinct_items()).alias("item"))


def item_support(baskets: DataFrame, *per: str) -> DataFrame:
    """Count the baskets containing each item as ``item, support``, grouped by the ``per`` columns."""
    return (
        explode_distinct_items(baskets, *per)
        .groupBy(*per, "item")
        .agg(count("*").alias("support"))
    )


def filter_basket_items(baskets: DataFrame, allowed_items: DataFrame) -> DataFrame:
    """Restrict each basket to its sorted, distinct items in ``allowed_items``. ``basket_id`` must be unique."""
    matched_items = lookup(
        explode_distinct_items(baskets, "basket_id"), allowed_items, "item", "left_semi"
    )
    return matched_items.groupBy("basket_id").agg(
        sort_array(collect_list("item")).alias("items")
    )


def basket_fingerprint(condition: Column | None = None) -> Column:
    """Return a checksum aggregate over the baskets matching ``condition`` (all baskets by default).

    The checksum changes when a matching basket is inserted, updated or deleted.
    """
    row_hash = xxhash64("basket_id", "items").cast("decimal(38, 0)")
    row_hash = row_hash if condition is None else when(condition, row_hash)
    return concat_ws(":", count(row_hash), F.sum(row_hash))


def flatten_baskets(baskets: DataFrame, *keep_cols: str) -> DataFrame:
    """Flatten baskets for reporting into ``keep_cols``, ``n_items``, and ``items`` as a string."""
    return baskets.select(
        *keep_cols,
        array_length(non_null_items()).alias("n_items"),
        join_items(non_null_items()).alias("items"),
    )
