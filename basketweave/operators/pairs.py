"""Generate pairs of items that co-occur in a basket.

Pairs are generated from each basket's array rather than by a self-join, so popular items do not become hot keys.
Duplicate items are counted first, so a basket produces one row per distinct pair. Regular baskets are processed
without a shuffle unless a task's input would be too large. Long baskets are split into chunks of ``CHUNK_SIZE``
items, and separate tasks pair each chunk's items with the items that follow. Basket size is not capped.

Each function passes the basket's other columns through; unused columns are pruned from the scan. The optional
``is_long`` predicate identifies long baskets more cheaply than measuring ``items``, for example from the raw line
length or a partition column. It affects only partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    array_repeat,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from basketweave.cluster import (
    repartition_by_input_size,
    materialize,
    estimate_partition_count,
    repartition_evenly,
)
from basketweave.functions.items import distinct_items, item_frequencies
from basketweave.functions.nulls import all_not_null
from basketweave.functions.weights import POSITION_PAIR_WEIGHT
from basketweave.operators.skew import lookup

CHUNK_SIZE = 128
# Longer baskets generate over 500 pairs, so the cost of shuffling them is negligible by comparison.
LONG_BASKET_ITEMS = 32
LONG_LINE_BYTES = 320


def is_long_line(line: str = "line_text") -> Column:
    """Return an ``is_long`` predicate on the raw text, so each line is split only by the branch that pairs it."""
    return octet_length(line) > LONG_LINE_BYTES


def _split_into_chunks(
    baskets: DataFrame,
    elements: Column,
    is_long: Column | None = None,
    summed: bool = True,
) -> DataFrame:
    """Replicate each basket once per chunk of ``elements``, an array derived from ``items``.

    A chunk covers ``_width`` elements starting at ``_start``. A regular basket is a single chunk.
    """
    is_long = (
        size("items") > LONG_BASKET_ITEMS
        if is_long is None
        else is_long.eqNullSafe(True)
    )
    chunk_starts = explode(
        sequence(lit(1), greatest(size(elements), lit(1)), lit(CHUNK_SIZE))
    )
    regular_baskets = (
        repartition_by_input_size(baskets.filter(~is_long))
        if summed
        else baskets.filter(~is_long)
    )
    regular_chunks = regular_baskets.withColumns(
        {"_start": lit(1), "_width": size("items")}
    )
    long_chunks = repartition_evenly(
        baskets.filter(is_long).withColumn("_start", chunk_starts),
        estimate_partition_count(baskets),
    )
    return regular_chunks.unionByName(long_chunks.withColumn("_width", lit(CHUNK_SIZE)))


def explode_basket_items(baskets: DataFrame) -> DataFrame:
    """Explode baskets to one row per ``item``, keeping all columns. Long baskets are spread across tasks."""
    item = explode(F.slice("items", "_start", "_width"))
    return (
        _split_into_chunks(baskets, col("items"))
        .withColumn("item", item)
        .drop("_start", "_width")
    )


def expand_with_following_elements(
    baskets: DataFrame,
    elements: Column,
    build_columns: Callable[[Column, Column], list[Column]],
    is_long: Column | None = None,
    summed: bool = True,
) -> DataFrame:
    """Combine each of the ``elements`` with those that follow it, for baskets with at least two items.

    ``elements`` is ``items`` deduplicated and ordered consistently across baskets. The columns returned by
    ``build_columns(element, later)`` replace ``items``; one of them may be a generator. Regular baskets are
    repartitioned by input size only if ``summed`` is set, meaning the task that generates the rows also aggregates them.
    """
    passthrough_cols = [name for name in baskets.columns if name != "items"]
    return (
        _split_into_chunks(
            baskets.filter("size(items) >= 2"), elements, is_long, summed
        )
        .select(
            *passthrough_cols,
            "_width",
            F.slice(elements, col("_start"), size("items")).alias("_rest"),
        )
        .selectExpr("*", "posexplode(slice(_rest, 1, _width)) AS (_index, _element)")
        .select(
            *passthrough_cols,
            *build_columns(
                col("_element"), expr("slice(_rest, _index + 2, size(_rest))")
            ),
        )
    )


def item_pairs(baskets: DataFrame, is_long: Column | None = None) -> DataFrame:
    """Return one row per basket and pair of distinct items, with ``item_a < item_b``."""

    def build_pair_columns(item: Column, later: Column) -> list[Column]:
        return [item.alias("item_a"), explode(later).alias("item_b")]

    return expand_with_following_elements(
        baskets, sort_array(distinct_items()), build_pair_columns, is_long
    )


def tallied_pairs(baskets: DataFrame, is_long: Column | None = None) -> DataFrame:
    """Return ``item_pairs`` with ``m_a`` and ``m_b``, each item's occurrence count in the basket."""
    return expand_with_following_elements(
        baskets, item_frequencies(), _pair_count_columns, is_long
    )


def tallied_pairs_by_partition(
    baskets: DataFrame,
    first_partition: Column,
    n_basket_partitions: Column,
    n_partitions: int,
) -> DataFrame:
    """Generate ``tallied_pairs`` in their target partition (``lane``), shuffling baskets instead of pairs.

    Each basket is assigned ``n_basket_partitions`` of the ``n_partitions`` partitions, starting at ``first_partition``.
    The hash of a pair's smaller item selects one of them.
    """

    def get_partition_id(item: Column) -> Column:
        return col("_first_lane") + pmod(F.hash(item), col("_n_lanes"))

    passthrough_cols = [name for name in baskets.columns if name != "items"]
    return (
        baskets.filter("size(items) >= 2")
        .withColumns({"_first_lane": first_partition, "_n_lanes": n_basket_partitions})
        .withColumn(
            "lane", explode(array_distinct(transform("items", get_partition_id)))
        )
        .repartitionById(n_partitions, "lane")
        .withColumn("_tally", item_frequencies())
        .selectExpr(
            "*", "posexplode(slice(_tally, 1, size(_tally))) AS (_index, _entry)"
        )
        .filter(get_partition_id(col("_entry.item")) == col("lane"))
        .select(
            *passthrough_cols,
            "lane",
            *_pair_count_columns(
                col("_entry"), expr("slice(_tally, _index + 2, size(_tally))")
            ),
        )
    )


def line_pairs(lines: DataFrame, amount: Column | None = None) -> DataFrame:
    """Build ``tallied_pairs`` from order lines (``basket_id, item``), summing ``amount`` into ``m_a`` and ``m_b``.

    By default each line counts as one occurrence. Lines are aggregated per item before being collected into a
    basket, so memory use depends on the number of distinct items rather than the number of lines.
    """
    total = count("*") if amount is None else F.sum(amount)
    lines = repartition_by_input_size(
        lines.filter(all_not_null("basket_id", "item")), "basket_id", "item"
    )
    item_totals = lines.groupBy("basket_id", "item").agg(total.alias("n"))
    baskets = item_totals.groupBy("basket_id").agg(
        collect_list(struct("item", "n")).alias("items")
    )
    return expand_with_following_elements(
        baskets, sort_array("items"), _pair_count_columns
    )


def _pair_count_columns(entry: Column, later: Column) -> list[Column]:
    return [
        entry["item"].alias("item_a"),
        entry["n"].alias("m_a"),
        inline(later).alias("item_b", "m_b"),
    ]


def tallied_pairs_for_item(baskets: DataFrame, item: str) -> DataFrame:
    """Return the ``tallied_pairs`` that contain ``item``, in time linear in the size of the matching baskets."""
    occurrences = size("items") - size(array_remove("items", item))
    matching_baskets = baskets.filter(array_contains("items", item)).withColumn(
        "_asked", occurrences.cast("long")
    )
    return _build_pairs_for_item(
        matching_baskets.select(
            "*", inline(item_frequencies()).alias("_partner", "_n")
        ).drop("items"),
        item,
    )


def line_pairs_for_item(
    lines: DataFrame, item: str, is_item: Column | None = None
) -> DataFrame:
    """Return the ``line_pairs`` that contain ``item``, without collecting baskets into arrays.

    If ``item`` is derived from other columns, pass ``is_item`` as a predicate on those columns to allow pushdown.
    Matching baskets are materialized first, so the lines need no shuffle if there are few enough to broadcast.
    """
    is_item = col("item") == item if is_item is None else is_item
    target_counts = materialize(
        lines.filter(is_item).groupBy("basket_id").agg(count("*").alias("_asked"))
    )
    partner_lines = lookup(
        lines.select("basket_id", col("item").alias("_partner")),
        target_counts,
        "basket_id",
    )
    return _build_pairs_for_item(
        partner_lines.groupBy("basket_id", "_asked", "_partner").agg(
            count("*").alias("_n")
        ),
        item,
    )


def _build_pairs_for_item(partners: DataFrame, item: str) -> DataFrame:
    target, partner = lit(item), col("_partner")
    is_target_first = target < partner
    columns = {
        "item_a": least(target, partner),
        "item_b": greatest(target, partner),
        "m_a": when(is_target_first, col("_asked")).otherwise(col("_n")),
        "m_b": when(is_target_first, col("_n")).otherwise(col("_asked")),
    }
    return (
        partners.filter(partner != target)
        .withColumns(columns)
        .drop("_asked", "_partner", "_n")
    )


def expand_pairs(baskets: DataFrame) -> DataFrame:
    """Return ``basket_id, item_a, item_b, weight`` for each pair of basket positions with different items.

    Summing ``weight`` per pair gives the pairs weighting, so any count can be traced to its baskets.
    """
    weight = lit(POSITION_PAIR_WEIGHT).cast("long")
    return (
        tallied_pairs(baskets.select("basket_id", "items"))
        .withColumn("weight", explode(array_repeat(weight, col("m_a").cast("int"))))
        .withColumn("weight", explode(array_repeat("weight", col("m_b").cast("int"))))
        .select("basket_id", "item_a", "item_b", "weight")
    )


def canonical_pairs(df: DataFrame, left: str, right: str) -> DataFrame:
    """Replace two item columns with ``item_a < item_b`` and a ``swapped`` flag. Nulls and self-pairs are dropped."""
    first, second = col(left), col(right)
    return df.filter(first != second).select(
        *(name for name in df.columns if name not in (left, right)),
        least(first, second).alias("item_a"),
        greatest(first, second).alias("item_b"),
        (second < first).alias("swapped"),
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions as ``item, neighbor``, keeping the other columns."""
    directions = array(
        struct(col("item_a").alias("item"), col("item_b").alias("neighbor")),
        struct(col("item_b").alias("item"), col("item_a").alias("neighbor")),
    )
    return pairs.select(
        inline(directions),
        *(name for name in pairs.columns if name not in ("item_a", "item_b")),
    )
