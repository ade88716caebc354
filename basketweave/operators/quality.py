"""Data quality checks and cleaning for baskets and basket files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    min_by,
    size,
    struct,
    try_divide,
    when,
)

from basketweave.functions.items import (
    has_duplicates,
    non_null_items,
    distinct_items,
    array_length,
    item_frequencies,
)
from basketweave.functions.lines import (
    drop_id_field,
    split_fields,
    split_audit_fields,
    format_basket_line,
    has_unsafe_item,
)
from basketweave.functions.reuse import evaluate_once
from basketweave.operators.baskets import parse_baskets
from basketweave.operators.bloom import likely_members
from basketweave.operators.counts import PAIR_KEY, aggregate_all_weightings
from basketweave.operators.pairs import tallied_pairs
from basketweave.operators.skew import lookup


def duplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Return baskets with duplicate items, adding ``n_items``, ``n_distinct`` and the sorted ``repeated_items``."""
    return baskets.filter(has_duplicates(non_null_items())).withColumns(
        {
            "n_items": array_length(non_null_items()),
            "n_distinct": array_length(distinct_items()),
            "repeated_items": F.filter(
                item_frequencies(), lambda entry: entry["n"] > 1
            )["item"],
        }
    )


def audit_lines(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Summarize duplicate items in lines (``file_name, position, line_text``), per group or overall.

    ``first_line`` is the first line with duplicates, ordered by file name and position, or null if there is none.
    """
    has_duplicate_items = has_duplicates(drop_id_field(col("_fields")))
    offending_line = when(
        has_duplicate_items, struct("file_name", "position", "line_text")
    )
    flagged_lines = lines.withColumn(
        "_fields", evaluate_once(split_audit_fields("line_text"))
    ).select(*group_cols, evaluate_once(offending_line).alias("offender"))
    return flagged_lines.groupBy(*group_cols).agg(
        count("*").alias("n_lines"),
        count("offender").alias("n_offending"),
        (count("offender") > 0).alias("has_duplicates"),
        F.min("offender")["line_text"].alias("first_line"),
    )


def line_status() -> Column:
    """Return ``accepted`` for a valid parsed basket, otherwise the first reason to quarantine it."""
    return (
        when(size("items") == 0, "no_items")
        .when(col("basket_id") == "", "no_id")
        .when(has_unsafe_item(), "unsafe_item")
        .when(has_duplicates(), "repeated_item")
        .otherwise("accepted")
    )


def clean_lines(lines: DataFrame) -> DataFrame:
    """Validate and clean each line (``line_id, line_text``).

    ``clean_text`` is the line without its ``n_removed`` empty or duplicate items. ``reason`` is null for a line to
    keep, ``resent`` for all but the first of ``n_copies`` identical lines, and ``no_items`` if no items remain.
    """
    line_counts = lines.groupBy("line_text").agg(
        F.min("line_id").alias("first_id"), count("*").alias("n_copies")
    )
    fields, items = col("_fields"), col("items")
    return (
        lookup(
            lines.select("line_id", "line_text"),
            line_counts.filter(col("n_copies") > 1),
            "line_text",
            "left",
        )
        .withColumn("_fields", split_fields("line_text"))
        .withColumn("items", array_except(drop_id_field(fields), array(lit(""))))
        .select(
            "line_id",
            "line_text",
            format_basket_line(fields[0], items).alias("clean_text"),
            coalesce("n_copies", lit(1)).alias("n_copies"),
            (array_length(fields) - 1 - array_length(items)).alias("n_removed"),
            when(col("line_id") > col("first_id"), "resent")
            .when(size(items) == 0, "no_items")
            .alias("reason"),
        )
    )


def file_quality(lines: DataFrame) -> DataFrame:
    """Count, per file, the lines that the counting jobs skip or accept despite data quality issues.

    A line counts as a reused ID or as re-sent unless it is the first occurrence of that value across all files.
    Both metrics are computed as a file's lines minus its first occurrences, which avoids collecting duplicates.
    """
    baskets = parse_baskets(lines.select("line_id", "file_name", "line_text"))
    has_id = col("basket_id") != ""

    def count_first_occurrences(
        df: DataFrame, key_col: str, output_col: str
    ) -> DataFrame:
        first_occurrences = df.groupBy(key_col).agg(
            min_by("file_name", "line_id").alias("file_name")
        )
        return first_occurrences.groupBy("file_name").agg(count("*").alias(output_col))

    file_stats = baskets.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(size("items") < 2).alias("n_skipped"),
        count_if(~has_id).alias("n_empty_id"),
        count_if(has_duplicates()).alias("n_repeating"),
        count_if(has_unsafe_item()).alias("n_unsafe"),
    )
    return (
        file_stats.join(
            count_first_occurrences(baskets.filter(has_id), "basket_id", "new_ids"),
            "file_name",
            "left",
        )
        .join(
            count_first_occurrences(lines, "line_text", "new_texts"),
            "file_name",
            "left",
        )
        .fillna(0, ["new_ids", "new_texts"])
        .select(
            *file_stats.columns,
            (col("n_lines") - col("n_empty_id") - col("new_ids")).alias("n_reused_id"),
            (col("n_lines") - col("new_texts")).alias("n_resent"),
        )
    )


def size_profile(baskets: DataFrame) -> DataFrame:
    """Return, per basket size, the basket count, pair weight and share of weight from baskets at least that large.

    No pairs are generated: a basket's weight is its size squared minus the sum of its squared item counts.
    The final unpartitioned window processes only one row per size.
    """
    n_items = col("n_items")
    sum_of_squares = aggregate(
        item_frequencies(),
        lit(0).cast("long"),
        lambda acc, entry: acc + entry["n"] * entry["n"],
    )
    basket_sizes = baskets.select(
        "items",
        array_length(non_null_items()).alias("n_items"),
        has_duplicates(non_null_items()).alias("repeats"),
    )
    size_stats = basket_sizes.groupBy("n_items").agg(
        count("*").alias("n_baskets"),
        count_if("repeats").alias("n_repeating"),
        F.sum(
            n_items * n_items - when(col("repeats"), sum_of_squares).otherwise(n_items)
        ).alias("pair_weight"),
    )
    cumulative_window = Window.orderBy(desc("n_items"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = F.sum("pair_weight")
    return size_stats.withColumn(
        "tail_share",
        try_divide(weight.over(cumulative_window), weight.over(total_window)),
    )


def weighting_disagreements(baskets: DataFrame) -> DataFrame:
    """Return pairs whose pairs count is not twice their stripes count, with the number and first ID of the baskets responsible.

    A basket causes a mismatch if it repeats the pair's smaller item. Few pairs are affected, so they are found first
    from the baskets with duplicates, and a Bloom filter excludes almost all other pairs from the aggregation.
    """

    def build_pairs(df: DataFrame) -> DataFrame:
        return tallied_pairs(df.select("basket_id", "items")).withColumn(
            "pair", struct(*PAIR_KEY)
        )

    mismatched_pairs = build_pairs(baskets.filter(has_duplicates())).filter(
        col("m_a") > 1
    )
    mismatch_basket_id = when(col("m_a") > 1, col("basket_id"))
    counts = aggregate_all_weightings(
        likely_members(build_pairs(baskets), mismatched_pairs, "pair"),
        count(mismatch_basket_id).alias("n_causes"),
        F.min(mismatch_basket_id).alias("first_cause"),
    )
    return counts.filter(col("n_causes") > 0).select(
        *PAIR_KEY, "pairs_cnt", "stripes_cnt", "n_baskets", "n_causes", "first_cause"
    )
