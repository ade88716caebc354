"""Merge new batches of baskets into stored counts whose source orders are no longer available."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, lit, when

from basketweave.functions.weights import Weighting, checked_sum
from basketweave.operators.count_lines import parse_count_lines
from basketweave.operators.counts import PAIR_KEY, merge_counts
from basketweave.operators.pairs import canonical_pairs
from basketweave.sources.tables import CountTable

QUARANTINE_OUTPUT = "quarantine"


def load_counts(lines: DataFrame, table_path: str, weighting: Weighting) -> CountTable:
    """Create a count table from result lines (``file_name, line_text``), summing the counts for each pair.

    A line that is malformed, pairs an item with itself or has a count below 1 goes to the ``quarantine`` side
    output.
    """
    parsed_df = parse_count_lines(lines.select("file_name", "line_text"))
    is_valid = coalesce((col("cnt") > 0) & (col("item_a") != col("item_b")), lit(False))
    table = CountTable(lines.sparkSession, table_path)
    table.create(
        merge_counts(canonical_pairs(parsed_df.filter(is_valid), *PAIR_KEY)),
        {
            QUARANTINE_OUTPUT: parsed_df.filter(~is_valid).select(
                "file_name", "line_text"
            )
        },
        weighting=weighting,
    )
    return table


def merge_batch(
    table: CountTable, counts: DataFrame, weighting: Weighting, batch_name: str
) -> DataFrame:
    """Atomically add a batch's counts to ``table``, unless a batch with that name has already been merged.

    Only the batch is written. Returns the merged counts with an ``action`` column giving this call's effect on
    each pair: ``kept``, ``inserted`` or ``updated``.
    """
    table.require_weighting(weighting)
    combined_df = table.read().withColumn("in_batch", lit(False))
    merged_batches = table.properties.get("batches", [])
    if batch_name not in merged_batches:
        table.add(
            counts.select(*PAIR_KEY, "cnt"),
            weighting,
            batches=[*merged_batches, batch_name],
        )
        combined_df = combined_df.unionByName(
            table.last_added().withColumn("in_batch", lit(True))
        )
    action = (
        when(bool_and("in_batch"), "inserted")
        .when(bool_or("in_batch"), "updated")
        .otherwise("kept")
    )
    return combined_df.groupBy(*PAIR_KEY).agg(
        checked_sum("cnt").alias("cnt"), action.alias("action")
    )
