"""Jobs that read text result folders to look up an item or import the counts into a table."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, desc, lit, row_number

from basketweave.cluster import materialize_with_metrics
from basketweave.functions.items import MAX_ITEM_ID, require_valid_item
from basketweave.operators.count_lines import parse_count_lines, filter_valid_counts
from basketweave.operators.counts import PAIR_KEY
from basketweave.operators.recommend import LIST_LENGTH
from basketweave.operators.skew import top_k
from basketweave.sources.count_files import read_result_lines
from basketweave.sources.tables import Table

log = logging.getLogger(__name__)

QUARANTINE_OUTPUT = "quarantine"


def _select_malformed_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("cnt").isNull()).select("folder", "file_name", "line_text")


def advise(
    spark: SparkSession,
    item: str,
    result_folders: Mapping[str, str],
    report_path: str | None = None,
    k: int = LIST_LENGTH,
    max_id: int = MAX_ITEM_ID,
) -> DataFrame:
    """Return the top ``k`` pairs by count for ``item`` from each result file, merged and ranked per labelled folder.

    No limit is applied after merging, so P files yield up to ``k * P`` rows; ties keep file order. ``item`` is
    validated before anything is read. Malformed lines are counted in a warning and written to ``report_path``, if set.
    """
    require_valid_item(item, max_id=max_id)
    parsed = parse_count_lines(read_result_lines(spark, result_folders))
    is_malformed = col("cnt").isNull()
    relevant, metrics = materialize_with_metrics(
        parsed.filter(is_malformed | lit(item).isin(*map(col, PAIR_KEY))),
        n_unusable=count_if(is_malformed),
    )
    if metrics["n_unusable"]:
        log.warning(
            "ignored %d lines that are not two items and a count", metrics["n_unusable"]
        )
    if report_path:
        _select_malformed_lines(relevant).write.parquet(report_path)

    top_per_file = top_k(
        filter_valid_counts(relevant),
        ["folder", "file_name"],
        [desc("cnt"), "position"],
        k,
    )
    rank_window = Window.partitionBy("folder").orderBy(
        desc("cnt"), "file_name", "position"
    )
    return top_per_file.select(
        "folder",
        row_number().over(rank_window).cast("long").alias("rank"),
        "file_name",
        *PAIR_KEY,
        "cnt",
    )


def import_counts(
    spark: SparkSession, result_folders: Mapping[str, str], table_path: str
) -> Table:
    """Load labelled result folders as is into a new table with columns ``folder, source_file, item_a, item_b, cnt``.

    Malformed lines are written to the ``quarantine`` side output with their folder and file name.
    """
    parsed = parse_count_lines(read_result_lines(spark, result_folders))
    counts = filter_valid_counts(parsed).select(
        "folder", col("file_name").alias("source_file"), *PAIR_KEY, "cnt"
    )
    table = Table(spark, table_path)
    table.create(counts, {QUARANTINE_OUTPUT: _select_malformed_lines(parsed)})
    return table
