"""Read and write result folders: ``part-*`` text files with one ``item_a item_b<TAB>count`` line per pair."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketweave.functions.lines import (
    RESULT_FILE_PREFIX,
    format_count_line,
    is_unsafe_item,
)
from basketweave.operators.count_lines import parse_count_lines, filter_valid_counts
from basketweave.operators.counts import PAIR_KEY
from basketweave.sources.text_files import read_lines, read_side_output, write_lines

QUARANTINE = "quarantine"


def write_counts(
    counts: DataFrame, path: str, num_files: int | None = None, overwrite: bool = False
) -> None:
    """Write counts to a result folder, with each file sorted by pair.

    By default each partition of ``counts`` becomes one file, with no additional shuffle. With ``num_files`` the
    output is range-partitioned by pair, so it is globally sorted. Pairs that cannot be serialized are
    quarantined in a side output; see ``read_quarantined_pairs``. Fails if ``path`` exists, unless
    ``overwrite`` is set.
    """
    counts = counts.select(*PAIR_KEY, "cnt")
    if num_files is not None:
        counts = counts.repartitionByRange(num_files, *PAIR_KEY)
    item_a, item_b, cnt = map(col, counts.columns)
    is_unwritable = is_unsafe_item(item_a) | is_unsafe_item(item_b) | cnt.isNull()
    write_lines(
        counts,
        path,
        format_count_line(item_a, item_b, cnt),
        is_unwritable,
        QUARANTINE,
        PAIR_KEY,
        overwrite,
    )


def read_quarantined_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the pairs quarantined because an item is empty or contains whitespace, or the count is null."""
    return read_side_output(
        spark, path, QUARANTINE, "item_a string, item_b string, cnt bigint"
    )


def read_counts(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Read the counts in a result folder as written, optionally with a ``source_file`` column.

    Blank lines are skipped and a malformed line fails the read. To quarantine malformed lines instead, use
    ``jobs.result_folders.import_counts``.
    """
    parsed_df = parse_count_lines(
        read_lines(spark, path, RESULT_FILE_PREFIX), strict=True
    )
    source_file_cols = [col("file_name").alias("source_file")] if with_file else []
    return filter_valid_counts(parsed_df).select(
        *source_file_cols, "item_a", "item_b", "cnt"
    )


def read_result_lines(
    spark: SparkSession, result_folders: Mapping[str, str]
) -> DataFrame:
    """Read and union the lines of labelled result folders as ``folder, file_name, position, line_text``."""
    labelled_dfs = [
        read_lines(spark, path, RESULT_FILE_PREFIX).withColumn("folder", lit(label))
        for label, path in result_folders.items()
    ]
    if not labelled_dfs:
        return spark.createDataFrame(
            [], "file_name string, position bigint, line_text string, folder string"
        )
    return reduce(DataFrame.unionByName, labelled_dfs)
