"""Parse and validate result file lines, which may be truncated, duplicated or manually edited."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    least,
    lit,
    raise_error,
    shiftright,
    size,
    when,
)

from basketweave.functions.lines import RESULT_FILE_PREFIX, parse_count, tokens
from basketweave.functions.nulls import all_not_null
from basketweave.functions.reuse import evaluate_once
from basketweave.functions.weights import Weighting


def parse_count_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each non-blank ``line_text`` into ``item_a, item_b, cnt`` columns, without normalizing the pair.

    ``cnt`` is null unless the line has exactly two items and a 64-bit count. With ``strict``, a malformed line
    raises an error instead.
    """
    line_tokens = col("_tokens")
    cnt = when(size(line_tokens) == 3, parse_count(get(line_tokens, 2)))
    if strict:
        cnt = coalesce(
            cnt, raise_error(concat(lit("malformed count line: "), "line_text"))
        )
    return (
        lines.withColumn("_tokens", evaluate_once(tokens("line_text")))
        .filter(size(line_tokens) > 0)
        .select(
            "*",
            get(line_tokens, 0).alias("item_a"),
            get(line_tokens, 1).alias("item_b"),
            evaluate_once(cnt).alias("cnt"),
        )
        .drop("_tokens")
    )


def filter_valid_counts(parsed_lines: DataFrame) -> DataFrame:
    """Return the parsed lines with a non-null count."""
    return parsed_lines.filter(col("cnt").isNotNull())


def filter_result_file_lines(archive: DataFrame) -> DataFrame:
    """Return the archived lines from result files, ignoring other files in the same folders."""
    return archive.filter(col("file_name").startswith(RESULT_FILE_PREFIX))


def parse_archived_counts(archive: DataFrame) -> DataFrame:
    """Parse the valid counts from an archive of result folders (``folder, file_name, line_text``)."""
    return filter_valid_counts(parse_count_lines(filter_result_file_lines(archive)))


def reconcile_weightings(counts: DataFrame) -> DataFrame:
    """Return the pairs with discrepancies between the ``pairs`` and ``stripes`` folders of one input.

    Each pair must appear exactly once in both folders, and its pairs count must be even and at least twice its
    stripes count. ``status`` names the first failed check, or is ``excess`` if the pairs count is more than
    twice the stripes count, which repeated items can explain.
    """

    def count_for(weighting: Weighting) -> Column:
        return when(col("folder") == weighting.value, col("cnt"))

    folder_counts = counts.filter(
        col("folder").isin(Weighting.PAIRS.value, Weighting.STRIPES.value)
    )
    pivoted = folder_counts.groupBy(
        least("item_a", "item_b").alias("item_a"),
        greatest("item_a", "item_b").alias("item_b"),
    ).agg(
        count(count_for(Weighting.PAIRS)).alias("pairs_lines"),
        count(count_for(Weighting.STRIPES)).alias("stripes_lines"),
        F.max(count_for(Weighting.PAIRS)).alias("pairs_cnt"),
        F.max(count_for(Weighting.STRIPES)).alias("stripes_cnt"),
    )
    pairs_lines, stripes_lines, pairs_cnt, stripes_cnt = map(col, pivoted.columns[2:])
    # Halve the pairs count, because doubling the stripes count could overflow.
    half_pairs_cnt = shiftright(pairs_cnt, 1)
    is_impossible = (
        (col("item_a") == col("item_b"))
        | (least(pairs_cnt, stripes_cnt) < 1)
        | (half_pairs_cnt * 2 != pairs_cnt)
        | (half_pairs_cnt < stripes_cnt)
    )
    status = (
        when(stripes_lines == 0, "only_pairs")
        .when(pairs_lines == 0, "only_stripes")
        .when(greatest(pairs_lines, stripes_lines) > 1, "repeated")
        .when(is_impossible, "impossible")
        .when(half_pairs_cnt > stripes_cnt, "excess")
    )
    return pivoted.select(
        "item_a", "item_b", status.alias("status"), *pivoted.columns[2:]
    ).filter(all_not_null("status"))
