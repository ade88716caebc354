"""Jobs that generate, audit, clean and count basket text files."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketweave.cluster import materialize
from basketweave.functions.weights import Weighting
from basketweave.operators.quality import audit_lines, clean_lines
from basketweave.operators.text_stripes import count_text_in_stripes
from basketweave.sources import folders
from basketweave.sources.basket_files import write_baskets
from basketweave.sources.count_files import write_counts
from basketweave.sources.generator import generate_baskets
from basketweave.sources.text_files import read_lines, read_side_output, write_lines

log = logging.getLogger(__name__)

DROPPED_OUTPUT = "dropped"


def count_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    weighting: Weighting,
    num_files: int | None = None,
) -> None:
    """Count item pairs in a basket file, directory or glob and write them to a new result directory."""
    folders.require_absent(spark, output_path)
    write_counts(
        count_text_in_stripes(spark.read.text(input_path), weighting, "value"),
        output_path,
        num_files,
    )


def audit_files(spark: SparkSession, path: str) -> DataFrame:
    """Report per file ``n_lines``, the number with duplicate items (``n_offending``), and the first such line."""
    return audit_lines(read_lines(spark, path), "file_name")


def audit_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Audit all files for duplicate items. Always returns one row: ``has_duplicates, n_offending, first_line``."""
    return audit_lines(read_lines(spark, path)).select(
        "has_duplicates", "n_offending", "first_line"
    )


def generate_files(
    spark: SparkSession, path: str, n: int = 50_000, **shape: int
) -> dict[str, Any]:
    """Write ``n`` synthetic baskets to a new directory, audit the files, then save and return the audit result.

    ``shape`` holds additional keyword arguments for ``generate_baskets``.
    """
    write_baskets(generate_baskets(spark, n, **shape), path)
    audit_result = audit_duplicates(spark, path).first().asDict()
    folders.write_json(
        spark, folders.side_output_path(path, "audit.json"), audit_result
    )
    log.info("audit of %s: %s", path, audit_result)
    return audit_result


def clean_files(lines: DataFrame, path: str) -> DataFrame:
    """Clean ``lines`` (``line_id, line_text``) and write them to a new directory of basket files.

    Returns ``line_id, clean_text, n_copies, n_removed`` for the lines written; see also ``read_dropped_lines``.
    """
    folders.require_absent(lines.sparkSession, path)
    cleaned_df = materialize(clean_lines(lines))
    is_dropped = col("reason").isNotNull()
    write_lines(cleaned_df, path, col("clean_text"), is_dropped, DROPPED_OUTPUT)
    return cleaned_df.filter(~is_dropped).select(
        "line_id", "clean_text", "n_copies", "n_removed"
    )


def read_dropped_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines dropped by ``clean_files`` as ``line_id, line_text, reason``."""
    return read_side_output(
        spark, path, DROPPED_OUTPUT, "line_id bigint, line_text string, reason string"
    )
