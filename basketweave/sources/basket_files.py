"""Read and write basket text files, with one ``id|item|item`` line per basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketweave.functions.items import non_null_items
from basketweave.functions.lines import format_basket_line, basket_line_error
from basketweave.operators.baskets import parse_baskets
from basketweave.sources.text_files import read_side_output, write_lines

REJECTED = "refused"


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob as ``basket_id, items``, one row per line."""
    return parse_baskets(spark.read.text(path), "value").select("basket_id", "items")


def write_baskets(baskets: DataFrame, path: str, overwrite: bool = False) -> None:
    """Export baskets as text files that round-trip through ``read_baskets``.

    The format has no escaping, so baskets that cannot be serialized are rejected rather than corrupted; see
    ``read_rejected_baskets``. Fails if ``path`` exists, unless ``overwrite`` is set.
    """
    validated_df = baskets.select(
        "basket_id", non_null_items().alias("items")
    ).withColumn("reason", basket_line_error(col("basket_id"), col("items")))
    line = format_basket_line(col("basket_id"))
    write_lines(
        validated_df,
        path,
        line,
        col("reason").isNotNull(),
        REJECTED,
        overwrite=overwrite,
    )


def read_rejected_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Read the baskets rejected during an export as ``basket_id, items, reason``."""
    return read_side_output(
        spark, path, REJECTED, "basket_id string, items array<string>, reason string"
    )
