"""Ingest and validate a stream of basket lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from basketweave.operators.baskets import parse_baskets
from basketweave.operators.quality import line_status
from basketweave.streaming.batches import create_stream_writer

SCHEMA = "line_id bigint, basket_id string, items array<string>, status string, line_text string, accepted boolean"


def start_line_ingestion(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that splits a stream of ``line_id, line_text`` into accepted baskets and quarantined lines.

    Both outputs are partitions of one file sink, so each micro-batch is committed to them atomically and exactly once.
    """
    is_accepted = col("status") == "accepted"
    validated_df = parse_baskets(lines).withColumn("status", line_status())
    output_df = validated_df.select(
        "line_id",
        "basket_id",
        "items",
        "status",
        when(~is_accepted, col("line_text")).alias("line_text"),
        is_accepted.alias("accepted"),
    )
    return (
        create_stream_writer(output_df, folder, interval)
        .partitionBy("accepted")
        .format("parquet")
        .start(f"{folder}/lines")
    )


def _read_validated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(f"{folder}/lines")


def read_accepted_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the baskets that passed validation as ``line_id, basket_id, items``."""
    return (
        _read_validated_lines(spark, folder)
        .filter("accepted")
        .select("line_id", "basket_id", "items")
    )


def read_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rejected lines with their parsed fields, raw ``line_text`` and rejection reason in ``status``."""
    return (
        _read_validated_lines(spark, folder).filter(~col("accepted")).drop("accepted")
    )
