"""Join small lookup tables to large text tables. Every broadcast and collect here is bounded in size."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log2,
    octet_length,
    struct,
    to_json,
)

from basketweave.cluster import materialize_with_metrics
from basketweave.llm.columns import document_key, unique_column_name
from basketweave.operators.bloom import likely_members as likely_members

MAX_BROADCAST_BYTES = 32 << 20
LEVELS_PER_DOUBLING = 8


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, adding a broadcast hint if it fits within ``MAX_BROADCAST_BYTES``."""
    row_bytes = octet_length(to_json(struct("*")))
    materialized, metrics = materialize_with_metrics(
        df, n_bytes=coalesce(F.sum(row_bytes), lit(0))
    )
    return (
        broadcast(materialized)
        if metrics["n_bytes"] <= MAX_BROADCAST_BYTES
        else materialized
    )


def left_join_lookup(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``df`` on ``key`` to the first column of ``lookup_df``, adding its remaining columns.

    ``lookup_df`` should be materialized so that both shuffles belong to the join, which lets adaptive query
    execution split skewed partitions.
    """
    key_col = unique_column_name(df)
    value_cols = lookup_df.columns[1:]
    return (
        df.withColumn(key_col, key)
        .drop(*value_cols)
        .join(lookup_df.toDF(key_col, *value_cols), key_col, "left")
        .drop(key_col)
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``document_key`` to the ``document`` column of the materialized table ``excluded``."""
    key_col = unique_column_name(docs)
    return docs.join(
        excluded.select(col("document").alias(key_col)),
        document_key() == col(key_col),
        "left_anti",
    )


def collect_top_by_weight(df: DataFrame, weight: str, max_rows: int) -> pa.Table:
    """Collect at most ``max_rows`` rows with the highest positive ``weight`` from a materialized table.

    The threshold comes from a log-scale histogram, which avoids a sort and keeps or drops tied rows together.
    """
    bucket = floor(log2(weight) * LEVELS_PER_DOUBLING)
    cumulative_rows = 0
    for bucket_id, n_rows in sorted(df.groupBy(bucket).count().collect(), reverse=True):
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            return df.filter(bucket > bucket_id).toArrow()
    return df.toArrow()
