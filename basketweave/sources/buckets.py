"""Read and write bucketed Parquet directories, so joins and aggregations on the bucket key avoid a shuffle.

Spark only uses bucketing that is recorded in its catalog. Each read and write therefore temporarily registers
the directory as an external table; dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"basketweave_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], n_buckets: int, sort: bool = True
) -> None:
    """Write ``df`` to a new directory with one file per bucket, sorted by ``keys`` if ``sort`` is set."""
    writer = df.repartition(n_buckets, *keys).write.bucketBy(n_buckets, *keys)
    if sort:
        writer = writer.sortBy(*keys)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path)


def write_bucketed_partitions(
    df: DataFrame,
    path: str,
    partition_col: str | None,
    keys: Sequence[str],
    n_buckets: int,
) -> None:
    """Write ``df`` without repartitioning, creating one bucketed ``partition_col=VALUE`` directory per value.

    If ``partition_col`` is not set, the bucket files are written directly to ``path``.
    """
    writer = df.write.bucketBy(n_buckets, *keys).sortBy(*keys)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read a directory written by ``write_bucketed`` with the same ``keys`` and ``n_buckets``."""
    bucket_cols = ", ".join(f"`{key}`" for key in keys)
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({bucket_cols}) INTO {n_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        # Spark 4.1 treats a union of unfiltered columnar scans as bucketed without aligning their buckets, producing
        # incorrect aggregations and joins. Any filter forces the row-based union, which does align them.
        return spark.table(table_name).filter(
            f"`{keys[0]}` IS NULL OR `{keys[0]}` IS NOT NULL"
        )
