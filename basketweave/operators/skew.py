"""Joins, rankings and ordered scans that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    col,
    count,
    explode,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from basketweave.cluster import materialize, materialize_with_metrics

SortOrder = Sequence[Column | str]

# Ordered scans process blocks of 2^10 rows.
BLOCK_BITS = 10


def _as_column_names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _route(on: str | Sequence[str]) -> Column:
    return xxhash64(*_as_column_names(on)).alias("_route")


def find_hot_keys(rows: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key with more rows than an average shuffle partition, for ``lookup``.

    There are always fewer such keys than shuffle partitions, which bounds the size of this table of 16-byte rows.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts, metrics = materialize_with_metrics(
        rows.groupBy(_route(on)).count(), n_rows=F.sum("count")
    )
    n_salts = ceil(col("count") / ((metrics["n_rows"] or 1) / n_partitions)).alias(
        "_n_salts"
    )
    return key_counts.select("_route", n_salts).filter(col("_n_salts") > 1)


def _add_salt(hashed_df: DataFrame, hot: DataFrame, salt: Column) -> DataFrame:
    with_salt_counts = hashed_df.join(broadcast(hot), "_route", "left").fillna(
        {"_n_salts": 1}
    )
    return with_salt_counts.withColumn("_salt", salt).drop("_n_salts")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``table``, which has few rows per key.

    Adaptive query execution (AQE) broadcasts ``table`` if it is small and otherwise splits skewed partitions. It only
    splits a join that has its own shuffle on both sides and whose output partitioning is not reused, which excludes
    a join to an aggregate on the same key. Adding a hash of the key to the join keys guarantees both conditions.

    AQE detects skew from compressed size, so it misses keys whose rows compress well or are exploded later.
    If ``hot`` is given (see ``find_hot_keys``), rows with those keys are salted by a content hash, and the matching
    ``table`` rows are replicated per salt. ``hot`` affects only partitioning, so it can come from a cheaper proxy.
    """
    join_keys = _as_column_names(on)
    row_types = dict(rows.dtypes)
    table_types = dict(table.dtypes)
    if any(row_types[key] != table_types[key] for key in join_keys):
        raise TypeError(f"the keys {join_keys} must have the same types on both sides")
    rows = rows.select("*", _route(on))
    table = table.select("*", _route(on))
    if hot is not None:
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a {how} join cannot be salted, as it would repeat the unmatched rows of the table"
            )
        rows = _add_salt(rows, hot, pmod(xxhash64(*rows.columns), "_n_salts"))
        table = _add_salt(table, hot, explode(sequence(lit(0), col("_n_salts") - 1)))
        join_keys.append("_salt")
    return rows.join(table, ["_route", *join_keys], how).drop("_route", "_salt")


def top_k(
    rows: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall if ``group_cols`` is empty, with a 1-based ``rank``.

    Each task keeps its local top ``k`` per group before the shuffle, so no task receives an entire skewed group.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if not group_cols:
        rows = rows.orderBy(*order).limit(k)
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(col("rank") <= k).withColumn("rank", col("rank").cast("long"))


def add_global_row_number(
    rows: DataFrame, order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 0-based row number without moving all rows to one partition. ``order`` must have no ties.

    Each range partition is numbered independently and then offset by the row counts of the preceding partitions.
    The partitions are materialized because range boundaries are sampled and could change on recomputation.
    """
    partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = materialize(
        partitioned.withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("_range").agg(
        count("*").alias("size"), F.min(output_col).alias("first")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - col("size") - col("first")
    with_offsets = partitioned.join(
        materialize(partition_stats.select("_range", offset.alias("_shift"))), "_range"
    )
    return with_offsets.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_range", "_shift"
    )


def with_next_value(
    rows: DataFrame,
    group_col: str,
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the next row's ``value_col`` within each group as ``output_col``, dropping each group's last row.

    The window is partitioned by small blocks of consecutive rows rather than by group. Each block's first row is
    also copied to the previous block, so ``lead`` works across block boundaries.
    """
    row_number = col("_number")
    block_ids = array_distinct(
        array(
            shiftright(row_number, BLOCK_BITS), shiftright(row_number - 1, BLOCK_BITS)
        )
    )
    block_window = Window.partitionBy("_block").orderBy(row_number)
    return (
        add_global_row_number(rows, [group_col, *order], "_number")
        .withColumn("_block", explode(block_ids))
        .withColumns(
            {
                output_col: lead(value_col).over(block_window),
                "_continues": lead(group_col).over(block_window) == col(group_col),
            }
        )
        .filter("_continues")
        .drop("_number", "_block", "_continues")
    )
