"""Synthetic baskets for load tests and demonstrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    concat,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from basketweave.cluster import get_parallelism
from basketweave.functions.items import ITEM_PREFIX

MAX_ITEMS = 15
BASKETS_PER_TASK = 2_000_000


def generate_baskets(
    spark: SparkSession,
    n: int = 50_000,
    num_items: int = 1000,
    min_items: int = 1,
    max_items: int = MAX_ITEMS,
    seed: int = 42,
) -> DataFrame:
    """Generate ``n`` baskets with ids from 0, each a uniform sample of distinct items in random order.

    Basket sizes are uniform from ``min_items`` to ``max_items``, and item names start at ``item0``. All random
    values are hashes of the seed and basket id, so the output is deterministic across partitionings and task retries.
    """
    if n < 0 or not 1 <= min_items <= max_items:
        raise ValueError("expected n >= 0 and 1 <= min_items <= max_items")
    if max_items > num_items:
        raise ValueError(
            f"a basket cannot hold {max_items} different items out of {num_items}"
        )

    def seeded_hash(purpose: str, *salt: Column) -> Column:
        return xxhash64(lit(seed).cast("long"), lit(purpose), "id", *salt)

    # Floyd's sampling algorithm: one draw per item and no retries, even for a small vocabulary.
    def sample_next_item(sampled: Column, upper_bound: Column) -> Column:
        candidate = pmod(seeded_hash("item", upper_bound), upper_bound + 1)
        return array_append(
            sampled,
            when(array_contains(sampled, candidate), upper_bound).otherwise(candidate),
        )

    basket_size = pmod(seeded_hash("size"), lit(max_items - min_items + 1)) + min_items
    upper_bounds = sequence(num_items - basket_size, lit(num_items - 1))
    item_ids = aggregate(upper_bounds, array().cast("array<bigint>"), sample_next_item)
    shuffled = sort_array(
        transform(
            item_ids, lambda i: struct(seeded_hash("order", i), i.alias("number"))
        )
    )
    items = transform(
        shuffled, lambda entry: concat(lit(ITEM_PREFIX), entry["number"].cast("string"))
    )
    basket_ids = spark.range(
        0, n, numPartitions=max(get_parallelism(spark), n // BASKETS_PER_TASK)
    )
    return basket_ids.select(col("id").alias("basket_id"), items.alias("items"))
