"""Test joins, row numbering and next-value lookups on skewed data where one key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, spark_partition_id, when

from basketweave.operators.skew import (
    find_hot_keys,
    lookup,
    add_global_row_number,
    with_next_value,
)
from tests.helpers import configured, final_plan, collect_rows

# Lower the thresholds so that a few megabytes of data trigger the same behavior as terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_df(spark, n_rows):
    key = when(col("id") < n_rows // 3, 0).otherwise(floor(col("id") / 7))
    return spark.range(0, n_rows, numPartitions=24).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    df = make_skewed_df(spark, 210_000)
    with configured(spark, LARGE_SCALE_CONF):
        joined = lookup(df, df.groupBy("key").count(), "key", how)
        result = joined.groupBy("key").agg(
            count("*").alias("n"), F.max(F.hash(*joined.columns)).alias("used")
        )
        totals = result.agg(F.sum("n"), F.max("used"))
        assert "skew=true" in final_plan(totals)
        assert totals.first()[0] == 210_000


def test_salting_distributes_hot_key_without_adaptive_execution(spark):
    df = make_skewed_df(spark, 96_000)
    with configured(spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}):
        hot_keys = find_hot_keys(df, "key")
        joined = lookup(df, df.select("key").distinct(), "key", hot=hot_keys)
        partition_sizes = [
            n for _, n in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert hot_keys.count() == 1
    assert sum(partition_sizes) == 96_000 and max(partition_sizes) < 96_000 / 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    df = spark.createDataFrame(
        [(n % 50, [0, 0, None, 1, n][n % 5]) for n in range(100)], "id int, key int"
    )
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (None, "c"), (9, "d"), (-1, "e")], "key int, fact string"
    )
    assert collect_rows(
        lookup(df, lookup_df, "key", how, find_hot_keys(df, "key"))
    ) == collect_rows(df.join(lookup_df, "key", how))


def test_salting_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="cannot be salted"):
        lookup(
            spark.range(1),
            spark.range(1),
            "id",
            "full",
            find_hot_keys(spark.range(0), "id"),
        )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup(spark.range(1), spark.range(1).select(col("id").cast("int")), "id")


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    with configured(spark, LARGE_SCALE_CONF):
        assert collect_rows(
            add_global_row_number(spark.range(500), [desc("id")], "n")
        ) == [(i, 499 - i) for i in range(500)]


@pytest.mark.parametrize("n", [40, 900, 9000])
def test_with_next_value_crosses_partition_boundaries(spark, n):
    df = make_skewed_df(spark, n)
    key_by_id = dict(df.collect())
    with configured(spark, LARGE_SCALE_CONF):
        result = with_next_value(df, "key", ["id"], "id", "next")
        assert collect_rows(result) == [
            (i, key_by_id[i], i + 1)
            for i in range(n - 1)
            if key_by_id[i] == key_by_id[i + 1]
        ]
