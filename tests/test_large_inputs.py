"""Test large-input code paths on small datasets by lowering the size thresholds."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from basketweave import cluster
from basketweave.learning.recurrence import build_pair_features
from basketweave.learning.reranker import rerank_advice
from basketweave.plans.index import all_plans, sql_definition
from basketweave.sources.warehouse import read_table
from tests.helpers import (
    assert_same_rows,
    make_baskets,
    physical_plan,
    recorded_plans,
    collect_rows,
    shuffled_bytes,
    sql_rows,
)

ITEM_NAMES = [f"n{n:03}" for n in range(200)]


def run_with_shuffle_bytes(spark, build_df):
    bytes_before = shuffled_bytes(spark)
    return collect_rows(build_df()), shuffled_bytes(spark) - bytes_before


def verify_and_capture_plans(spark, data_dir, plan_name):
    plan = all_plans()[plan_name]
    with recorded_plans(spark) as physical_plans:
        assert_same_rows(
            collect_rows(plan(spark, data_dir)),
            sql_rows(data_dir, sql_definition(plan)),
        )
    return "".join(physical_plans)


def assert_edge_scans_bucketed(physical_plans):
    scans = re.findall(r"FileScan[^\n]*share#[^\n]*", "".join(physical_plans))
    assert scans and all("Bucketed: true" in scan for scan in scans)


def make_random_vectors(spark, n_items, n_dims=32):
    matrix = np.random.default_rng(1).normal(size=(n_items, n_dims))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        list(zip(map(str, range(n_items)), matrix.tolist())), ["item", "vector"]
    )
    nearest_neighbors = np.argsort(-matrix @ matrix.T, axis=1)[:, 1:11]
    return vectors_df, {
        (str(item), str(neighbor))
        for item, neighbors in enumerate(nearest_neighbors)
        for neighbor in neighbors
    }


def test_reranking_does_not_materialize_directed_pair_features(
    spark, odd_warehouse, tmp_path
):
    tables = (
        read_table(spark, odd_warehouse, name)
        for name in ("advice_requests", "baskets", "products")
    )
    with recorded_plans(spark) as physical_plans:
        assert collect_rows(rerank_advice(*tables, str(tmp_path)))
    assert physical_plans and not re.search(
        r"FileScan[^\n]*jaccard#", "".join(physical_plans)
    )


@pytest.fixture
def assert_runs_in_portions(spark, odd_warehouse, monkeypatch):
    def check(plan_name, table_name, *exchange_patterns, stored_as=lambda df: df):
        parallelism = spark.sparkContext.defaultParallelism
        n_bytes = cluster._estimate_input_bytes(
            stored_as(read_table(spark, odd_warehouse, table_name))
        )
        monkeypatch.setattr(cluster, "PORTION_BYTES", n_bytes / parallelism / 6)
        physical_plans = verify_and_capture_plans(spark, odd_warehouse, plan_name)
        for pattern in (r"RoundRobinPartitioning\(", *exchange_patterns):
            assert (
                max(
                    map(
                        int,
                        re.findall(
                            rf"{pattern}(\d+)\), REPARTITION_BY_NUM", physical_plans
                        ),
                    ),
                    default=0,
                )
                > parallelism
            )

    return check


LINE_SHUFFLE_PATTERN = r"hashpartitioning\(basket_id#\w+, item#\w+, "


def test_quantity_weighted_pairs_repartitions_large_input(assert_runs_in_portions):
    assert_runs_in_portions(
        "quantity_weighted_pairs", "order_entries", LINE_SHUFFLE_PATTERN
    )


def test_pair_features_use_shuffled_hash_joins_for_item_support(spark):
    features = build_pair_features(
        make_baskets(spark, "ab", "abc", "bc"), col("basket_id") < 2
    )
    assert re.findall(r"\w+Join", physical_plan(features)) == ["ShuffledHashJoin"] * 2
    assert [row[:4] for row in collect_rows(features)] == [
        ("a", "b", 2, False),
        ("a", "c", 1, False),
        ("b", "c", 1, True),
    ]


def test_compare_weightings_repartitions_large_input(assert_runs_in_portions):
    assert_runs_in_portions("compare_weightings", "baskets")


def test_category_pairs_repartitions_large_input(assert_runs_in_portions):
    assert_runs_in_portions("category_pairs", "order_entries", LINE_SHUFFLE_PATTERN)


def test_rekey_counts_repartitions_large_input(assert_runs_in_portions):
    assert_runs_in_portions(
        "rekey_counts_to_successors", "baskets", LINE_SHUFFLE_PATTERN
    )


def test_count_stripes_repartitions_large_input(assert_runs_in_portions):
    assert_runs_in_portions("count_stripes", "baskets")


def test_item_support_and_exposure_repartitions_large_input(assert_runs_in_portions):
    assert_runs_in_portions("item_support_and_exposure", "baskets")
