"""Tests that jobs limit shuffle volume without changing results. The usual baseline is one shuffle of all pairs."""

import random
import re
from importlib import import_module

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketweave import cluster
from basketweave.functions.weights import Weighting
from basketweave.jobs import daily_counts
from basketweave.jobs.erasure import AdviceSnapshot, erase_shoppers
from basketweave.jobs.growing_files import follow_files
from basketweave.jobs.maintained_advice import maintain_advice
from basketweave.jobs.orders_to_advice import orders_to_advice
from basketweave.operators import graph, successors, text_stripes
from basketweave.operators.counts import (
    PARTNER_SEPARATOR,
    count_pairs,
    count_stripes,
    count_together,
)
from basketweave.operators.pairs import symmetrize_pairs
from basketweave.operators.quality import weighting_disagreements
from basketweave.operators.recommend import (
    answer_requests,
    top_k_neighbors,
    contenders,
    recommend_batch,
)
from basketweave.plans.graph import ITEM_PAGERANK_SQL, item_pagerank
from basketweave.sources import tables
from basketweave.sources.tables import CountTable
from basketweave.sources.warehouse import read_table
from basketweave.streaming.counts import list_table, update_advice
from tests.helpers import (
    collect_counts,
    assert_same_rows,
    utc_timestamp,
    make_baskets,
    brute_force_counts,
    configured,
    make_counts,
    physical_plan,
    collect_rows,
    shuffled_bytes,
    sql_rows,
    make_table,
    write_files,
)
from tests.test_upkeep import make_changes, make_dated_baskets

ITEM_NAMES = [f"n{n:03}" for n in range(600)]
FAMILIES = [ITEM_NAMES[start : start + 12] for start in range(0, len(ITEM_NAMES), 12)]
# Each item co-occurs repeatedly with eleven others, and once with all the rest in a basket containing every item.
ORDERS = [ITEM_NAMES, *FAMILIES, *FAMILIES]
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def run_with_shuffle_bytes(spark, build_df):
    with configured(spark, NO_BROADCASTS):
        bytes_before = shuffled_bytes(spark)
        return collect_rows(build_df()), shuffled_bytes(spark) - bytes_before


def recompute_lists(spark, orders, k=10):
    return collect_rows(recommend_batch(count_pairs(make_baskets(spark, *orders)), k=k))


@pytest.fixture(scope="module")
def pair_bytes(spark):
    """Return the baseline: the bytes written by one shuffle of the pairs in ``ORDERS``."""
    return run_with_shuffle_bytes(
        spark, lambda: count_pairs(make_baskets(spark, *ORDERS)).agg(F.sum("cnt"))
    )[1]


def test_maintain_advice_shuffles_pairs_only_for_aggregation(
    spark, tmp_path, pair_bytes
):
    baskets = make_dated_baskets(spark, *(("2025-01-01", items) for items in ORDERS))
    changes = make_changes(
        spark, (1, len(ORDERS) - 1, "delete", utc_timestamp("2025-02-01"))
    )
    actual, n_bytes = run_with_shuffle_bytes(
        spark, lambda: maintain_advice(baskets, changes, str(tmp_path)).read()
    )
    assert actual == [(*row, 1) for row in recompute_lists(spark, ORDERS[:-1])]
    assert n_bytes < 2 * pair_bytes


def test_daily_counts_match_brute_force_for_small_medium_and_oversized_days(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(daily_counts, "PAIRS_PER_LANE", 10)
    orders_by_day = {
        "2025-01-01": ["aab"],
        "2025-01-02": ["abcdefgh", "abbc", [None, None], "a"],
        "2025-01-03": [ITEM_NAMES[:40]],
    }
    table = daily_counts.DailyCounts(spark, str(tmp_path))
    table.refresh(
        make_dated_baskets(
            spark,
            *(
                (day, items)
                for day, orders in orders_by_day.items()
                for items in orders
            ),
        )
    )
    for day, orders in orders_by_day.items():
        assert collect_counts(
            table.read(utc_timestamp(day).date())
        ) == brute_force_counts(orders)


@pytest.mark.parametrize(("max_floors", "k"), [(1000, 3), (10, 3), (10, 1)])
def test_candidate_pruning_preserves_top_k(spark, monkeypatch, max_floors, k):
    monkeypatch.setattr(import_module(contenders.__module__), "MAX_FLOORS", max_floors)
    rng = random.Random(5)
    counts = brute_force_counts(
        rng.choices([*ITEM_NAMES[:40], "", "x" * 200], k=4) for _ in range(70)
    )
    neighbors = symmetrize_pairs(
        make_counts(spark, *((*pair, cnt) for pair, cnt in counts.items()))
    )
    pruned = contenders(neighbors, Weighting.PAIRS, k)
    assert collect_rows(top_k_neighbors(pruned, k=k)) == collect_rows(
        top_k_neighbors(neighbors, k=k)
    )
    assert pruned.count() < neighbors.count()


def test_full_pipeline_shuffles_less_than_the_pairs_of_both_models(
    spark, tmp_path, pair_bytes
):
    lines = [
        (order_id, item) for order_id, items in enumerate(ORDERS) for item in items
    ]
    entries = spark.createDataFrame(
        [(n, *line) for n, line in enumerate(lines)], ["entry_id", "order_id", "item"]
    )
    entries.write.parquet(f"{tmp_path}/entries")
    actual, n_bytes = run_with_shuffle_bytes(
        spark,
        lambda: orders_to_advice(spark, f"{tmp_path}/entries", f"{tmp_path}/work"),
    )
    assert [row[1:] for row in actual if row[0] == "pairs"] == recompute_lists(
        spark, ORDERS
    )
    assert n_bytes < 1.5 * pair_bytes


@pytest.mark.parametrize("weighting", list(Weighting))
def test_text_stripes_preserve_duplicate_and_empty_items(spark, monkeypatch, weighting):
    monkeypatch.setattr(text_stripes, "N_BEST_SELLERS", 2)
    orders = [
        ["", "z"],
        ["", "m", "m", "z", "z", "z"],
        ["a", "a", "", "", "m"],
        ["m"],
        [*ITEM_NAMES[:150], "m", "n003"],
    ]
    lines = spark.createDataFrame(
        [("|".join(["1", *items]),) for items in orders], ["line_text"]
    )
    assert collect_counts(
        text_stripes.count_text_in_stripes(lines, weighting)
    ) == brute_force_counts(orders, weighting)


def test_weighting_disagreements_prunes_irrelevant_pairs_before_aggregation(
    spark, pair_bytes
):
    baskets = make_baskets(spark, ["n000", "n000", "n599"], *ORDERS)
    actual, n_bytes = run_with_shuffle_bytes(
        spark, lambda: weighting_disagreements(baskets)
    )
    assert actual == [("n000", "n599", 6, 2, 2, 1, 0)] and n_bytes < pair_bytes / 4


def test_erasure_affecting_every_list_does_not_shuffle_counts(
    spark, tmp_path, pair_bytes
):
    old = AdviceSnapshot(spark, f"{tmp_path}/old")
    new = AdviceSnapshot(spark, f"{tmp_path}/new")
    old.load(
        make_baskets(spark, *ORDERS).withColumn(
            "shopper_id", (col("basket_id") > len(FAMILIES)).cast("long")
        )
    )

    def run_erasure():
        erase_shoppers(
            old, make_table(spark, "erasure_requests", {"shopper_id": 1}), new
        )
        return new.lists.read()

    actual, n_bytes = run_with_shuffle_bytes(spark, run_erasure)
    assert actual == [
        (*row, len(ITEM_NAMES) - 1)
        for row in recompute_lists(spark, [ITEM_NAMES, *FAMILIES])
    ]
    assert n_bytes < pair_bytes


@pytest.mark.parametrize(
    ("max_names", "join"), [(1, "BroadcastHashJoin"), (0, "ShuffledHashJoin")]
)
def test_item_renaming_avoids_sort_merge_join(spark, monkeypatch, max_names, join):
    monkeypatch.setattr(successors, "MAX_BROADCAST_NAMES", max_names)
    name_mapping = spark.createDataFrame([("a", "c")], ["item", "final_name"])
    with configured(spark, NO_BROADCASTS):
        counts = successors.count_renamed_pairs(
            make_baskets(spark, "ab", "abc"), name_mapping
        )
        assert set(re.findall(r"\w+Join", physical_plan(counts))) == {join}
        assert collect_counts(counts) == {("b", "c"): 6}


def test_follow_files_reranks_only_updated_pairs(spark, tmp_path):
    def ingest_file(file_name, orders, k=10):
        inbox = write_files(
            tmp_path / "in",
            {file_name: "".join("|".join(["1", *items]) + "\n" for items in orders)},
        )
        return run_with_shuffle_bytes(
            spark,
            lambda: follow_files(
                spark, inbox, f"{tmp_path}/counts", f"{tmp_path}/lists", k
            ).read(),
        )

    new_orders = [["n000", "n599"]] * 2 + [["n001", "n011", "new"]]
    ingest_file("one", ORDERS)
    actual, n_bytes = ingest_file("two", new_orders)
    ranked, ranking_bytes = run_with_shuffle_bytes(
        spark, lambda: recommend_batch(CountTable(spark, f"{tmp_path}/counts").read())
    )
    assert (
        actual == ranked == recompute_lists(spark, ORDERS + new_orders)
        and n_bytes < ranking_bytes
    )
    assert ingest_file("three", ["ab"], k=12)[0] == recompute_lists(
        spark, [*ORDERS, *new_orders, "ab"], k=12
    )


@pytest.mark.parametrize(("partners", "n_versions"), [("xyz", 3), ("xxx", 2)])
def test_large_count_table_is_compacted_only_if_row_count_shrinks(
    spark, tmp_path, monkeypatch, partners, n_versions
):
    monkeypatch.setattr(tables, "FOLD_SAMPLE_BYTES", 4000)
    table = CountTable(spark, str(tmp_path))
    for partner in partners:
        table.add(
            make_counts(spark, *((name, partner, 2) for name in ITEM_NAMES)),
            Weighting.PAIRS,
        )
    assert len(table.live_versions()) == n_versions
    assert collect_counts(table.read()) == brute_force_counts(
        [name, partner] for name in ITEM_NAMES for partner in partners
    )


def test_micro_batch_shuffles_pairs_only_for_aggregation(spark, tmp_path, pair_bytes):
    def process_batch(batch_id, orders):
        update_advice(
            make_baskets(spark, *orders).select("items"),
            batch_id,
            str(tmp_path),
            Weighting.PAIRS,
        )
        return list_table(spark, str(tmp_path)).read()

    process_batch(0, ORDERS[1:])
    actual, n_bytes = run_with_shuffle_bytes(
        spark, lambda: process_batch(1, ORDERS[:1])
    )
    assert actual == recompute_lists(spark, ORDERS) and n_bytes < 1.3 * pair_bytes


def test_answer_requests_prunes_irrelevant_pairs_before_aggregation(spark, pair_bytes):
    requests = make_table(spark, "advice_requests", {"request_id": 1, "item": "item7"})
    counts = count_pairs(make_baskets(spark, ["a", "item7", "n000"], *ORDERS))
    actual, n_bytes = run_with_shuffle_bytes(
        spark, lambda: answer_requests(requests, counts)
    )
    assert (
        actual == [(1, 1, "ok", "a", 2), (1, 2, "ok", "n000", 2)]
        and n_bytes < pair_bytes / 4
    )


def test_partition_count_for_long_baskets_scales_with_table_size(spark, monkeypatch):
    orders = [ITEM_NAMES[:150], *FAMILIES]
    cores = spark.sparkContext.defaultParallelism
    baskets = cluster.materialize(make_baskets(spark, *orders))
    monkeypatch.setattr(
        cluster, "PORTION_BYTES", cluster._estimate_input_bytes(baskets) / cores / 2.5
    )
    counts = count_stripes(baskets)
    assert (
        re.findall(r"RoundRobinPartitioning\((\d+)\)", physical_plan(counts))
        == [str(3 * cores)] * 2
    )
    assert collect_counts(counts) == brute_force_counts(orders, "stripes")


@pytest.fixture
def treat_as_large(spark, monkeypatch):
    """Return a function that sizes stored baskets at two partitions per core, forcing pair counting by owner item."""

    def shrink_partition_size(baskets):
        cores = spark.sparkContext.defaultParallelism
        monkeypatch.setattr(
            cluster,
            "PORTION_BYTES",
            int(cluster._estimate_input_bytes(baskets) / cores / 1.5),
        )

    return shrink_partition_size


def test_encoded_stripes_shuffle_fewer_bytes_than_arrays(spark, treat_as_large):
    rng = random.Random(1)
    catalogue = [f"item{n}" for n in range(100_000, 200_000)]
    orders = [sorted(rng.sample(catalogue, 12)) for _ in range(3000)]
    baskets = cluster.materialize(make_baskets(spark, *orders))
    treat_as_large(baskets)
    exploded = baskets.selectExpr("items", "posexplode(items) AS (place, owner)")
    stripes = exploded.selectExpr(
        "owner", "slice(items, place + 2, 12) AS partners"
    ).filter("size(partners) > 0")
    _, array_bytes = run_with_shuffle_bytes(
        spark,
        lambda: stripes.repartition(
            4 * cluster.estimate_partition_count(baskets), "owner"
        ),
    )
    # This call eagerly finds the most frequent items in a separate shuffle, which is not measured.
    counts = count_together(baskets)
    actual, n_bytes = run_with_shuffle_bytes(spark, lambda: counts)
    assert actual == sorted(
        (*pair, cnt) for pair, cnt in brute_force_counts(orders, "baskets").items()
    )
    assert n_bytes < 0.9 * array_bytes


def test_stripe_encoding_preserves_arbitrary_item_names(spark, treat_as_large):
    # Synthetic edge-case names: empty, containing the separator, non-ASCII, and invalid UTF-8.
    separator = PARTNER_SEPARATOR.encode()
    edge_case_names = [
        b"",
        separator,
        b"x" + separator + b"y",
        b"x" + separator,
        "\u00e9".encode(),
        b"\xfe",
        b"\xff",
        None,
    ]
    best_sellers = [name.encode() for name in ITEM_NAMES]
    orders = [(best_sellers,), *(([b"a", b"b", name],) for name in edge_case_names)]
    binary_df = spark.createDataFrame(orders, "items array<binary>")
    baskets = cluster.materialize(binary_df.select(col("items").cast("array<string>")))

    def collect_hex_counts():
        return collect_rows(
            count_together(baskets).selectExpr(
                "hex(item_a) AS a", "hex(item_b) AS b", "cnt"
            )
        )

    expected = collect_hex_counts()
    treat_as_large(baskets)
    assert collect_hex_counts() == expected


def test_pagerank_on_large_table_matches_reference_sql(
    spark, small_warehouse, treat_as_large, monkeypatch
):
    monkeypatch.setattr("basketweave.operators.counts.MIN_BEST_SELLERS", 1)
    treat_as_large(read_table(spark, small_warehouse, "baskets"))
    assert_same_rows(
        collect_rows(item_pagerank(spark, small_warehouse)),
        sql_rows(small_warehouse, ITEM_PAGERANK_SQL),
    )


def test_pagerank_shuffles_ranked_lists_only_to_assign_neighbor_ids(spark):
    neighbors = spark.range(100_000).selectExpr(
        "md5(string(id % 10000)) AS item",
        "md5(string(pmod(hash(id), 10000))) AS neighbor",
        "1 + id % 7 AS cnt",
    )
    _, ranking_bytes = run_with_shuffle_bytes(spark, lambda: top_k_neighbors(neighbors))
    scores, n_bytes = run_with_shuffle_bytes(
        spark, lambda: graph.pagerank(top_k_neighbors(neighbors), iterations=1)
    )
    assert len(scores) == 10_000 and sum(score for _, score in scores) == pytest.approx(
        1
    )
    assert n_bytes < 2.5 * ranking_bytes
