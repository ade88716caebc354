"""Test that approximate results match exact results within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from fractions import Fraction
from itertools import combinations

import pytest

from basketweave.jobs.pair_summary import PairSummary
from basketweave.operators.near_duplicates import near_duplicate_baskets
from basketweave.plans import estimates as plans
from basketweave.plans import sql_parts as sql
from basketweave.plans.counting import CANONICAL_PAIRS_SQL
from tests.helpers import (
    make_baskets,
    brute_force_counts,
    make_counts,
    collect_rows,
    sql_rows,
)


@pytest.fixture(params=["odd_warehouse", "medium_warehouse"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_pair(rows):
    return {(a, b): value for a, b, value in rows}


def assert_distinct_counts_close(estimated, exact):
    """Assert that the last column, an approximate distinct count, is within tolerance and all others match."""
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    errors = [
        (abs(row[-1] - exact_row[-1]), exact_row[-1])
        for row, exact_row in zip(estimated, exact)
    ]
    assert (
        sum(error <= max(2, 0.05 * exact_count) for error, exact_count in errors)
        >= 0.95 * len(errors)
        > 0
    )
    assert all(error <= max(5, 0.25 * exact_count) for error, exact_count in errors)


def test_approx_partner_counts_are_within_tolerance(spark, data_dir):
    exact_sql = f"""WITH o AS ({sql.ORDER_ITEMS}) SELECT a.item, count(DISTINCT basket_id), count(DISTINCT b.item) - 1
                FROM o a JOIN o b USING (basket_id) GROUP BY 1"""
    assert_distinct_counts_close(
        collect_rows(plans.approx_partner_counts(spark, data_dir)),
        sql_rows(data_dir, exact_sql),
    )


def test_approx_pair_reach_is_within_tolerance(spark, data_dir):
    exact_sql = f"""
        WITH o AS (SELECT DISTINCT *, unnest([strftime({sql.to_utc("ordered_at")}, '%Y-%m'), 'all']) AS period
                   FROM ({sql.BASKET_ITEMS}) WHERE shopper_id NOTNULL AND ordered_at NOTNULL)
        SELECT period, a.item, b.item, count(*), count(DISTINCT a.shopper_id)
        FROM o a JOIN o b USING (period, basket_id) WHERE a.item < b.item GROUP BY ALL HAVING count(*) >= 10"""
    assert_distinct_counts_close(
        collect_rows(plans.approx_pair_reach(spark, data_dir)),
        sql_rows(data_dir, exact_sql),
    )


def test_approx_pair_lookup_never_underestimates_and_rarely_overestimates(
    spark, data_dir
):
    exact = index_by_pair(sql_rows(data_dir, sql.COOCCURRENCE_COUNTS))
    estimated = collect_rows(plans.approx_pair_lookup(spark, data_dir))
    requested_pairs = sql_rows(
        data_dir, f"SELECT DISTINCT item_a, item_b FROM ({CANONICAL_PAIRS_SQL})"
    )
    assert [row[:2] for row in estimated] == requested_pairs
    errors = [cnt - exact.get((a, b), 0) for a, b, cnt in estimated]
    assert min(errors) >= 0
    assert sum(
        error <= sum(exact.values()) / 100_000 for error in errors
    ) >= 0.99 * len(errors)


def test_incremental_sketch_matches_single_batch_sketch(spark, tmp_path):
    item_lists = ["abcdefgh", "abc", "hijklm", "ab"]
    single_batch = PairSummary(spark, str(tmp_path / "whole"), width=8, depth=2)
    single_batch.add(make_baskets(spark, *item_lists))
    PairSummary(spark, str(tmp_path / "parts"), width=8, depth=2).add(
        make_baskets(spark, *item_lists[:2])
    )
    incremental = PairSummary(spark, str(tmp_path / "parts"))
    incremental.add(make_baskets(spark, *item_lists[2:]))
    assert (
        collect_rows(incremental.read()) == collect_rows(single_batch.read())
        and single_batch.read().count() <= 16
    )
    assert (
        incremental.estimate(make_counts(spark, ("a", "b", 0))).first().est_cnt
        >= brute_force_counts(item_lists, "baskets")["a", "b"]
    )
    with pytest.raises(ValueError, match="has the shape"):
        PairSummary(spark, str(tmp_path / "parts"), width=16)


def test_approx_similar_items_finds_pairs_within_cosine_tolerance(spark, data_dir):
    cosine_sql = f"""SELECT item_a, item_b, cnt / sqrt(n_a * n_b) FROM ({sql.pairs_with_support(sql.ORDER_ITEMS)})
                  WHERE least(n_a, n_b) >= 5"""
    exact = index_by_pair(sql_rows(data_dir, cosine_sql))
    estimated = index_by_pair(collect_rows(plans.approx_similar_items(spark, data_dir)))
    assert estimated and {
        pair for pair, cosine in exact.items() if cosine >= 0.4
    } <= set(estimated)
    assert all(
        cosine >= 0.3 and abs(cosine - exact[pair]) <= 0.1
        for pair, cosine in estimated.items()
    )


def assert_quantiles_close(estimated, values_by_group):
    assert {(group, n) for group, _, n, _ in estimated} == {
        (group, len(values)) for group, values in values_by_group.items()
    }
    for group, permille, n, estimate in estimated:
        min_rank = bisect_left(values_by_group[group], estimate) + 1
        max_rank = bisect_right(values_by_group[group], estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - (n / 2000 + 1)
            <= n * permille / 1000
            <= max_rank + (n / 2000 + 1)
        )


def test_approx_count_quantiles_are_within_rank_tolerance(spark, data_dir):
    values_by_group = dict(
        sql_rows(
            data_dir,
            f"SELECT folder, list(cnt ORDER BY cnt) FROM ({sql.STORED_COUNTS}) GROUP BY 1",
        )
    )
    assert_quantiles_close(
        collect_rows(plans.approx_count_quantiles(spark, data_dir)), values_by_group
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(9, 10)])
def test_near_duplicates_match_brute_force_across_basket_sizes(spark, threshold):
    rng = random.Random(3)
    item_names = [f"i{n}" for n in range(120)]
    item_sets = []
    for size in [*range(5, 50), 61, 80, 100]:
        base_items = rng.sample(item_names, size)
        for _ in range(5):
            subset = rng.sample(base_items, size - rng.randrange(size // 4 + 1))
            item_sets.append(
                frozenset(subset + rng.sample(item_names, rng.randrange(3)))
            )
    first_ids = {
        items: item_sets.index(items) for items in item_sets if len(items) >= 5
    }
    expected = [
        (
            first_ids[a],
            first_ids[b],
            len(a & b) / len(a | b),
            item_sets.count(a),
            item_sets.count(b),
        )
        for a, b in combinations(first_ids, 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    ]
    assert (
        collect_rows(near_duplicate_baskets(make_baskets(spark, *item_sets), threshold))
        == expected
        != []
    )
