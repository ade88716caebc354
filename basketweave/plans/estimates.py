"""Plans for approximate aggregations and searches that avoid building the full count table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.cluster import materialize, new_scratch_path
from basketweave.jobs.pair_summary import PairSummary
from basketweave.operators import estimates, near_duplicates
from basketweave.operators.baskets import group_into_baskets
from basketweave.operators.count_lines import parse_archived_counts
from basketweave.operators.pairs import canonical_pairs
from basketweave.plans import sql_parts as sql
from basketweave.sources.warehouse import read_table


def approx_partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct partners per item, to size its stripe and the count table before building them."""
    return estimates.partner_counts(read_table(spark, data_dir, "order_entries"))


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters (pairs in at least 0.5% of baskets) without keeping a counter for every pair."""
    return estimates.heavy_pairs(
        read_table(spark, data_dir, "baskets")
    ).withColumnRenamed("cnt", "est_cnt")


APPROX_HEAVY_PAIRS_SQL = f"""
    SELECT item_a, item_b, cnt AS est_cnt FROM ({sql.COOCCURRENCE_COUNTS})
    WHERE 200 * cnt >= (SELECT count(*) FROM baskets)"""


def approx_pair_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often each requested and picked item were bought together, from a persisted fixed-size sketch."""
    summary = PairSummary(spark, new_scratch_path(spark, "pair-summary"))
    summary.add(read_table(spark, data_dir, "baskets"))
    return summary.estimate(
        canonical_pairs(
            read_table(spark, data_dir, "advice_requests"), "item", "picked_item"
        )
    )


def sampled_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the count table from a 10% random sample of the orders."""
    return estimates.sampled_counts(read_table(spark, data_dir, "order_entries"))


def near_duplicate_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate baskets, such as edited resubmissions, which inflate counts."""
    return near_duplicates.near_duplicate_baskets(
        read_table(spark, data_dir, "baskets")
    )


NEAR_DUPLICATE_BASKETS_SQL = """
    WITH sets AS (SELECT list_sort(list_distinct(items)) AS members, min(basket_id) AS id, count(*) AS copies
                  FROM baskets GROUP BY 1 HAVING len(members) >= 5),
    m AS (SELECT id, copies, len(members) AS size, unnest(members) AS item FROM sets)
    SELECT a.id AS basket_a, b.id AS basket_b, count(*) / (a.size + b.size - count(*)) AS jaccard,
           a.copies AS copies_a, b.copies AS copies_b
    FROM m a JOIN m b ON a.item = b.item AND a.id < b.id AND 5 * a.size >= 4 * b.size AND 5 * b.size >= 4 * a.size
    GROUP BY a.id, b.id, a.size, b.size, a.copies, b.copies HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly similar item pairs without counting every co-occurrence of the best sellers."""
    return estimates.similar_pairs(
        materialize(group_into_baskets(read_table(spark, data_dir, "order_entries")))
    )


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the stored counts in each result folder, to help choose a pruning threshold."""
    return estimates.count_quantiles(
        parse_archived_counts(read_table(spark, data_dir, "count_lines")), "folder"
    )


def approx_pair_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct shoppers per frequent pair, to distinguish broad appeal from a few repeat buyers."""
    return estimates.pair_reach(read_table(spark, data_dir, "baskets"))
