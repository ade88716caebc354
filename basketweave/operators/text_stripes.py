"""Count pairs in basket text using stripes, which pack an item's partners into one string per basket to cut shuffle size.

Each pair is aggregated in the partition of one of its items. To avoid skew, best sellers are never used as the
partition key: the few pairs made up of two best sellers are aggregated separately, keyed by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, concat, desc, inline, size

from basketweave.cluster import estimate_partition_count, get_parallelism
from basketweave.functions.items import item_frequencies
from basketweave.functions.lines import split_fields, join_items
from basketweave.functions.reuse import bind, evaluate_once
from basketweave.functions.weights import Weighting
from basketweave.operators.baskets import item_support, parse_baskets
from basketweave.operators.counts import PAIR_KEY, count_weighted
from basketweave.operators.pairs import (
    canonical_pairs,
    is_long_line,
    expand_with_following_elements,
)

# Any item outside the top 200 accounts for less than 0.5% of all purchases.
N_BEST_SELLERS = 200


def _stripe_columns(entry: Column, later: Column) -> list[Column]:
    partners = join_items(later["item"]).alias("partners")
    return [
        entry["item"].alias("item"),
        entry["n"].alias("n"),
        partners,
        later["n"].alias("occurrences"),
    ]


def _sum_per_item(stripes: DataFrame, weighting: Weighting) -> DataFrame:
    repartitioned = stripes.repartition(
        max(estimate_partition_count(stripes), get_parallelism(stripes.sparkSession)),
        "item",
    )
    entry = inline(arrays_zip(split_fields("partners"), "occurrences")).alias(
        "partner", "n_partner"
    )
    entries = repartitioned.select("item", "n", entry).selectExpr(
        "item",
        "partner",
        "if(item < partner, n, n_partner) AS m_a",
        "if(item < partner, n_partner, n) AS m_b",
    )
    pair_counts = entries.groupBy("item", "partner").agg(
        Weighting(weighting).total().alias("cnt")
    )
    return canonical_pairs(pair_counts, "item", "partner").select(*PAIR_KEY, "cnt")


def count_text_in_stripes(
    lines: DataFrame, weighting: Weighting, col: str = "line_text"
) -> DataFrame:
    """Return the same rows as ``count_text_baskets`` with a much smaller shuffle.

    ``lines`` is scanned three times, so it should be file-backed or materialized.
    """
    baskets = parse_baskets(lines, col).select(col, "items")
    is_long = is_long_line(col)
    top_items = (
        item_support(baskets).orderBy(desc("support"), "item").limit(N_BEST_SELLERS)
    )
    best_sellers = [row["item"] for row in top_items.collect()]

    def move_best_sellers_to_end(entries: Column) -> Column:
        other_entries = F.filter(
            entries, lambda entry: ~entry["item"].isin(best_sellers)
        )
        return concat(
            other_entries,
            F.filter(entries, lambda entry: entry["item"].isin(best_sellers)),
        )

    stripes = expand_with_following_elements(
        baskets,
        bind(item_frequencies(), move_best_sellers_to_end),
        _stripe_columns,
        is_long,
        summed=False,
    )
    stripes = stripes.filter(
        ~F.col("item").isin(best_sellers) & (size("occurrences") > 0)
    )
    best_seller_baskets = baskets.withColumn(
        "items", evaluate_once(F.filter("items", lambda item: item.isin(best_sellers)))
    )
    return _sum_per_item(stripes, weighting).unionByName(
        count_weighted(best_seller_baskets, weighting, is_long=is_long)
    )
