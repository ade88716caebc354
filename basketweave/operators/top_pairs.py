"""Exact top-k pairs per group of baskets, with support-based pruning to skip most infrequent pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from basketweave.cluster import materialize, materialize_with_metrics
from basketweave.operators.baskets import item_support
from basketweave.operators.counts import PAIR_KEY, count_together
from basketweave.operators.recommend import LIST_LENGTH
from basketweave.operators.skew import lookup, top_k

RANKED_PAIR_COLUMNS = ["rank", *PAIR_KEY, "cnt"]
CANDIDATES_PER_RANK = 3


def top_pairs_by_full_count(
    baskets: DataFrame, per: Sequence[str], k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` pairs by basket count for each ``per`` group, as ``rank, item_a, item_b, cnt``."""
    return top_k(count_together(baskets, per), per, [desc("cnt"), *PAIR_KEY], k).select(
        *per, *RANKED_PAIR_COLUMNS
    )


def top_pairs(
    baskets: DataFrame, per: Sequence[str], k: int = LIST_LENGTH
) -> DataFrame:
    """Return the same rows as ``top_pairs_by_full_count`` using two scans with small shuffles.

    The ``per`` columns must not be null.

    A pair's count is bounded by the support of its less frequent item, so only each group's best sellers are
    paired at first. That ranking is final if the k-th pair's count exceeds the support of every excluded item.
    The remaining groups fall back to a full count.
    """
    n_candidates = CANDIDATES_PER_RANK * k
    is_candidate = col("rank") <= n_candidates
    candidates = materialize(
        top_k(
            item_support(baskets, *per),
            per,
            [desc("support"), "item"],
            n_candidates + 1,
        )
        .groupBy(*per)
        .agg(
            collect_list(when(is_candidate, col("item"))).alias("leaders"),
            F.max(when(~is_candidate, col("support"))).alias("next_support"),
        )
    )
    pruned_baskets = lookup(baskets, candidates, per).withColumn(
        "items", array_intersect("leaders", "items")
    )
    rankings = (
        top_pairs_by_full_count(pruned_baskets, per, k)
        .groupBy(*per)
        .agg(
            collect_list(struct(*RANKED_PAIR_COLUMNS)).alias("places"),
            F.max(when(col("rank") == k, col("cnt"))).alias("last_cnt"),
        )
    )
    is_final = col("next_support").isNull() | (
        coalesce("last_cnt", lit(0)) > col("next_support")
    )
    rankings, metrics = materialize_with_metrics(
        candidates.join(rankings, list(per), "left"), n_open=count_if(~is_final)
    )

    final_pairs = rankings.filter(is_final).select(*per, inline("places"))
    if not metrics["n_open"]:
        return final_pairs
    fallback_baskets = lookup(baskets, rankings.filter(~is_final), per, "left_semi")
    return final_pairs.unionByName(top_pairs_by_full_count(fallback_baskets, per, k))
