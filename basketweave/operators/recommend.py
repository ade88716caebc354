"""Recommend the items most frequently bought with a given item.

Ties at the top-k cutoff are common, so every ranking breaks ties by item name and is deterministic on any cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    collect_list,
    count_if,
    desc,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from basketweave.cluster import materialize, materialize_with_metrics
from basketweave.functions.items import ITEM_PREFIX, MAX_ITEM_ID, is_valid_item
from basketweave.functions.weights import Weighting
from basketweave.operators.bloom import likely_members
from basketweave.operators.counts import PAIR_KEY, pairs_with_item
from basketweave.operators.pairs import symmetrize_pairs
from basketweave.operators.skew import lookup, top_k

LIST_LENGTH = 10
# Broadcast limits for top-k cutoff rows: approximate row count, and combined bytes of each row's two item names.
MAX_FLOORS = 500_000
MAX_FLOOR_BYTES = 96


def recommend(counts: DataFrame, item: str, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` pairs containing ``item`` as ``rank, item_a, item_b, cnt``."""
    return top_k(pairs_with_item(counts, item), [], [desc("cnt"), *PAIR_KEY], k).select(
        "rank", *PAIR_KEY, "cnt"
    )


def recommend_per_group(
    counts: DataFrame, item: str, group_col: str = "source_file", k: int = LIST_LENGTH
) -> DataFrame:
    """Apply ``recommend`` within each group, such as a result file, store or day, with no overall limit."""
    ranked = top_k(
        pairs_with_item(counts, item), [group_col], [desc("cnt"), *PAIR_KEY], k
    )
    return ranked.select(group_col, "rank", *PAIR_KEY, "cnt")


def compare_recommendations(
    models: Mapping[str, DataFrame], item: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Compare the ``recommend`` results of several labelled count tables.

    ``other_rank`` is the pair's best rank in any other model, or null if no other model recommends it.
    """
    labelled_counts = [
        counts.select(lit(str(name)).alias("model"), *PAIR_KEY, "cnt")
        for name, counts in models.items()
    ]
    recommendations = recommend_per_group(
        reduce(DataFrame.unionByName, labelled_counts), item, "model", k
    )
    ranks_by_pair = recommendations.groupBy(*PAIR_KEY).agg(
        collect_list(struct("model", "rank", "cnt")).alias("placings")
    )
    other_model_ranks = F.filter(
        "placings", lambda entry: entry["model"] != F.col("model")
    )
    return ranks_by_pair.select("*", inline("placings")).select(
        "model",
        "rank",
        *PAIR_KEY,
        "cnt",
        array_min(other_model_ranks["rank"]).alias("other_rank"),
    )


def top_k_neighbors(
    neighbors: DataFrame,
    score: Column | str = "cnt",
    k: int = LIST_LENGTH,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return each item's top ``k`` ``item, neighbor`` rows, ordered by ``score`` descending and then by name."""
    score = F.col(score) if isinstance(score, str) else score
    leading_cols = [*per, "item", "rank", "neighbor"]
    ranked = top_k(neighbors, ["item", *per], [score.desc(), "neighbor"], k)
    return ranked.select(
        *leading_cols, *(name for name in neighbors.columns if name not in leading_cols)
    )


def prune_neighbors_by_cutoff(
    neighbors: DataFrame, top_neighbors: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Drop ``item, neighbor, cnt`` rows that rank below the item's k-th entry in ``top_neighbors``, without shuffling them.

    If there are too many cutoffs to broadcast, only items with the highest top counts are pruned, as they have the
    most neighbors. Other items keep all their rows, so the result must still be ranked.
    """
    rank = F.col("rank")
    cnt = F.col("cnt")
    cutoff_count = F.col("_floor")
    boundary_rows, metrics = materialize_with_metrics(
        top_neighbors.filter(rank.isin(1, k)), n_lists=count_if(rank == 1)
    )
    cutoffs = boundary_rows.filter(
        (rank == k)
        & (octet_length("item") + octet_length("neighbor") <= MAX_FLOOR_BYTES)
    )
    if metrics["n_lists"] > MAX_FLOORS:
        top_rows = boundary_rows.filter(rank == 1)
        keep_fraction = MAX_FLOORS / metrics["n_lists"]
        (threshold,) = top_rows.approxQuantile(
            "cnt", [1 - keep_fraction], keep_fraction / 10
        )
        cutoffs = cutoffs.join(
            top_rows.filter(cnt > threshold).hint("shuffle_hash"), "item", "left_semi"
        )
    cutoffs = cutoffs.select(
        "item", cnt.alias("_floor"), F.col("neighbor").alias("_last")
    )
    meets_cutoff = (
        cutoff_count.isNull()
        | (cnt > cutoff_count)
        | ((cnt == cutoff_count) & (F.col("neighbor") <= F.col("_last")))
    )
    return (
        neighbors.join(broadcast(cutoffs), "item", "left")
        .filter(meets_cutoff)
        .drop("_floor", "_last")
    )


def _filter_to_incomplete_lists(
    neighbors: DataFrame, top_neighbors: DataFrame, items: DataFrame, k: int
) -> DataFrame:
    """Filter ``neighbors``, without shuffling them, to ``items`` with under ``k`` results. May keep false positives."""
    incomplete_items = items.join(
        top_neighbors.filter(F.col("rank") == k), "item", "left_anti"
    )
    return likely_members(neighbors, incomplete_items, "item")


def contenders(
    neighbors: DataFrame,
    weighting: Weighting,
    k: int = LIST_LENGTH,
    items: DataFrame | None = None,
) -> DataFrame:
    """Prune stored ``item, neighbor, cnt`` rows without changing their ``top_k_neighbors``. Reads the input twice.

    Most pairs co-occur only once. Recurring pairs are ranked first, and if they fill an item's top ``k``, its other
    rows need no sort or shuffle. Passing all ``items`` makes this pruning work for any number of items.
    """
    is_recurring = F.col("cnt") > Weighting(weighting).unit
    top_recurring = materialize(top_k_neighbors(neighbors.filter(is_recurring), k=k))
    if items is None:
        remaining_candidates = prune_neighbors_by_cutoff(
            neighbors.filter(~is_recurring), top_recurring, k
        )
    else:
        remaining_candidates = _filter_to_incomplete_lists(
            neighbors.filter(~is_recurring), top_recurring, items, k
        )
    return remaining_candidates.unionByName(top_recurring.drop("rank"))


def recommend_batch(
    counts: DataFrame,
    requests: DataFrame | None = None,
    k: int = LIST_LENGTH,
    items: DataFrame | None = None,
    weighting: Weighting = Weighting.BASKETS,
) -> DataFrame:
    """Return ``item, rank, neighbor, cnt`` recommendations for all items, or only for those in ``requests``.

    Map-side top-k pruning weakens as the counts are spread over more tasks, until nearly every pair is shuffled twice.
    Passing ``items``, which must include every counted item and may contain duplicates, avoids this: pairs that recur
    under ``weighting`` are ranked first, and the rest are shuffled only for items with fewer than ``k`` results.
    """
    neighbors = symmetrize_pairs(counts.select(*PAIR_KEY, "cnt"))
    if requests is not None:
        neighbors = lookup(
            neighbors, requests.select("item").distinct(), "item", "left_semi"
        )
    if items is not None:
        # Joins infer this filter on only some branches. Applying it to all of them enables exchange reuse.
        neighbors = neighbors.filter(F.col("item").isNotNull())
        is_recurring = F.col("cnt") > Weighting(weighting).unit
        top_recurring = top_k_neighbors(neighbors.filter(is_recurring), k=k)
        remaining_candidates = _filter_to_incomplete_lists(
            neighbors.filter(~is_recurring),
            top_recurring,
            items.select("item").distinct(),
            k,
        )
        neighbors = remaining_candidates.unionByName(top_recurring.drop("rank"))
    return top_k_neighbors(neighbors, k=k)


def collect_in_rank_order(col_name: str) -> Column:
    """Return an aggregate expression that collects a column into an array ordered by ``rank``."""
    return sort_array(collect_list(struct("rank", col_name)))[col_name]


def recommend_for_valid_items(counts: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return recommendations for valid item names only. Neighbors of other items are never ranked.

    The first filter uses only the pair key, so it is pushed below the aggregation if ``counts`` is not yet computed.
    """
    eligible_pairs = counts.select(*PAIR_KEY, "cnt").filter(
        is_valid_item("item_a") | is_valid_item("item_b")
    )
    return top_k_neighbors(
        symmetrize_pairs(eligible_pairs).filter(is_valid_item("item")), k=k
    )


def validate_items(
    df: DataFrame,
    col: str = "item",
    prefix: str = ITEM_PREFIX,
    max_id: int = MAX_ITEM_ID,
) -> DataFrame:
    """Add an ``is_valid`` flag indicating whether ``col`` follows the advisor's item naming rule."""
    return df.withColumn("is_valid", is_valid_item(col, prefix, max_id))


def request_status(has_match: Column) -> Column:
    """Return ``ok``, ``no_match`` or ``invalid`` for a request's ``item``, given whether it has recommendations."""
    return (
        when(has_match, "ok")
        .when(is_valid_item("item"), "no_match")
        .otherwise("invalid")
    )


def answer_requests(
    requests: DataFrame, counts: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each request's recommendations, or a single row of rank 0 whose ``status`` explains why there are none.

    Rows that share a ``request_id`` are assumed to be duplicates. Names match exactly: ``item007`` is not ``item7``.
    """
    distinct_requests = requests.select("request_id", "item").distinct()
    return lookup(
        distinct_requests, recommend_for_valid_items(counts, k), "item", "left"
    ).select(
        "request_id",
        coalesce("rank", lit(0)).alias("rank"),
        request_status(F.col("rank").isNotNull()).alias("status"),
        "neighbor",
        "cnt",
    )
