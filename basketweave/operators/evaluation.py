"""Evaluate the accuracy, stability and coverage of recommendation lists."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_intersect,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    get,
    inline,
    lag,
    lit,
    size,
    try_divide,
    when,
)

from basketweave.cluster import repartition_by_input_size, materialize
from basketweave.functions.calendar import utc_month
from basketweave.functions.items import distinct_items, array_length
from basketweave.functions.nulls import all_not_null
from basketweave.operators.baskets import explode_distinct_items, item_support
from basketweave.operators.counts import PAIR_KEY, count_together
from basketweave.operators.pairs import symmetrize_pairs, explode_basket_items
from basketweave.operators.recommend import (
    LIST_LENGTH,
    top_k_neighbors,
    collect_in_rank_order,
    recommend_batch,
)
from basketweave.operators.skew import find_hot_keys, lookup, top_k


def support_and_exposure(
    baskets: DataFrame, products: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Count the baskets, co-purchased items and recommendation list appearances of each sold or catalog item."""
    counts = materialize(count_together(baskets))
    sales = baskets.select(distinct_items().alias("items")).select(
        explode("items").alias("item"),
        lit(1).alias("n_baskets"),
        (size("items") == 1).cast("int").alias("n_alone"),
    )
    recommendations = recommend_batch(repartition_by_input_size(counts, *PAIR_KEY), k=k)
    metrics = products.select("item", lit(True).alias("listed"))
    for metric_df in (
        sales,
        symmetrize_pairs(counts).select("item", lit(1).alias("n_partners")),
        recommendations.select(col("neighbor").alias("item"), lit(1).alias("n_lists")),
    ):
        metrics = metrics.unionByName(metric_df, allowMissingColumns=True)
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in metrics.columns[2:]]
    return metrics.groupBy("item").agg((count("listed") > 0).alias("listed"), *totals)


def holdout_hit_rate(
    baskets: DataFrame, cutoff: datetime, k: int = LIST_LENGTH
) -> DataFrame:
    """Compare the hit rate of co-purchase recommendations (``together``) with a best-seller baseline (``popular``).

    Both are trained on baskets before ``cutoff`` and tested on baskets from ``cutoff`` onward. Each item in a
    test basket with at least two distinct items is a trial, and is a hit if the basket contains one of its
    recommendations. Returns one row per method and list length from 1 to ``k``.
    """
    train = baskets.filter(col("ordered_at") < cutoff)
    recommendations = (
        recommend_batch(count_together(train), k=k)
        .groupBy("item")
        .agg(collect_in_rank_order("neighbor").alias("together"))
    )
    # Take k + 1 best sellers, because an item is excluded from its own recommendations.
    best_sellers = top_k(item_support(train), [], [desc("support"), "item"], k + 1).agg(
        collect_in_rank_order("item")
    )

    test = baskets.filter(col("ordered_at") >= cutoff).select(
        distinct_items().alias("items")
    )
    test = test.filter(size("items") >= 2)
    trials = lookup(
        explode_basket_items(test),
        recommendations,
        "item",
        "left",
        find_hot_keys(explode_distinct_items(test), "item"),
    )
    trials = trials.withColumn(
        "popular", array_remove(best_sellers.scalar(), col("item"))
    )

    methods = ("together", "popular")
    first_hit_ranks = trials.select(
        *(
            array_position(method, get(array_intersect(method, "items"), 0)).alias(
                method
            )
            for method in methods
        )
    )
    hit_counts = [
        expr(f"struct('{method}', {length}L, count_if({method} <= {length}))")
        for method in methods
        for length in range(1, k + 1)
    ]
    return (
        first_hit_ranks.agg(
            count("*").alias("n_trials"), array(*hit_counts).alias("hits")
        )
        .select("n_trials", inline("hits").alias("method", "k", "n_hits"))
        .select(
            "method",
            "k",
            "n_trials",
            "n_hits",
            try_divide("n_hits", "n_trials").alias("hit_rate"),
        )
    )


def list_churn(baskets: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Compare each item's recommendation list with that of the previous calendar month, where both exist."""
    monthly_baskets = baskets.filter(all_not_null("ordered_at")).select(
        utc_month("ordered_at").alias("month_start"), "items"
    )
    monthly_lists = (
        top_k_neighbors(
            symmetrize_pairs(count_together(monthly_baskets, per=["month_start"])),
            k=k,
            per=["month_start"],
        )
        .groupBy("month_start", "item")
        .agg(collect_in_rank_order("neighbor").alias("later"))
    )
    month_window = Window.partitionBy("item").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    transitions = monthly_lists.withColumn(
        "earlier", when(is_consecutive, lag("later").over(month_window))
    ).filter(all_not_null("earlier"))
    n_kept = array_length(array_intersect("earlier", "later"))
    return transitions.select(
        "item",
        "month_start",
        n_kept.alias("n_kept"),
        (array_length("later") - n_kept).alias("n_new"),
        (array_length("earlier") - n_kept).alias("n_dropped"),
        (col("earlier")[0] != col("later")[0]).alias("top_changed"),
    )


def get_distinct_picks(requests: DataFrame) -> DataFrame:
    """Return the deduplicated requests that resulted in a pick: ``request_id, item, picked_item, requested_at``."""
    required_cols = ["item", "picked_item", "requested_at"]
    return (
        requests.filter(all_not_null(*required_cols))
        .select("request_id", *required_cols)
        .distinct()
    )


def compute_pick_ranks(
    requests: DataFrame, baskets: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute the rank distribution of picks in recommendation lists rebuilt at the start of each month.

    Rank 0 means the picked item was not on the list. Pair counts are computed once, by month received, and an
    item's list is ranked only for the months in which it was requested.
    """
    pick_counts = materialize(
        get_distinct_picks(requests)
        .groupBy(
            utc_month("requested_at").alias("month_start"),
            "item",
            col("picked_item").alias("neighbor"),
        )
        .agg(count("*").alias("n_requests"))
    )
    monthly_baskets = baskets.select(utc_month("received_at").alias("arrived"), "items")
    requested_months = pick_counts.groupBy("item").agg(
        collect_set("month_start").alias("months")
    )
    prior_counts = (
        lookup(
            symmetrize_pairs(count_together(monthly_baskets, per=["arrived"])),
            requested_months,
            "item",
        )
        .withColumn("month_start", explode("months"))
        .filter(col("arrived") < col("month_start"))
        .groupBy("month_start", "item", "neighbor")
        .agg(F.sum("cnt").alias("cnt"))
    )
    recommendations = top_k_neighbors(prior_counts, k=k, per=["month_start"])
    return (
        pick_counts.join(recommendations, ["month_start", "item", "neighbor"], "left")
        .groupBy("month_start", coalesce("rank", lit(0)).alias("pick_rank"))
        .agg(F.sum("n_requests").alias("n_requests"))
        .withColumn(
            "share",
            col("n_requests")
            / F.sum("n_requests").over(Window.partitionBy("month_start")),
        )
    )
