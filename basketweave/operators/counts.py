"""Count item pairs, using the pair as the shuffle key with map-side partial aggregation.

On large tables few pairs repeat within a partition, so ``count_together`` shuffles partner lists (stripes) instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    desc,
    explode_outer,
    greatest,
    is_valid_utf8,
    least,
    lit,
    size,
    sort_array,
    split,
    when,
)

from basketweave.cluster import materialize_with_small_splits, estimate_partition_count
from basketweave.functions.items import distinct_items
from basketweave.functions.weights import Weighting, checked_sum
from basketweave.operators.baskets import explode_distinct_items, parse_baskets
from basketweave.operators.pairs import (
    is_long_line,
    item_pairs,
    tallied_pairs,
    tallied_pairs_for_item,
    expand_with_following_elements,
)

PAIR_KEY = ["item_a", "item_b"]
# This many items form few enough distinct pairs for partial aggregation to be effective in any task.
MIN_BEST_SELLERS = 256
# Use smaller partitions: a final aggregation task holds its sums twice and also runs the downstream operators.
PARTITION_MULTIPLIER = 4
PARTNER_SEPARATOR = "\x1f"


def sum_pairs(
    pairs: DataFrame, weighting: Weighting, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate one row per basket and pair into pair counts, grouped by the ``per`` columns."""
    return pairs.groupBy(*per, *PAIR_KEY).agg(Weighting(weighting).total().alias("cnt"))


def count_weighted(
    baskets: DataFrame,
    weighting: Weighting,
    per: Sequence[str] = (),
    is_long: Column | None = None,
) -> DataFrame:
    """Count the pairs in ``baskets`` with the given weighting, grouped by the ``per`` columns."""
    generate_pairs = item_pairs if weighting == Weighting.BASKETS else tallied_pairs
    return sum_pairs(generate_pairs(baskets, is_long), weighting, per)


def count_text_baskets(
    lines: DataFrame, weighting: Weighting, col: str = "line_text"
) -> DataFrame:
    """Parse text lines into baskets and count their pairs."""
    return count_weighted(
        parse_baskets(lines, col), weighting, is_long=is_long_line(col)
    )


def count_pairs(baskets: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count pairs with the pairs weighting: ``a,b`` gives 2 and ``a,a,b`` gives 4."""
    return count_weighted(baskets, Weighting.PAIRS, per)


def count_stripes(baskets: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count pairs with the stripes weighting, without building a map: ``a,a,b`` gives 1 and ``a,b,b`` gives 2."""
    return count_weighted(baskets, Weighting.STRIPES, per)


def count_together(baskets: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count the baskets that contain both items of each pair."""
    n_partitions = estimate_partition_count(baskets)
    if n_partitions <= baskets.sparkSession.sparkContext.defaultParallelism:
        return count_weighted(baskets, Weighting.BASKETS, per)
    return _count_by_owner(
        baskets.select(*per, "items"), per, PARTITION_MULTIPLIER * n_partitions
    )


def _top_items_by_pair_count(baskets: DataFrame, n_items: int) -> list[Column]:
    """Return the ``n_items`` items that generate the most pairs, as literal columns."""
    basket_items = explode_distinct_items(
        baskets.withColumn("_size", size("items")), "_size"
    )
    pairs_per_item = basket_items.groupBy("item").agg(
        F.sum(F.col("_size") - 1).alias("load")
    )
    return [
        lit(row["item"])
        for row in pairs_per_item.orderBy(desc("load"), "item").take(n_items)
    ]


def _shuffle_by_owner(stripes: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition non-empty ``_partners`` arrays by ``_owner``.

    Per-element padding and offsets roughly double the size of a string array, so it is serialized as one
    delimited string for the shuffle. Arrays that would not round-trip are shuffled unchanged.
    """
    if dict(stripes.dtypes)["_partners"] != "array<string>":
        return stripes.repartition(n_partitions, "_owner")
    partners = F.col("_partners")
    serialized = concat_ws(PARTNER_SEPARATOR, partners)
    can_round_trip = is_valid_utf8(serialized) & ~concat_ws("", partners).contains(
        PARTNER_SEPARATOR
    )
    return (
        stripes.withColumn("_text", when(can_round_trip, serialized))
        .withColumn("_partners", when(F.col("_text").isNull(), partners))
        .repartition(n_partitions, "_owner")
        .withColumn("_partners", coalesce(partners, split("_text", PARTNER_SEPARATOR)))
        .drop("_text")
    )


def _count_by_owner(
    baskets: DataFrame, per: Sequence[str], n_partitions: int
) -> DataFrame:
    """Compute ``count_together`` by generating and summing each pair in its owner's partition, avoiding a pair shuffle.

    A pair's owner is its smaller item, or the other item if the smaller is a hot item (a best seller). There are at
    least as many hot items as partitions, which limits skew: no owner has much more than an average partition's
    load. Pairs of two hot items use the regular aggregation.

    The sorted baskets are materialized in small splits, because the stripes generated from a full-size split would
    spill during the shuffle write.
    """
    hot_items = _top_items_by_pair_count(baskets, max(n_partitions, MIN_BEST_SELLERS))
    hot_subset = F.filter(distinct_items(), lambda item: item.isin(hot_items))
    cold_subset = F.filter(distinct_items(), lambda item: ~item.isin(hot_items))
    sorted_baskets = baskets.filter("size(items) >= 2").withColumn(
        "items", concat(sort_array(cold_subset), sort_array(hot_subset))
    )
    stripes = expand_with_following_elements(
        materialize_with_small_splits(sorted_baskets),
        F.col("items"),
        lambda item, following: [item.alias("_owner"), following.alias("_partners")],
        summed=False,
    )
    shuffled = _shuffle_by_owner(
        stripes.filter(~F.col("_owner").isin(hot_items) & (size("_partners") > 0)),
        n_partitions,
    )
    # The arrays are never empty. A plain explode would push an emptiness check ahead of the shuffle,
    # concatenating and splitting each array an extra time.
    pairs = shuffled.select(
        *per,
        F.col("_owner").alias("item_a"),
        explode_outer("_partners").alias("item_b"),
    )
    counts = sum_pairs(pairs, Weighting.BASKETS, per)
    hot_counts = count_weighted(
        baskets.withColumn("items", hot_subset), Weighting.BASKETS, per
    )
    return counts.withColumns(
        {"item_a": least(*PAIR_KEY), "item_b": greatest(*PAIR_KEY)}
    ).unionByName(hot_counts)


def count_pairs_with_item(
    baskets: DataFrame,
    item: str,
    weighting: Weighting = Weighting.PAIRS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Count the pairs that contain ``item``, without generating any other pairs."""
    return sum_pairs(
        tallied_pairs_for_item(baskets.select(*per, "items"), item), weighting, per
    )


def aggregate_all_weightings(pairs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate tallied pairs into ``n_baskets, pairs_cnt, stripes_cnt`` and any ``extra_aggs`` in one pass."""
    return pairs.groupBy(*PAIR_KEY).agg(
        Weighting.BASKETS.total().alias("n_baskets"),
        Weighting.PAIRS.total().alias("pairs_cnt"),
        Weighting.STRIPES.total().alias("stripes_cnt"),
        *extra_aggs,
    )


def merge_counts(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Sum count tables that use the same weighting. Equals a full recount if no basket is split across inputs."""
    all_counts = reduce(
        DataFrame.unionByName,
        (counts.select(*PAIR_KEY, "cnt") for counts in (first, *others)),
    )
    return all_counts.groupBy(*PAIR_KEY).agg(checked_sum("cnt").alias("cnt"))


def pairs_with_item(counts: DataFrame, item: str) -> DataFrame:
    """Return the rows where either item equals ``item``. On a stored table, the filter is pushed down to the scan."""
    return counts.filter((F.col("item_a") == item) | (F.col("item_b") == item))
