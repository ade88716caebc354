"""Find near-duplicate baskets with an exact set similarity join that avoids comparing all pairs.

Uses the extended prefix filter (Wang, Li and Feng, 2012). With items globally ordered by ascending frequency,
if each of two sets has at most ``slack`` items missing from the other, their first ``k`` common items are among
the first ``slack + k`` items of each. Every ``k``-combination of that prefix is hashed into a signature, and
only sets that share a signature are compared. ``k`` is as large as ``MAX_SIGNATURES`` allows: for typical
baskets it covers all items but one, which yields almost no false positives, even when many baskets share a
best seller.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from basketweave.cluster import materialize, repartition_evenly
from basketweave.functions.items import distinct_items
from basketweave.operators.skew import lookup

MAX_SIGNATURES = 32


def near_duplicate_baskets(
    baskets: DataFrame, min_jaccard: Fraction = Fraction(4, 5), min_items: int = 5
) -> DataFrame:
    """Return ``basket_a, basket_b, jaccard, copies_a, copies_b`` for pairs of baskets that meet ``min_jaccard``.

    Only baskets with at least ``min_items`` distinct items are compared. Baskets with identical item sets are
    deduplicated first, keeping the lowest id and the number of copies.
    """
    if not Fraction(1, 2) <= min_jaccard < 1:
        raise ValueError("min_jaccard must be at least one half and below one")
    item_sets = materialize(
        _sort_items_by_frequency(_distinct_sets(baskets, min_items))
    )
    larger_signatures = _signatures(item_sets, min_jaccard, as_larger=True).toDF(
        "larger", "n_larger", "signature"
    )
    smaller_signatures = _signatures(item_sets, min_jaccard, as_larger=False).toDF(
        "smaller", "n_smaller", "signature"
    )
    n_larger = col("n_larger")
    n_smaller = col("n_smaller")
    candidates = (
        larger_signatures.join(smaller_signatures.hint("merge"), "signature")
        .filter(
            (n_smaller < n_larger)
            | ((n_smaller == n_larger) & (col("smaller") < col("larger")))
        )
        .filter(_meets_min_ratio(n_smaller, n_larger, min_jaccard))
        .select(
            least("larger", "smaller").alias("basket_a"),
            greatest("larger", "smaller").alias("basket_b"),
        )
        .distinct()
    )
    for side in "ab":
        side_sets = item_sets.toDF(f"basket_{side}", f"copies_{side}", f"items_{side}")
        candidates = lookup(candidates, side_sets, f"basket_{side}")
    intersection_size = F.size(array_intersect("items_a", "items_b"))
    union_size = F.size("items_a") + F.size("items_b") - intersection_size
    return candidates.filter(
        _meets_min_ratio(intersection_size, union_size, min_jaccard)
    ).select(
        "basket_a",
        "basket_b",
        (intersection_size / union_size).alias("jaccard"),
        "copies_a",
        "copies_b",
    )


def _meets_min_ratio(
    numerator: Column, denominator: Column, min_ratio: Fraction
) -> Column:
    return (
        numerator.cast("long") * min_ratio.denominator
        >= denominator.cast("long") * min_ratio.numerator
    )


def _distinct_sets(baskets: DataFrame, min_items: int) -> DataFrame:
    item_sets = baskets.select(
        "basket_id", sort_array(distinct_items()).alias("items")
    ).filter(F.size("items") >= min_items)
    return item_sets.groupBy("items").agg(
        F.min("basket_id").alias("basket_id"), count("*").alias("copies")
    )


def _sort_items_by_frequency(item_sets: DataFrame) -> DataFrame:
    """Return ``basket_id, copies, items``, with items sorted by the number of sets containing them, ascending."""
    set_items = item_sets.select("basket_id", "copies", explode("items").alias("item"))
    with_frequency = lookup(set_items, set_items.groupBy("item").count(), "item")
    return with_frequency.groupBy("basket_id", "copies").agg(
        sort_array(collect_list(struct("count", "item")))["item"].alias("items")
    )


def _signature_length(size: int, min_jaccard: Fraction) -> int:
    """Return the signature length ``k`` for pairs whose larger set has ``size`` items."""
    slack = math.floor(size * (1 - min_jaccard))
    feasible_lengths = (
        k
        for k in range(1, size - slack + 1)
        if math.comb(slack + k, k) <= MAX_SIGNATURES
    )
    return max(feasible_lengths, default=1)


def _signatures(
    item_sets: DataFrame, min_jaccard: Fraction, as_larger: bool
) -> DataFrame:
    """Generate ``basket_id, size, signature`` rows for each set as the larger or smaller side of a pair."""
    # Maximum fraction of a set's items that can be missing from a similar set that is
    # no larger (if as_larger) or no smaller (otherwise).
    slack_ratio = (
        1 - min_jaccard if as_larger else (1 - min_jaccard) / (1 + min_jaccard)
    )
    # From this set size up, even two-item signatures would exceed MAX_SIGNATURES, so single items are used.
    single_item_threshold = math.ceil(
        math.isqrt(2 * MAX_SIGNATURES) / (1 - min_jaccard)
    )

    def get_prefix_combinations(size: int) -> list[list[int]]:
        larger_sizes = (
            [size] if as_larger else range(size, math.floor(size / min_jaccard) + 1)
        )
        lengths = {_signature_length(n, min_jaccard) for n in larger_sizes}
        slack = math.floor(size * slack_ratio)
        return [
            list(positions)
            for k in sorted(lengths)
            for positions in combinations(range(min(slack + k, size)), k)
        ]

    size = F.size("items")
    positions_by_size = from_json(
        lit(
            str(
                [
                    get_prefix_combinations(n) if n else []
                    for n in range(single_item_threshold)
                ]
            )
        ),
        "array<array<array<int>>>",
    )
    slack = floor(
        size.cast("long") * slack_ratio.numerator / slack_ratio.denominator
    ).cast("int")
    single_positions = transform(
        sequence(lit(0), slack), lambda position: array(position)
    )
    signatures = transform(
        coalesce(get(positions_by_size, size), single_positions),
        lambda positions: xxhash64(
            transform(positions, lambda position: col("items")[position])
        ),
    )
    return repartition_evenly(item_sets).select(
        "basket_id", size.alias("size"), explode(signatures).alias("signature")
    )
