"""Mine frequent itemsets, association rules and purchase sequences.

Mining is level-wise, as in Apriori (Agrawal and Srikant, 1994): only frequent patterns are extended, and
each level is a plain aggregation, so no task holds a candidate tree in memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    struct,
)

from basketweave.cluster import (
    materialize,
    materialize_with_metrics,
    repartition_evenly,
)
from basketweave.functions.items import distinct_items
from basketweave.functions.nulls import all_not_null
from basketweave.operators.baskets import (
    explode_distinct_items,
    item_support,
    filter_basket_items,
)
from basketweave.operators.pairs import expand_with_following_elements
from basketweave.operators.skew import find_hot_keys, lookup

SEQUENCE_COLUMNS = ("first_item", "second_item", "third_item")


def _min_support_count(total: int, min_count: int, min_share: Fraction) -> int:
    return max(min_count, math.ceil(total * min_share))


def frequent_itemsets(
    baskets: DataFrame, min_count: int = 5, min_share: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return ``itemset, cnt`` for itemsets of any size that meet the minimum support. Each itemset is sorted.

    ``basket_id`` must be unique. Baskets are filtered to their frequent items and identical baskets are merged. Each
    is then expanded into rows holding a frequent ``itemset`` prefix and the remaining items (``rest``) that can extend it.
    """
    min_support = _min_support_count(baskets.count(), min_count, min_share)
    frequent_items = materialize(
        item_support(baskets).filter(col("support") >= min_support)
    )
    weighted_baskets = (
        filter_basket_items(baskets, frequent_items)
        .groupBy("items")
        .agg(count("*").alias("weight"))
    )
    prefixes = expand_with_following_elements(
        materialize(weighted_baskets),
        col("items"),
        lambda item, later: [array(item).alias("itemset"), later.alias("rest")],
    )

    levels = [
        frequent_items.select(
            array("item").alias("itemset"), col("support").alias("cnt")
        )
    ]
    while True:
        candidates = prefixes.select(
            "*", posexplode("rest").alias("index", "item")
        ).select(
            array_append("itemset", col("item")).alias("itemset"),
            F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
            "weight",
        )
        candidate_counts = candidates.groupBy("itemset").agg(
            F.sum("weight").alias("cnt")
        )
        level, metrics = materialize_with_metrics(
            candidate_counts.filter(col("cnt") >= min_support), n_sets=count("*")
        )
        levels.append(level)
        # Stop early: a frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        if metrics["n_sets"] <= len(levels):
            return reduce(DataFrame.unionByName, levels)
        prefixes = materialize(
            lookup(candidates.filter(size("rest") > 0), level, "itemset", "left_semi")
        )


def _leave_one_out_subsets(itemsets: DataFrame) -> DataFrame:
    """Split each itemset of two or more items into every ``consequent`` item and the remaining ``itemset``."""
    exploded = itemsets.filter(size("itemset") > 1).withColumn(
        "consequent", explode("itemset")
    )
    return exploded.withColumn("itemset", array_remove("itemset", col("consequent")))


def mark_closed(itemsets: DataFrame) -> DataFrame:
    """Add a ``closed`` flag, true if no immediate superset (and therefore no superset) has the same count."""
    superset_counts = _leave_one_out_subsets(itemsets).select(
        "itemset", "cnt", lit(False).alias("closed")
    )
    flagged = itemsets.withColumn("closed", lit(True)).unionByName(superset_counts)
    # A superset's count never exceeds the itemset's own, so take the highest count and break ties as not closed.
    sort_key = struct("cnt", ~col("closed"))
    return flagged.groupBy("itemset").agg(
        F.max("cnt").alias("cnt"), max_by("closed", sort_key).alias("closed")
    )


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.5
) -> DataFrame:
    """Derive ``antecedent, consequent, cnt, confidence, lift`` from the frequent itemsets of ``n_baskets`` baskets."""
    antecedents = itemsets.select("itemset", col("cnt").alias("n_antecedent"))
    consequents = itemsets.filter(size("itemset") == 1).select(
        get("itemset", 0).alias("consequent"), col("cnt").alias("n_consequent")
    )
    confidence = col("cnt") / col("n_antecedent")
    rules = lookup(_leave_one_out_subsets(itemsets), antecedents, "itemset").filter(
        confidence >= min_confidence
    )
    return lookup(rules, consequents, "consequent").select(
        col("itemset").alias("antecedent"),
        "consequent",
        "cnt",
        confidence.alias("confidence"),
        (confidence * n_baskets / col("n_consequent")).alias("lift"),
    )


def purchase_sequences(
    baskets: DataFrame, min_count: int = 5, min_share: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Return frequent sequences of two or three items bought at strictly increasing times, counted by shopper.

    Full purchase histories are never collected. A shopper bought a then b if their first a precedes their last b,
    and then c if their first b after that a precedes their last c. Each history can therefore be summarized by
    the first and last purchase time of each frequent item.
    """
    valid_baskets = baskets.filter(all_not_null("shopper_id", "ordered_at")).filter(
        size(distinct_items()) > 0
    )
    min_support = _min_support_count(
        valid_baskets.select("shopper_id").distinct().count(), min_count, min_share
    )

    purchases = explode_distinct_items(valid_baskets, "shopper_id", "ordered_at")
    shopper_spans = _build_purchase_spans(purchases, min_support)
    span_pairs = (
        repartition_evenly(shopper_spans)
        .select("*", _explode_spans("first_item"))
        .select("*", _explode_spans("second_item"))
    )
    ordered_pairs = span_pairs.filter(col("first_item_from") < col("second_item_until"))
    frequent_pairs = materialize(
        _count_frequent_sequences(ordered_pairs, SEQUENCE_COLUMNS[:2], min_support)
    )
    frequent_triples = _count_frequent_sequences(
        _extend_to_three_item_sequences(purchases, shopper_spans, frequent_pairs),
        SEQUENCE_COLUMNS,
        min_support,
    )
    return frequent_triples.unionByName(frequent_pairs, allowMissingColumns=True)


def _count_frequent_sequences(
    df: DataFrame, sequence_cols: Sequence[str], min_support: int
) -> DataFrame:
    """Count shoppers per sequence and filter by ``min_support``. Expects one row per shopper and sequence."""
    return (
        df.groupBy(*sequence_cols)
        .agg(count("*").alias("n_shoppers"))
        .filter(col("n_shoppers") >= min_support)
    )


def _build_purchase_spans(purchases: DataFrame, min_support: int) -> DataFrame:
    """Return ``shopper_id, spans`` with each shopper's first and last purchase time per frequent item."""
    first = F.min("ordered_at").alias("first")
    last = F.max("ordered_at").alias("last")
    spans = materialize(purchases.groupBy("shopper_id", "item").agg(first, last))
    return materialize(
        lookup(
            spans,
            materialize(_count_frequent_sequences(spans, ["item"], min_support)),
            "item",
            "left_semi",
        )
        .groupBy("shopper_id")
        .agg(collect_list(struct("item", "first", "last")).alias("spans"))
    )


def _explode_spans(item_col: str) -> Column:
    return inline("spans").alias(item_col, f"{item_col}_from", f"{item_col}_until")


def _extend_to_three_item_sequences(
    purchases: DataFrame, shopper_spans: DataFrame, frequent_pairs: DataFrame
) -> DataFrame:
    """Return one row per shopper and purchased three-item sequence whose prefix is in ``frequent_pairs``."""
    second_purchases = purchases.withColumnRenamed("item", "second_item")
    second_purchases = lookup(
        second_purchases,
        frequent_pairs.select("second_item").distinct(),
        "second_item",
        "left_semi",
    )
    # A shared card can have unbounded purchases, but aggregation leaves at most one row per shopper and frequent pair.
    prefix_matches = (
        lookup(
            second_purchases,
            shopper_spans,
            "shopper_id",
            hot=find_hot_keys(purchases, "shopper_id"),
        )
        .select("shopper_id", "second_item", "ordered_at", _explode_spans("first_item"))
        .filter(col("first_item_from") < col("ordered_at"))
        .transform(lookup, frequent_pairs, SEQUENCE_COLUMNS[:2], "left_semi")
        .groupBy("shopper_id", *SEQUENCE_COLUMNS[:2])
        .agg(F.min("ordered_at").alias("reached_at"))
    )
    return (
        lookup(prefix_matches, shopper_spans, "shopper_id")
        .select(*SEQUENCE_COLUMNS[:2], "reached_at", _explode_spans("third_item"))
        .filter(col("reached_at") < col("third_item_until"))
    )
