"""Build and aggregate stripes: an item's row of the co-occurrence matrix, with a count per item that sorts after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, map_from_entries

from basketweave.cluster import materialize
from basketweave.functions.items import item_frequencies
from basketweave.operators.baskets import filter_baskets
from basketweave.operators.pairs import expand_with_following_elements
from basketweave.operators.skew import lookup


def basket_stripes(baskets: DataFrame) -> DataFrame:
    """Return ``basket_id, item, stripe`` for each distinct item in baskets with at least two items.

    The stripe maps the basket's items that sort after ``item`` to their counts, so the last item's stripe is empty.
    """
    return expand_with_following_elements(
        filter_baskets(baskets.select("basket_id", "items")),
        item_frequencies(),
        lambda entry, later: [
            entry["item"].alias("item"),
            map_from_entries(later).alias("stripe"),
        ],
    )


def explode_stripes(stripes: DataFrame) -> DataFrame:
    """Explode ``stripe`` into one ``partner, cnt`` row per entry. An empty stripe produces one row with both null."""
    return stripes.select("*", explode_outer("stripe").alias("partner", "cnt")).drop(
        "stripe"
    )


def sum_stripes(stripes: DataFrame) -> DataFrame:
    """Sum the output of ``explode_stripes`` across baskets into one ``item, partner, cnt`` row per pair."""
    return (
        explode_stripes(stripes)
        .groupBy("item", "partner")
        .agg(F.sum("cnt").alias("cnt"))
    )


def merge_stripes(stripes: DataFrame) -> DataFrame:
    """Merge each item's stripes, returning one ``item, partner, cnt, n_partners`` row per entry.

    A popular item's stripe can span the whole catalogue, so it is never collected into a map. An item whose stripes
    are all empty keeps one row, with null ``partner`` and ``cnt``.
    """
    pair_counts = materialize(sum_stripes(stripes))
    partner_counts = pair_counts.groupBy("item").agg(
        count("partner").alias("n_partners")
    )
    return lookup(pair_counts, partner_counts, "item").filter(
        col("partner").isNotNull() | (col("n_partners") == 0)
    )


def flatten_stripes(entries: DataFrame) -> DataFrame:
    """Convert the output of ``merge_stripes`` or ``sum_stripes`` to pair counts, dropping empty stripes."""
    return (
        entries.filter(col("partner").isNotNull())
        .select("item", "partner", "cnt")
        .toDF("item_a", "item_b", "cnt")
    )
