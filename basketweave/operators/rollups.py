"""Co-occurrence rollups by quantity, category and location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from basketweave.cluster import repartition_by_input_size
from basketweave.functions.nulls import all_not_null
from basketweave.operators.counts import PAIR_KEY, aggregate_all_weightings
from basketweave.operators.pairs import line_pairs
from basketweave.operators.recommend import LIST_LENGTH
from basketweave.operators.skew import lookup
from basketweave.operators.top_pairs import top_pairs

UNKNOWN_AREA = "unknown"


def _deduplicate_sales(entries: DataFrame) -> DataFrame:
    """Return distinct valid sales as ``entry_id, basket_id, item, quantity``. A null quantity defaults to 1."""
    quantity = coalesce(col("quantity").cast("long"), lit(1))
    valid_entries = entries.filter(all_not_null("order_id", "item")).filter(
        quantity >= 1
    )
    sales = valid_entries.select(
        "entry_id",
        col("order_id").alias("basket_id"),
        "item",
        quantity.alias("quantity"),
    )
    return repartition_by_input_size(sales, "basket_id", "item").distinct()


def quantity_weighted_pairs(entries: DataFrame) -> DataFrame:
    """Compute both weightings with each item's quantity as its occurrence count, without exploding the rows."""
    pairs = line_pairs(_deduplicate_sales(entries), col("quantity"))
    return aggregate_all_weightings(pairs).withColumnRenamed("n_baskets", "n_orders")


def category_pairs(entries: DataFrame, products: DataFrame) -> DataFrame:
    """Return, per category pair, the number of orders containing both and their revenue from the two categories."""
    prices = products.filter(all_not_null("category")).select(
        "item", "category", "unit_price"
    )
    amount = col("quantity").cast("decimal(10,0)") * coalesce("unit_price", lit(0))
    lines = lookup(
        _deduplicate_sales(entries), prices.hint("shuffle_hash"), "item"
    ).select("basket_id", col("category").alias("item"), amount.alias("amount"))
    return (
        line_pairs(lines, col("amount"))
        .groupBy(col("item_a").alias("category_a"), col("item_b").alias("category_b"))
        .agg(
            count("*").alias("n_orders"),
            F.sum(col("m_a") + col("m_b")).cast("decimal(38,2)").alias("revenue"),
        )
    )


def territory_top_pairs(
    baskets: DataFrame, stores: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` pairs per store, per territory and overall, with their share of baskets."""

    def build_scope(scope: str, area: Column) -> Column:
        return struct(
            lit(scope).alias("scope"), coalesce(area, lit(UNKNOWN_AREA)).alias("area")
        )

    scopes = array(
        build_scope("store", col("store_id").cast("string")),
        build_scope("territory", col("territory")),
        build_scope("all", lit("all")),
    )
    group_cols = ["scope", "area"]
    baskets_with_territory = lookup(
        baskets.select("store_id", "items"),
        stores.select("store_id", "territory"),
        "store_id",
        "left",
    )
    scoped_baskets = baskets_with_territory.select(inline(scopes), "items")
    return (
        top_pairs(scoped_baskets, group_cols, k)
        .join(scoped_baskets.groupBy(*group_cols).count(), group_cols)
        .select(
            *group_cols,
            "rank",
            *PAIR_KEY,
            "cnt",
            (col("cnt") / col("count")).alias("share"),
        )
    )
