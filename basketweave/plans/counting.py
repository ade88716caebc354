"""Plans that transform lines and baskets into pairs, stripes and co-occurrence counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, size

from basketweave.functions.items import array_length
from basketweave.functions.lines import join_items
from basketweave.operators import baskets, counts, pairs, rollups, stripes
from basketweave.operators.skew import lookup
from basketweave.plans import sql_parts as sql
from basketweave.plans.settings import ASKED_ITEM
from basketweave.sources.warehouse import read_table


def parse_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw text line into a typed basket, flagged ``countable`` if it has at least two items."""
    return baskets.parse_baskets(read_table(spark, data_dir, "basket_lines")).select(
        "line_id",
        "basket_id",
        array_length("items").alias("n_items"),
        array_length(array_distinct("items")).alias("n_distinct"),
        join_items("items").alias("items"),
        (size("items") >= 2).alias("countable"),
    )


PARSE_BASKETS_SQL = f"""
    SELECT line_id, id AS basket_id, len(p.items) AS n_items, len(list_distinct(p.items)) AS n_distinct,
           {sql.joined("p.items")} AS items, len(p.items) >= 2 AS countable
    FROM ({sql.PARSED_LINES}) p"""


def filter_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored baskets that have at least two non-null items."""
    return baskets.flatten_baskets(
        baskets.filter_baskets(read_table(spark, data_dir, "baskets")), "basket_id"
    )


FILTER_BASKETS_SQL = f"""
    SELECT basket_id, len(kept) AS n_items, {sql.joined("kept")} AS items
    FROM (SELECT basket_id, {sql.NON_NULL_ITEMS} AS kept FROM baskets) WHERE len(kept) >= 2"""


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each requested and picked item into the canonical pair key used by the count tables."""
    requests = read_table(spark, data_dir, "advice_requests").select(
        "request_id", "item", "picked_item"
    )
    return pairs.canonical_pairs(requests, "item", "picked_item")


CANONICAL_PAIRS_SQL = """
    SELECT request_id, least(item, picked_item) AS item_a, greatest(item, picked_item) AS item_b,
           picked_item < item AS swapped
    FROM advice_requests WHERE item <> picked_item"""


def expand_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand baskets into weighted pairs, keeping ``basket_id`` so that counts can be traced to their orders."""
    return pairs.expand_pairs(read_table(spark, data_dir, "baskets"))


EXPAND_PAIRS_SQL = f"""
    WITH o AS ({sql.BASKET_ITEMS})
    SELECT basket_id, a.item AS item_a, b.item AS item_b, 2::BIGINT AS weight
    FROM o a JOIN o b USING (basket_id) WHERE a.item < b.item"""


def count_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the count table for the stored baskets using the pairs weighting."""
    return counts.count_pairs(read_table(spark, data_dir, "baskets"))


COUNT_PAIRS_SQL = sql.PAIRS_COUNTS


def count_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the count table for the stored baskets using the stripes weighting."""
    return counts.count_stripes(read_table(spark, data_dir, "baskets"))


COUNT_STRIPES_SQL = sql.STRIPES_COUNTS


def pairs_with_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full row of the co-occurrence matrix for a single item."""
    return counts.count_pairs_with_item(
        read_table(spark, data_dir, "baskets"), ASKED_ITEM
    )


PAIRS_WITH_ITEM_SQL = (
    f"SELECT * FROM ({sql.PAIRS_COUNTS}) WHERE '{ASKED_ITEM}' IN (item_a, item_b)"
)


def basket_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each item in each basket, the basket's items that sort after it and their frequencies."""
    return stripes.explode_stripes(
        stripes.basket_stripes(read_table(spark, data_dir, "baskets"))
    )


BASKET_STRIPES_SQL = f"""
    WITH m AS (
        SELECT basket_id, item, count(*) AS n FROM ({sql.BASKET_ITEMS}) GROUP BY basket_id, item
        QUALIFY sum(count(*)) OVER (PARTITION BY basket_id) >= 2)
    SELECT a.basket_id, a.item, b.item AS partner, b.n AS cnt
    FROM m a LEFT JOIN m b ON a.basket_id = b.basket_id AND a.item < b.item"""


def merge_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each item's stripes across all baskets, returning one row per entry with the stripe's length."""
    return stripes.merge_stripes(
        stripes.basket_stripes(read_table(spark, data_dir, "baskets"))
    )


MERGE_STRIPES_SQL = f"""
    SELECT item, partner, sum(cnt)::BIGINT AS cnt, count(partner) OVER (PARTITION BY item) AS n_partners
    FROM ({BASKET_STRIPES_SQL}) GROUP BY item, partner QUALIFY partner NOTNULL OR n_partners = 0"""


def flatten_stripes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the per-basket stripes and flatten them into the count table for the stripes weighting."""
    return stripes.flatten_stripes(
        stripes.sum_stripes(
            stripes.basket_stripes(read_table(spark, data_dir, "baskets"))
        )
    )


FLATTEN_STRIPES_SQL = sql.STRIPES_COUNTS


def quantity_weighted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both weightings from order entries that have a quantity instead of repeated items."""
    return rollups.quantity_weighted_pairs(read_table(spark, data_dir, "order_entries"))


_SALES = """
    SELECT DISTINCT entry_id, order_id, item, coalesce(quantity, 1) AS units FROM order_entries WHERE units >= 1"""

QUANTITY_WEIGHTED_PAIRS_SQL = f"""
    WITH m AS (SELECT order_id, item, sum(units) AS n FROM ({_SALES}) GROUP BY ALL)
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_orders,
           sum(2 * a.n * b.n)::BIGINT AS pairs_cnt, sum(b.n)::BIGINT AS stripes_cnt
    FROM m a JOIN m b ON a.order_id = b.order_id AND a.item < b.item GROUP BY ALL"""


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and revenue for each pair of product categories."""
    return rollups.category_pairs(
        read_table(spark, data_dir, "order_entries"),
        read_table(spark, data_dir, "products"),
    )


CATEGORY_PAIRS_SQL = f"""
    WITH m AS (
        SELECT order_id, category, sum(units * coalesce(unit_price, 0)::DECIMAL(28, 2)) AS spent
        FROM ({_SALES}) JOIN products USING (item) GROUP BY ALL)
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_orders,
           sum(a.spent + b.spent)::DECIMAL(38, 2) AS revenue
    FROM m a JOIN m b ON a.order_id = b.order_id AND a.category < b.category GROUP BY ALL"""


def brand_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count brand co-occurrence in the supplier order lines: a small, dense matrix with many repeated items."""
    brands = read_table(spark, data_dir, "part").withColumnRenamed(
        "p_partkey", "l_partkey"
    )
    lines = lookup(read_table(spark, data_dir, "lineitem"), brands, "l_partkey").select(
        col("l_orderkey").alias("basket_id"), col("p_brand").alias("item")
    )
    return counts.aggregate_all_weightings(pairs.line_pairs(lines)).withColumnsRenamed(
        {"item_a": "brand_a", "item_b": "brand_b"}
    )


_BRANDS = "SELECT l_orderkey AS basket_id, p_brand AS item FROM lineitem JOIN part ON l_partkey = p_partkey"

BRAND_PAIRS_SQL = f"""
    SELECT item_a AS brand_a, item_b AS brand_b, n_baskets, pairs_cnt, stripes_cnt
    FROM ({sql.weighted_pair_counts(_BRANDS)})"""


def event_type_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event type co-occurrence, treating each user's full history as one basket."""
    lines = read_table(spark, data_dir, "events").withColumnsRenamed(
        {"user_id": "basket_id", "event_type": "item"}
    )
    column_mapping = {"item_a": "type_a", "item_b": "type_b", "n_baskets": "n_users"}
    return counts.aggregate_all_weightings(pairs.line_pairs(lines)).withColumnsRenamed(
        column_mapping
    )


EVENT_TYPE_PAIRS_SQL = f"""
    SELECT item_a AS type_a, item_b AS type_b, n_baskets AS n_users, pairs_cnt, stripes_cnt
    FROM ({sql.weighted_pair_counts("SELECT user_id AS basket_id, event_type AS item FROM events")})"""
