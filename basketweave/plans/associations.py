"""Plans for item associations: association measures, substitutes, trends and frequent patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketweave.cluster import materialize
from basketweave.functions.items import array_length
from basketweave.functions.lines import join_items
from basketweave.operators import measures, patterns, rollups, timeline
from basketweave.operators.baskets import group_into_baskets
from basketweave.plans import sql_parts as sql
from basketweave.sources.warehouse import read_table


def _load_order_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the order entries into baskets, materialized because every caller scans them several times."""
    return materialize(group_into_baskets(read_table(spark, data_dir, "order_entries")))


def pair_association_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for pairs that occur in at least three orders."""
    return measures.association_measures(_load_order_baskets(spark, data_dir))


PAIR_ASSOCIATION_MEASURES_SQL = f"""
    SELECT item_a, item_b, cnt, cnt / total AS support, cnt / n_a AS confidence_ab, cnt / n_b AS confidence_ba,
           cnt * total / (n_a * n_b) AS lift
    FROM ({sql.pairs_with_support(sql.ORDER_ITEMS)}) WHERE cnt >= 3"""


def significant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that co-occur significantly more often than expected by chance (G-test)."""
    return measures.significant_pairs(_load_order_baskets(spark, data_dir))


SIGNIFICANT_PAIRS_SQL = f"""
    WITH cells AS (
        SELECT item_a, item_b, cnt, n_a * n_b / total AS expected_cnt,
               unnest([cnt, n_a - cnt, n_b - cnt, total - n_a - n_b + cnt]) AS o,
               unnest([n_a * n_b, n_a * (total - n_b), (total - n_a) * n_b, (total - n_a) * (total - n_b)]) / total AS e
        FROM ({sql.pairs_with_support(sql.ORDER_ITEMS)}) WHERE cnt >= 3 AND cnt * total > n_a * n_b)
    SELECT item_a, item_b, cnt, expected_cnt, 2 * sum(o * ln(o / e)) AS score
    FROM cells WHERE o > 0 GROUP BY ALL HAVING score >= 10.83"""


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's top ten neighbors by Jaccard similarity."""
    return measures.similar_items(_load_order_baskets(spark, data_dir))


_OVERLAPS = f"""
    SELECT item_a, item_b, cnt, cnt / (n_a + n_b - cnt) AS jaccard, cnt / sqrt(n_a * n_b) AS cosine
    FROM ({sql.pairs_with_support(sql.ORDER_ITEMS)}) WHERE cnt >= 2"""

SIMILAR_ITEMS_SQL = f"""
    SELECT item, rank, neighbor, cnt, jaccard, cosine
    FROM ({sql.top_ten(sql.symmetrize_pairs(_OVERLAPS), "item", "jaccard DESC, neighbor")})"""


def substitute_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely substitutes: items in the same category that share neighbors but rarely co-occur."""
    baskets = read_table(spark, data_dir, "baskets")
    products = read_table(spark, data_dir, "products")
    return measures.substitute_candidates(baskets, products)


SUBSTITUTE_CANDIDATES_SQL = f"""
    WITH pairs AS (
        SELECT *, cnt >= 3 AND 20 * cnt >= n_a + n_b - cnt AS linked FROM ({sql.pairs_with_support(sql.BASKET_ITEMS)})),
    links AS (SELECT * FROM ({sql.symmetrize_pairs("SELECT * FROM pairs WHERE linked")}) JOIN products USING (item)),
    shared AS (
        SELECT a.item AS item_a, b.item AS item_b, category, count(*) AS n_common
        FROM links a JOIN links b USING (neighbor, category) WHERE a.item < b.item GROUP BY ALL)
    SELECT shared.*, coalesce(cnt, 0) AS cnt FROM shared LEFT JOIN pairs USING (item_a, item_b)
    WHERE n_common >= 3 AND linked IS NOT TRUE"""


def territory_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent pairs per store, per territory and overall."""
    return rollups.territory_top_pairs(
        read_table(spark, data_dir, "baskets"), read_table(spark, data_dir, "stores")
    )


_AREAS = """
    SELECT *, count(*) OVER (PARTITION BY scope, area) AS volume FROM (
        SELECT basket_id, items, unnest(['store', 'territory', 'all']) AS scope,
               unnest([coalesce(store_id::VARCHAR, 'unknown'), coalesce(territory, 'unknown'), 'all']) AS area
        FROM baskets LEFT JOIN stores USING (store_id))"""

_AREA_COUNTS = sql.counts(
    f"SELECT *, unnest(items) AS item FROM ({_AREAS})",
    "n_baskets",
    "scope",
    "area",
    "volume",
)

TERRITORY_TOP_PAIRS_SQL = f"""
    SELECT scope, area, rank, item_a, item_b, cnt, cnt / volume AS share
    FROM ({sql.top_ten(_AREA_COUNTS, "scope, area", "cnt DESC, item_a, item_b")})"""


def trending_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each week, the pairs whose share of baskets at least doubled versus the previous four weeks."""
    return timeline.trending_pairs(read_table(spark, data_dir, "baskets"))


_WEEK = f"date_trunc('week', {sql.to_utc('ordered_at')})::DATE AS week_start"

TRENDING_PAIRS_SQL = f"""
    WITH c AS ({sql.counts(f"SELECT *, {_WEEK} FROM ({sql.BASKET_ITEMS})", "n_baskets", "week_start")}),
    w AS (SELECT {_WEEK}, count(*) AS n FROM baskets GROUP BY ALL),
    volumes AS (
        SELECT w.week_start, w.n, sum(p.n) AS m
        FROM w JOIN w p ON w.week_start - p.week_start BETWEEN 7 AND 28 GROUP BY ALL)
    SELECT c.*, coalesce(sum(p.cnt), 0)::BIGINT AS prior_cnt, (c.cnt * m) / ((prior_cnt + 1) * n) AS growth
    FROM c JOIN volumes v ON v.week_start = c.week_start
    LEFT JOIN c p ON p.item_a = c.item_a AND p.item_b = c.item_b
                 AND p.week_start >= c.week_start - 28 AND p.week_start < c.week_start
    WHERE c.cnt >= 3 GROUP BY c.week_start, c.item_a, c.item_b, c.cnt, m, n HAVING growth >= 2"""


def next_order_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each item, the ten items most often bought in the shopper's next order."""
    return timeline.next_order_pairs(read_table(spark, data_dir, "baskets"))


_DATED_ITEMS = f"""
    SELECT DISTINCT shopper_id, ordered_at, basket_id, item FROM ({sql.BASKET_ITEMS})
    WHERE shopper_id NOTNULL AND ordered_at NOTNULL"""

_STEPS = f"""
    WITH o AS (SELECT *, dense_rank() OVER (PARTITION BY shopper_id ORDER BY ordered_at, basket_id) AS turn
               FROM ({_DATED_ITEMS}))
    SELECT a.item, b.item AS next_item, count(*) AS cnt
    FROM o a JOIN o b ON a.shopper_id = b.shopper_id AND a.turn + 1 = b.turn AND a.item <> b.item GROUP BY ALL"""

NEXT_ORDER_PAIRS_SQL = f"SELECT item, rank, next_item, cnt FROM ({sql.top_ten(_STEPS, 'item', 'cnt DESC, next_item')})"


def session_request_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the item pairs requested in the same advisor session."""
    return timeline.visit_pairs(read_table(spark, data_dir, "advice_requests"))


SESSION_REQUEST_PAIRS_SQL = """
    WITH r AS (SELECT * FROM advice_requests WHERE shopper_id NOTNULL AND item NOTNULL AND requested_at NOTNULL),
    gaps AS (SELECT *, epoch_us(requested_at) - lag(epoch_us(requested_at))
                       OVER (PARTITION BY shopper_id ORDER BY requested_at) AS gap FROM r),
    v AS (SELECT DISTINCT shopper_id, item, count(*) FILTER (gap > 1800000000)
                          OVER (PARTITION BY shopper_id ORDER BY requested_at) AS visit FROM gaps)
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_visits, count(DISTINCT shopper_id) AS n_shoppers
    FROM v a JOIN v b USING (shopper_id, visit) WHERE a.item < b.item GROUP BY ALL"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the itemsets of any size that occur in at least five orders and at least 0.2% of all orders."""
    itemsets = patterns.mark_closed(
        patterns.frequent_itemsets(_load_order_baskets(spark, data_dir))
    )
    return itemsets.select(
        join_items("itemset").alias("itemset"),
        array_length("itemset").alias("n_items"),
        "cnt",
        "closed",
    )


_FREQUENT_SETS = f"""
    WITH RECURSIVE o AS ({sql.ORDER_ITEMS}),
    needed AS (SELECT greatest(5, count(DISTINCT basket_id) / 500) FROM o),
    grown AS (
        SELECT basket_id, [item] AS members FROM o QUALIFY count(*) OVER (PARTITION BY item) >= (FROM needed)
        UNION ALL
        SELECT g.basket_id, list_append(g.members, o.item)
        FROM grown g JOIN o ON o.basket_id = g.basket_id AND o.item > g.members[-1]
        QUALIFY count(*) OVER (PARTITION BY g.members, o.item) >= (FROM needed))
    SELECT members, count(*) AS cnt FROM grown GROUP BY members"""

FREQUENT_ITEMSETS_SQL = f"""
    WITH f AS ({_FREQUENT_SETS})
    SELECT {sql.joined("members")} AS itemset, len(members) AS n_items, cnt, NOT EXISTS (
        FROM f g WHERE g.cnt = f.cnt AND len(g.members) > len(f.members) AND list_has_all(g.members, f.members)
    ) AS closed FROM f"""


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with a single-item consequent and a confidence of at least 0.5."""
    orders = _load_order_baskets(spark, data_dir)
    rules = patterns.association_rules(
        patterns.frequent_itemsets(orders), orders.count()
    )
    return rules.withColumn("antecedent", join_items(col("antecedent")))


ASSOCIATION_RULES_SQL = f"""
    WITH f AS ({_FREQUENT_SETS}), r AS (SELECT *, unnest(members) AS consequent FROM f)
    SELECT {sql.joined("x.members")} AS antecedent, consequent, r.cnt, r.cnt / x.cnt AS confidence,
           confidence * (SELECT count(DISTINCT basket_id) FROM ({sql.ORDER_ITEMS})) / y.cnt AS lift
    FROM r JOIN f x ON x.members = list_filter(r.members, lambda i: i <> consequent)
    JOIN f y ON y.members = [consequent] WHERE 2 * r.cnt >= x.cnt"""


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the sequences of two or three items that at least 5% of shoppers buy across orders."""
    return patterns.purchase_sequences(read_table(spark, data_dir, "baskets"))


PURCHASE_SEQUENCES_SQL = f"""
    WITH dated AS ({_DATED_ITEMS}),
    needed AS (SELECT greatest(5, count(DISTINCT shopper_id) / 20) FROM dated),
    p AS (SELECT * FROM dated QUALIFY count(DISTINCT shopper_id) OVER (PARTITION BY item) >= (FROM needed)),
    steps AS (
        SELECT DISTINCT shopper_id, a.item AS first_item, b.item AS second_item, b.ordered_at
        FROM p a JOIN p b USING (shopper_id) WHERE a.ordered_at < b.ordered_at)
    SELECT first_item, second_item, third_item, count(DISTINCT shopper_id) AS n_shoppers
    FROM (SELECT shopper_id, first_item, second_item, NULL::VARCHAR AS third_item FROM steps
          UNION ALL SELECT shopper_id, first_item, second_item, p.item
          FROM steps JOIN p USING (shopper_id) WHERE steps.ordered_at < p.ordered_at)
    GROUP BY ALL HAVING n_shoppers >= (FROM needed)"""
