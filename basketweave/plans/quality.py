"""Data quality checks and recommendation evaluation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.functions.lines import join_items
from basketweave.operators import evaluation, quality
from basketweave.operators.count_lines import (
    parse_archived_counts,
    reconcile_weightings,
)
from basketweave.plans import sql_parts as sql
from basketweave.plans.settings import CUTOFF
from basketweave.sources.warehouse import read_table


def duplicate_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored baskets that contain duplicate items, along with those items."""
    duplicates_df = quality.duplicate_baskets(read_table(spark, data_dir, "baskets"))
    return duplicates_df.select(
        "basket_id",
        "n_items",
        "n_distinct",
        join_items("repeated_items").alias("repeated_items"),
    )


DUPLICATE_BASKETS_SQL = f"""
    SELECT basket_id, sum(n)::BIGINT AS n_items, count(*) AS n_distinct,
           string_agg(item, '|' ORDER BY item) FILTER (n > 1) AS repeated_items
    FROM (SELECT basket_id, item, count(*) AS n FROM ({sql.BASKET_ITEMS}) GROUP BY ALL)
    GROUP BY basket_id HAVING max(n) > 1"""


def basket_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each basket file that the counting jobs skip or accept despite quality issues."""
    return quality.file_quality(read_table(spark, data_dir, "basket_lines"))


BASKET_FILE_QUALITY_SQL = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (len(items) < 2) AS n_skipped,
           count(*) FILTER (id = '') AS n_empty_id,
           count(*) FILTER (len(list_distinct(items)) < len(items)) AS n_repeating,
           count(*) FILTER (len(list_filter(items, lambda i: {sql.is_unsafe_item("i")})) > 0) AS n_unsafe,
           count(*) FILTER (id <> '' AND line_id > first_with_id) AS n_reused_id,
           count(*) FILTER (line_id > first_with_text) AS n_resent
    FROM (SELECT *, min(line_id) OVER (PARTITION BY id) AS first_with_id,
                 min(line_id) OVER (PARTITION BY line_text) AS first_with_text FROM ({sql.PARSED_LINES}))
    GROUP BY file_name"""


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket size distribution and the share of total pair weight contributed by large baskets."""
    return quality.size_profile(read_table(spark, data_dir, "baskets"))


BASKET_SIZE_PROFILE_SQL = f"""
    WITH o AS ({sql.BASKET_ITEMS}),
    weights AS (SELECT basket_id, count(*) AS w FROM o a JOIN o b USING (basket_id) WHERE a.item <> b.item GROUP BY 1),
    sizes AS (
        SELECT len(kept) AS n_items, count(*) AS n_baskets,
               count(*) FILTER (len(list_distinct(kept)) < len(kept)) AS n_repeating,
               coalesce(sum(w), 0)::BIGINT AS pair_weight
        FROM (SELECT basket_id, {sql.NON_NULL_ITEMS} AS kept FROM baskets) LEFT JOIN weights USING (basket_id)
        GROUP BY 1)
    SELECT *, sum(pair_weight) OVER (ORDER BY n_items DESC) / nullif(sum(pair_weight) OVER (), 0) AS tail_share
    FROM sizes"""


def compare_weightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose weightings differ by more than the expected factor of two, with a basket that causes it."""
    return quality.weighting_disagreements(read_table(spark, data_dir, "baskets"))


COMPARE_WEIGHTINGS_SQL = f"""
    WITH m AS (SELECT basket_id, item, count(*) AS n FROM ({sql.BASKET_ITEMS}) GROUP BY ALL)
    SELECT a.item AS item_a, b.item AS item_b, sum(2 * a.n * b.n)::BIGINT AS pairs_cnt,
           sum(b.n)::BIGINT AS stripes_cnt, count(*) AS n_baskets, count(*) FILTER (a.n > 1) AS n_causes,
           min(basket_id) FILTER (a.n > 1) AS first_cause
    FROM m a JOIN m b USING (basket_id) WHERE a.item < b.item GROUP BY 1, 2 HAVING pairs_cnt <> 2 * stripes_cnt"""


def reconcile_result_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two stored result folders and report missing, duplicate or inconsistent counts."""
    return reconcile_weightings(
        parse_archived_counts(read_table(spark, data_dir, "count_lines"))
    )


RECONCILE_RESULT_FOLDERS_SQL = f"""
    WITH sides AS (
        SELECT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b,
               count(*) FILTER (folder = 'pairs') AS pairs_lines, count(*) FILTER (folder = 'stripes') AS stripes_lines,
               max(cnt) FILTER (folder = 'pairs') AS pairs_cnt, max(cnt) FILTER (folder = 'stripes') AS stripes_cnt
        FROM ({sql.STORED_COUNTS}) WHERE folder IN ('pairs', 'stripes') GROUP BY 1, 2)
    SELECT item_a, item_b,
           CASE WHEN stripes_lines = 0 THEN 'only_pairs' WHEN pairs_lines = 0 THEN 'only_stripes'
                WHEN pairs_lines + stripes_lines > 2 THEN 'repeated'
                WHEN item_a = item_b OR pairs_cnt < 1 OR stripes_cnt < 1 OR pairs_cnt & 1 = 1
                     OR pairs_cnt < 2 * stripes_cnt::HUGEINT THEN 'impossible'
                WHEN pairs_cnt > 2 * stripes_cnt::HUGEINT THEN 'excess' END AS status,
           pairs_lines, stripes_lines, pairs_cnt, stripes_cnt
    FROM sides WHERE status NOTNULL"""


def item_support_and_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the support, neighbor count and recommendation exposure of every sold or catalog item."""
    baskets = read_table(spark, data_dir, "baskets")
    products = read_table(spark, data_dir, "products")
    return evaluation.support_and_exposure(baskets, products)


ITEM_SUPPORT_AND_EXPOSURE_SQL = f"""
    WITH o AS (SELECT basket_id, item, count(*) OVER (PARTITION BY basket_id) AS size
               FROM ({sql.BASKET_ITEMS}) GROUP BY basket_id, item),
    partners AS ({sql.symmetrize_pairs(sql.COOCCURRENCE_COUNTS)}), lists AS ({sql.COOCCURRENCE_LISTS})
    SELECT item, item IN (SELECT item FROM products) AS listed,
           (SELECT count(*) FROM o WHERE o.item = i.item) AS n_baskets,
           (SELECT count(*) FROM o WHERE o.item = i.item AND size = 1) AS n_alone,
           (SELECT count(*) FROM partners p WHERE p.item = i.item) AS n_partners,
           (SELECT count(*) FROM lists l WHERE l.neighbor = i.item) AS n_lists
    FROM (SELECT item FROM o UNION SELECT item FROM products) i"""


def advice_holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hit rate of recommendations with a popularity baseline on a time-based holdout set."""
    return evaluation.holdout_hit_rate(read_table(spark, data_dir, "baskets"), CUTOFF)


_TRAINING_ITEMS = (
    f"SELECT * FROM ({sql.BASKET_ITEMS}) WHERE ordered_at < TIMESTAMPTZ '{CUTOFF}'"
)

_POPULAR_LISTS = f"""
    WITH s AS ({sql.item_supports(_TRAINING_ITEMS)})
    SELECT i.item, s.item AS neighbor, n FROM (SELECT DISTINCT item FROM trials) i JOIN s ON s.item <> i.item"""

ADVICE_HOLDOUT_HIT_RATE_SQL = f"""
    WITH trials AS (
        SELECT basket_id, item FROM ({sql.BASKET_ITEMS}) WHERE ordered_at >= TIMESTAMPTZ '{CUTOFF}'
        GROUP BY basket_id, item QUALIFY count(*) OVER (PARTITION BY basket_id) >= 2),
    lists AS (
        SELECT 'together' AS method, item, neighbor, rank FROM ({sql.lists(sql.counts(_TRAINING_ITEMS, "n_baskets"))})
        UNION ALL
        SELECT 'popular', item, neighbor, rank FROM ({sql.top_ten(_POPULAR_LISTS, "item", "n DESC, neighbor")})),
    hits AS (
        SELECT method, min(rank) AS first_hit FROM trials t JOIN lists l ON l.item = t.item
        JOIN trials h ON h.basket_id = t.basket_id AND h.item = l.neighbor GROUP BY method, t.basket_id, t.item)
    SELECT method, k, n_trials, n_hits, n_hits / nullif(n_trials, 0) AS hit_rate FROM (
        SELECT *, (SELECT count(*) FROM trials) AS n_trials,
               (SELECT count(*) FROM hits WHERE hits.method = g.method AND first_hit <= k) AS n_hits
        FROM (SELECT method, unnest(range(1, 11)) AS k FROM unnest(['together', 'popular']) m(method)) g)"""


def advice_list_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month churn in each item's recommendation list."""
    return evaluation.list_churn(read_table(spark, data_dir, "baskets"))


_MONTHLY_ITEMS = f"""
    SELECT *, date_trunc('month', {sql.to_utc("ordered_at")})::DATE AS month_start FROM ({sql.BASKET_ITEMS})"""

ADVICE_LIST_CHURN_SQL = f"""
    WITH l AS (
        SELECT item, month_start, list(neighbor ORDER BY rank) AS names
        FROM ({sql.lists(sql.counts(_MONTHLY_ITEMS, "n_baskets", "month_start"), "month_start")}) GROUP BY ALL)
    SELECT b.item, b.month_start, len(list_intersect(a.names, b.names)) AS n_kept, len(b.names) - n_kept AS n_new,
           len(a.names) - n_kept AS n_dropped, a.names[1] <> b.names[1] AS top_changed
    FROM l a JOIN l b ON a.item = b.item AND a.month_start + INTERVAL 1 MONTH = b.month_start"""


def advice_pick_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank distribution of shoppers' picks in the recommendations that monthly rebuilds would have served."""
    requests = read_table(spark, data_dir, "advice_requests")
    baskets = read_table(spark, data_dir, "baskets")
    return evaluation.compute_pick_ranks(requests, baskets)


_KNOWN_BY_MONTH = f"""
    SELECT month_start, basket_id, item
    FROM ({sql.BASKET_ITEMS}) JOIN (SELECT DISTINCT month_start FROM picks) ON {sql.to_utc("received_at")} < month_start"""

ADVICE_PICK_POSITIONS_SQL = f"""
    WITH picks AS (
        SELECT DISTINCT request_id, item, picked_item AS neighbor,
               date_trunc('month', {sql.to_utc("requested_at")})::DATE AS month_start
        FROM advice_requests WHERE item NOTNULL AND picked_item NOTNULL AND requested_at NOTNULL)
    SELECT month_start, coalesce(rank, 0) AS pick_rank, count(*) AS n_requests,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share
    FROM picks LEFT JOIN ({sql.lists(sql.counts(_KNOWN_BY_MONTH, "n_baskets", "month_start"), "month_start")})
    USING (month_start, item, neighbor) GROUP BY 1, 2"""
