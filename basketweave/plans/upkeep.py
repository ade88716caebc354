"""Plans that load basket and count tables and maintain them incrementally as data arrives and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, collect_set, lit

from basketweave.cluster import new_scratch_path, temporary_scratch
from basketweave.functions.calendar import utc_day_start, utc_month
from basketweave.functions.weights import Weighting
from basketweave.jobs import basket_table, new_lines
from basketweave.jobs.catalogue import count_with_successor_mapping
from basketweave.jobs.corrections import CorrectedBaskets, apply_corrections
from basketweave.jobs.count_merge import load_counts, merge_batch
from basketweave.jobs.count_window import DateRange, move_window, create_window_table
from basketweave.jobs.daily_counts import DailyCounts
from basketweave.jobs.erasure import AdviceSnapshot, erase_shoppers
from basketweave.jobs.growing_files import follow_files
from basketweave.jobs.maintained_advice import maintain_advice
from basketweave.operators.baskets import flatten_baskets
from basketweave.operators.count_lines import filter_result_file_lines
from basketweave.operators.counts import count_pairs
from basketweave.plans import sql_parts as sql
from basketweave.plans.settings import (
    CUTOFF,
    WINDOW_FIRST_DAY,
    WINDOW_LAST_DAY,
    WINDOW_STEP,
)
from basketweave.sources.basket_files import read_baskets
from basketweave.sources.tables import CountTable
from basketweave.sources.text_files import restore_files, unpack_lines
from basketweave.sources.warehouse import read_table, table_path


def ingest_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order system's export into a new basket table, one basket per order."""
    # Read the export with its own schema, which the job validates.
    entries = spark.read.parquet(table_path(data_dir, "order_entries"))
    return flatten_baskets(
        basket_table.ingest_baskets(entries, new_scratch_path(spark, "baskets")).read(),
        "basket_id",
    )


INGEST_BASKETS_SQL = """
    SELECT order_id::VARCHAR AS basket_id, count(*) AS n_items, string_agg(item, '|' ORDER BY item) AS items
    FROM (SELECT DISTINCT entry_id, order_id, item FROM order_entries)
    WHERE order_id NOTNULL AND item NOTNULL GROUP BY order_id"""


def append_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the basket text files to a table of the stored baskets, without deduplicating."""
    table = basket_table.create_basket_table(
        read_table(spark, data_dir, "baskets"), new_scratch_path(spark, "baskets")
    )
    input_path = unpack_lines(
        read_table(spark, data_dir, "basket_lines"),
        new_scratch_path(spark, "basket-files"),
    )
    return flatten_baskets(
        basket_table.append_baskets(read_baskets(spark, input_path), table.path).read(),
        "basket_id",
    )


APPEND_BASKETS_SQL = f"""
    SELECT id AS basket_id, len(kept) AS n_items, {sql.joined("kept")} AS items
    FROM (SELECT basket_id::VARCHAR AS id, {sql.NON_NULL_ITEMS} AS kept FROM baskets
          UNION ALL SELECT id, items FROM ({sql.PARSED_LINES}))"""


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored baskets' pair counts into historical counts whose source orders are no longer available."""
    archived_lines = read_table(spark, data_dir, "count_lines")
    lines = filter_result_file_lines(
        archived_lines.filter(col("folder") == Weighting.PAIRS.value)
    )
    table = load_counts(lines, new_scratch_path(spark, "counts"), Weighting.PAIRS)
    return merge_batch(
        table,
        count_pairs(read_table(spark, data_dir, "baskets")),
        Weighting.PAIRS,
        "baskets",
    )


MERGE_COUNTS_SQL = f"""
    WITH stored AS (
        SELECT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b, sum(cnt) AS cnt
        FROM ({sql.STORED_COUNTS}) WHERE folder = 'pairs' AND item_a <> item_b AND cnt > 0 GROUP BY 1, 2)
    SELECT item_a, item_b, (coalesce(s.cnt, 0) + coalesce(b.cnt, 0))::BIGINT AS cnt,
           CASE WHEN b.cnt ISNULL THEN 'kept' WHEN s.cnt ISNULL THEN 'inserted' ELSE 'updated' END AS action
    FROM stored s FULL JOIN ({sql.PAIRS_COUNTS}) b USING (item_a, item_b)"""


def count_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a count table with one incremental run per month, each counting only unprocessed lines."""
    lines = read_table(spark, data_dir, "basket_lines")
    table = new_lines.IncrementalCounts(spark, new_scratch_path(spark, "counts"))
    month_ends = lines.agg(collect_set(add_months(utc_month("landed_at"), 1))).first()[
        0
    ]
    for month_end in sorted(month_ends):
        new_lines.count_new_lines(
            table, lines.filter(col("landed_at") < utc_day_start(month_end))
        )
    return (
        table.read()
        if table.exists
        else spark.createDataFrame([], new_lines.COUNTS_SCHEMA)
    )


COUNT_NEW_LINES_SQL = f"""
    SELECT item_a, item_b, sum(cnt)::BIGINT AS cnt,
           min({sql.to_utc("landed_at")}) AS first_landed_at, max({sql.to_utc("landed_at")}) AS last_landed_at,
           count(DISTINCT date_trunc('month', {sql.to_utc("landed_at")})) AS n_runs
    FROM ({sql.counts(sql.LINE_ITEMS, "stripes_cnt", "landed_at")}) GROUP BY item_a, item_b"""


def growing_files_to_advice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the lines appended to the basket files each month and return the recommendations after each run."""
    lines = read_table(spark, data_dir, "basket_lines")
    work_dir = new_scratch_path(spark, "growing-files")
    snapshots_df = spark.createDataFrame(
        [], "month_start date, item string, rank bigint, neighbor string, cnt bigint"
    )
    for batch_index, month in enumerate(
        sorted(lines.agg(collect_set(utc_month("landed_at"))).first()[0])
    ):
        input_path = restore_files(
            lines.filter(utc_month("landed_at") == month),
            f"{work_dir}/files",
            instalment=batch_index,
        )
        recommendations = follow_files(
            spark, input_path, f"{work_dir}/counts", f"{work_dir}/lists"
        )
        snapshots_df = snapshots_df.unionByName(
            recommendations.read().withColumn("month_start", lit(month))
        )
    return snapshots_df


_MONTHLY_ITEMS = f"""SELECT *, date_trunc('month', {sql.to_utc("landed_at")})::DATE AS landed_in FROM ({sql.LINE_ITEMS})"""

_COUNTS_BY_MONTH_END = f"""
    SELECT month_start, item_a, item_b, sum(cnt)::BIGINT AS cnt
    FROM (SELECT DISTINCT date_trunc('month', {sql.to_utc("landed_at")})::DATE AS month_start FROM basket_lines)
    JOIN ({sql.counts(_MONTHLY_ITEMS, "pairs_cnt", "landed_in")}) ON landed_in <= month_start GROUP BY ALL"""

GROWING_FILES_TO_ADVICE_JOB_SQL = f"""
    SELECT month_start, item, rank, neighbor, cnt FROM ({sql.lists(_COUNTS_BY_MONTH_END, "month_start")})"""


def daily_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build pair counts per order day, then backfill only the days affected by late-arriving baskets."""
    baskets = read_table(spark, data_dir, "baskets")
    table = DailyCounts(spark, new_scratch_path(spark, "daily-counts"))
    table.refresh(baskets.filter(col("received_at") < CUTOFF))
    table.refresh(baskets)
    return table.read()


_DAILY_ITEMS = f"""
    SELECT *, {sql.to_utc("ordered_at")}::DATE AS order_day FROM ({sql.BASKET_ITEMS}) WHERE ordered_at NOTNULL"""

DAILY_COUNTS_BACKFILL_SQL = sql.counts(_DAILY_ITEMS, "pairs_cnt", "order_day")


def slide_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the stored 28-day sliding window by one week and return each pair's added and expired counts."""
    baskets = read_table(spark, data_dir, "baskets")
    date_range = DateRange(WINDOW_FIRST_DAY, WINDOW_LAST_DAY)
    return move_window(
        create_window_table(baskets, new_scratch_path(spark, "window"), date_range),
        baskets,
        date_range.shifted(WINDOW_STEP),
    )


SLIDE_COUNT_WINDOW_SQL = f"""
    SELECT item_a, item_b, sum(if(was_in, cnt, 0))::BIGINT AS old_cnt, sum(if(was_in, 0, cnt))::BIGINT AS added,
           sum(if(is_in, 0, cnt))::BIGINT AS retired, sum(if(is_in, cnt, 0))::BIGINT AS new_cnt
    FROM (SELECT *, order_day BETWEEN '{WINDOW_FIRST_DAY}' AND '{WINDOW_LAST_DAY}' AS was_in,
                 order_day - {WINDOW_STEP.days} BETWEEN '{WINDOW_FIRST_DAY}' AND '{WINDOW_LAST_DAY}' AS is_in
          FROM ({DAILY_COUNTS_BACKFILL_SQL}))
    WHERE was_in OR is_in GROUP BY item_a, item_b"""


def _create_basket_table(spark: SparkSession, data_dir: str) -> CorrectedBaskets:
    table = CorrectedBaskets(spark, new_scratch_path(spark, "baskets"))
    table.load(read_table(spark, data_dir, "baskets"))
    return table


def apply_basket_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CDC feed of upserts and deletes into a table of the stored baskets."""
    table = _create_basket_table(spark, data_dir)
    table.apply(read_table(spark, data_dir, "basket_changes"))
    return flatten_baskets(table.surviving(), "basket_id", "action", "change_id")


APPLY_BASKET_CHANGES_SQL = f"""
    SELECT basket_id, action, change_id, len(kept) AS n_items, {sql.joined("kept")} AS items
    FROM (SELECT *, {sql.NON_NULL_ITEMS} AS kept FROM ({sql.CORRECTED_BASKETS}))"""


def correct_counts_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stored counts for amended and cancelled orders, and return every pair whose count changed."""
    count_table = CountTable(spark, new_scratch_path(spark, "counts"))
    return apply_corrections(
        count_table,
        _create_basket_table(spark, data_dir),
        read_table(spark, data_dir, "basket_changes"),
    )


CORRECT_COUNTS_AFTER_CHANGES_SQL = f"""
    SELECT item_a, item_b, coalesce(o.cnt, 0) AS old_cnt, coalesce(n.cnt, 0) AS new_cnt, new_cnt - old_cnt AS delta
    FROM ({sql.PAIRS_COUNTS}) o
    FULL JOIN ({sql.counts(sql.CORRECTED_ITEMS, "pairs_cnt")}) n USING (item_a, item_b)
    WHERE delta <> 0"""


def maintained_counts_to_advice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply order corrections to stored daily counts, export them and publish each item's top ten recommendations."""
    baskets = read_table(spark, data_dir, "baskets")
    changes = read_table(spark, data_dir, "basket_changes")
    return maintain_advice(
        baskets, changes, new_scratch_path(spark, "maintained")
    ).read()


_CORRECTED_DAILY_ITEMS = f"""
    SELECT c.*, {sql.to_utc("ordered_at")}::DATE AS order_day
    FROM ({sql.CORRECTED_ITEMS}) c JOIN baskets USING (basket_id)"""

_CORRECTED_TOTALS = f"""
    SELECT item_a, item_b, sum(cnt)::BIGINT AS cnt, count(*) AS n_days
    FROM ({sql.counts(_CORRECTED_DAILY_ITEMS, "pairs_cnt", "order_day")}) GROUP BY ALL"""

MAINTAINED_COUNTS_TO_ADVICE_JOB_SQL = (
    f"SELECT item, rank, neighbor, cnt, n_days FROM ({sql.lists(_CORRECTED_TOTALS)})"
)


def rebuild_counts_after_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply shoppers' erasure requests to stored baskets, counts and recommendations, and return the recommendations."""
    erased_snapshot = AdviceSnapshot(spark, new_scratch_path(spark, "after-erasure"))
    # Create the pre-erasure tables inside this block so they are deleted when it exits.
    with temporary_scratch(spark):
        original_snapshot = AdviceSnapshot(
            spark, new_scratch_path(spark, "before-erasure")
        )
        original_snapshot.load(read_table(spark, data_dir, "baskets"))
        erase_shoppers(
            original_snapshot,
            read_table(spark, data_dir, "erasure_requests"),
            erased_snapshot,
        )
    return erased_snapshot.lists.read()


_REMAINING_ITEMS = (
    f"SELECT * FROM ({sql.BASKET_ITEMS}) ANTI JOIN erasure_requests USING (shopper_id)"
)

_REMAINING_PARTNERS = f"""
    SELECT *, count(*) OVER (PARTITION BY item) AS n_partners
    FROM ({sql.symmetrize_pairs(sql.counts(_REMAINING_ITEMS, "pairs_cnt"))})"""

REBUILD_COUNTS_AFTER_ERASURE_SQL = f"""
    SELECT item, rank, neighbor, cnt, n_partners
    FROM ({sql.top_ten(_REMAINING_PARTNERS, "item", "cnt DESC, neighbor")})"""


def rekey_counts_to_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all pair counts after mapping each replaced item to its final successor."""
    baskets = read_table(spark, data_dir, "baskets")
    products = read_table(spark, data_dir, "products")
    return count_with_successor_mapping(
        baskets, products, new_scratch_path(spark, "final-names")
    )


_RENAMED_ITEMS = f"""
    WITH RECURSIVE replaced AS (SELECT item, replaced_by FROM products WHERE replaced_by NOTNULL),
    ends AS (
        SELECT item, replaced_by AS final_name FROM replaced WHERE replaced_by NOT IN (SELECT item FROM replaced)
        UNION ALL SELECT r.item, e.final_name FROM replaced r JOIN ends e ON r.replaced_by = e.item)
    SELECT basket_id, coalesce(final_name, item) AS item FROM ({sql.BASKET_ITEMS}) LEFT JOIN ends USING (item)"""

REKEY_COUNTS_TO_SUCCESSORS_SQL = sql.counts(_RENAMED_ITEMS, "pairs_cnt")
