"""Plans that run the streaming jobs by replaying warehouse tables in arrival order.

Each job is stopped after every input batch and resumed from its checkpoint. A plan returns the final state
of the job's tables once the stream has ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from basketweave.cluster import materialize, new_scratch_path
from basketweave.functions.items import array_length
from basketweave.functions.lines import join_items
from basketweave.functions.weights import Weighting
from basketweave.operators.count_lines import parse_archived_counts
from basketweave.plans import sql_parts as sql
from basketweave.sources.warehouse import read_table
from basketweave.streaming import answers, conversion, counts, intake
from basketweave.streaming.daily_top import DailyTopPairs, start_daily_top_pairs
from basketweave.streaming.orders import OrderAssembly, start_order_assembly
from basketweave.streaming.replay import Replay, run_replays


def _replay_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> Replay:
    """Create a replay of a table in ``received_at`` order, optionally selecting only that column and ``columns``."""
    df = read_table(spark, data_dir, name)
    return Replay(
        df.select(*columns, "received_at") if columns else df,
        "received_at",
        new_scratch_path(spark, name),
    )


def _replay_lines(
    spark: SparkSession, data_dir: str, text_column: str | None = None
) -> Replay:
    lines = read_table(spark, data_dir, "basket_lines")
    return Replay(
        lines, "landed_at", new_scratch_path(spark, "lines"), text_column=text_column
    )


def stream_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a pair count table as basket text files arrive."""
    file_replay = _replay_lines(spark, data_dir, "line_text")
    work_dir = new_scratch_path(spark, "stream")
    run_replays(
        lambda: counts.start_pair_counts(spark, file_replay.inbox, work_dir),
        file_replay,
    )
    return counts.count_table(spark, work_dir).read()


STREAM_PAIR_COUNTS_SQL = sql.counts(sql.LINE_ITEMS, "pairs_cnt")


def stream_ingest_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate basket lines as they arrive, accepting each one or quarantining it with a reason."""
    lines = _replay_lines(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    run_replays(lambda: intake.start_line_ingestion(lines.stream(), work_dir), lines)
    accepted_df = intake.read_accepted_baskets(spark, work_dir).withColumn(
        "status", lit("accepted")
    )
    status_df = accepted_df.unionByName(
        intake.read_quarantined_lines(spark, work_dir).drop("line_text")
    )
    return status_df.select(
        "line_id", "basket_id", array_length("items").alias("n_items"), "status"
    )


STREAM_INGEST_BASKETS_SQL = f"""
    SELECT line_id, id AS basket_id, len(items) AS n_items,
           CASE WHEN n_items = 0 THEN 'no_items' WHEN id = '' THEN 'no_id'
                WHEN len(list_filter(items, lambda i: {sql.is_unsafe_item("i")})) > 0 THEN 'unsafe_item'
                WHEN len(list_distinct(items)) < n_items THEN 'repeated_item' ELSE 'accepted' END AS status
    FROM ({sql.PARSED_LINES})"""


def stream_assemble_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group streaming order entries into baskets and count each order's late-arriving entries."""
    entries = _replay_table(
        spark, data_dir, "order_entries", "entry_id", "order_id", "item"
    )
    work_dir = new_scratch_path(spark, "stream")
    run_replays(lambda: start_order_assembly(entries.stream(), work_dir), entries)
    assembly = OrderAssembly(spark, work_dir)
    assembly.close_all()
    late_entry_counts = assembly.stragglers.read().groupBy("order_id").count()
    return (
        assembly.baskets.read()
        .join(late_entry_counts, "order_id", "left")
        .select(
            "order_id",
            "opened_at",
            array_length("items").alias("n_items"),
            join_items("items").alias("items"),
            coalesce("count", lit(0)).alias("n_stragglers"),
        )
    )


STREAM_ASSEMBLE_ORDERS_SQL = f"""
    WITH e AS (SELECT DISTINCT entry_id, order_id, item, {sql.to_utc("received_at")} AS arrived FROM order_entries
               WHERE order_id NOTNULL AND item NOTNULL)
    SELECT order_id, min(arrived) AS opened_at, count(*) FILTER (in_time) AS n_items,
           string_agg(item, '|' ORDER BY item) FILTER (in_time) AS items, count(*) FILTER (NOT in_time) AS n_stragglers
    FROM (SELECT *, arrived <= min(arrived) OVER (PARTITION BY order_id) + INTERVAL 1 HOUR AS in_time FROM e)
    GROUP BY order_id"""


def stream_daily_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's ten most frequent pairs after a one-day grace period for late orders."""
    baskets = _replay_table(spark, data_dir, "baskets")
    work_dir = new_scratch_path(spark, "stream")
    run_replays(lambda: start_daily_top_pairs(baskets.stream(), work_dir), baskets)
    daily_top_pairs = DailyTopPairs(spark, work_dir)
    daily_top_pairs.close_all()
    return daily_top_pairs.lists.read()


_ITEMS_IN_TIME = f"""
    SELECT *, {sql.to_utc("ordered_at")}::DATE AS order_day FROM ({sql.BASKET_ITEMS})
    WHERE {sql.to_utc("received_at")} < order_day + INTERVAL 48 HOUR"""

_DAILY_COUNTS = sql.counts(_ITEMS_IN_TIME, "n_baskets", "order_day")

STREAM_DAILY_TOP_PAIRS_SQL = f"""
    SELECT order_day, rank, item_a, item_b, cnt
    FROM ({sql.top_ten(_DAILY_COUNTS, "order_day", "cnt DESC, item_a, item_b")})"""


def stream_advice_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each item's top ten recommendations from a basket stream, using the stripes weighting."""
    baskets = _replay_table(spark, data_dir, "baskets")
    work_dir = new_scratch_path(spark, "stream")
    run_replays(lambda: counts.start_advice_table(baskets.stream(), work_dir), baskets)
    return counts.list_table(spark, work_dir).read()


STREAM_ADVICE_TABLE_SQL = (
    f"SELECT item, rank, neighbor, cnt FROM ({sql.lists(sql.STRIPES_COUNTS)})"
)


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve streaming recommendation requests from the stored result folder for the pairs weighting."""
    stored_counts = parse_archived_counts(
        read_table(spark, data_dir, "count_lines").filter(
            col("folder") == Weighting.PAIRS.value
        )
    )
    lookup_df = materialize(answers.prepare_answers(stored_counts))
    requests = _replay_table(spark, data_dir, "advice_requests")
    work_dir = new_scratch_path(spark, "stream")
    run_replays(
        lambda: answers.start_answering(requests.stream(), lookup_df, work_dir),
        requests,
    )
    return answers.answer_table(spark, work_dir).read()


_GREATEST_STORED_COUNTS = f"""
    SELECT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b, max(cnt) AS cnt
    FROM ({sql.STORED_COUNTS}) WHERE folder = 'pairs' AND item_a <> item_b GROUP BY 1, 2"""

STREAM_ANSWER_REQUESTS_SQL = f"""
    WITH a AS (SELECT item, string_agg(neighbor, ' ' ORDER BY rank) AS advice, arg_min(cnt, rank) AS top_cnt
               FROM ({sql.lists(_GREATEST_STORED_COUNTS)}) WHERE {sql.VALID_ITEM} GROUP BY item)
    SELECT DISTINCT request_id,
           CASE WHEN NOT {sql.VALID_ITEM} THEN 'invalid' WHEN advice ISNULL THEN 'no_match' ELSE 'ok' END AS status,
           advice, top_cnt
    FROM advice_requests LEFT JOIN a USING (item)"""


def stream_pick_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the request and order streams to find which picked items were ordered within one hour."""
    requests = _replay_table(spark, data_dir, "advice_requests")
    entries = _replay_table(
        spark, data_dir, "order_entries", *conversion.PURCHASE_COLUMNS
    )
    work_dir = new_scratch_path(spark, "stream")
    run_replays(
        lambda: conversion.start_pick_conversion(
            requests.stream(), entries.stream(), work_dir
        ),
        requests,
        entries,
    )
    return conversion.read_outcomes(spark, work_dir)


STREAM_PICK_CONVERSION_SQL = f"""
    SELECT request_id, entry_id NOTNULL AS converted, entry_id, {sql.to_utc("e.ordered_at")} AS ordered_at
    FROM advice_requests r LEFT JOIN order_entries e
      ON e.shopper_id = r.shopper_id AND e.item = r.picked_item
     AND e.ordered_at >= requested_at AND e.ordered_at <= requested_at + INTERVAL 1 HOUR
    WHERE r.shopper_id NOTNULL AND picked_item NOTNULL AND requested_at NOTNULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY e.ordered_at, entry_id) = 1"""


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-pair basket counts from a CDC stream with duplicate and out-of-order events."""
    changes = _replay_table(spark, data_dir, "basket_changes")
    work_dir = new_scratch_path(spark, "stream")
    baskets = read_table(spark, data_dir, "baskets")
    run_replays(
        lambda: counts.start_change_counts(changes.stream(), baskets, work_dir), changes
    )
    return counts.count_table(spark, work_dir).read()


STREAM_CHANGE_COUNTS_SQL = sql.counts(sql.CORRECTED_ITEMS, "n_baskets")
