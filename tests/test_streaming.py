"""Test streaming jobs one input batch at a time, including recovery from failures during a micro-batch."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial
from itertools import count

import pytest

from basketweave.plans import streams
from basketweave.plans.index import all_plans, sql_definition
from basketweave.sources import tables
from basketweave.sources.warehouse import SCHEMAS
from basketweave.streaming import answers, conversion, counts, intake
from basketweave.streaming.batches import read_file_stream
from basketweave.streaming.daily_top import DailyTopPairs, start_daily_top_pairs
from basketweave.streaming.orders import OrderAssembly, start_order_assembly
from tests.helpers import (
    collect_counts,
    assert_same_rows,
    utc_timestamp,
    make_baskets,
    make_counts,
    collect_rows,
    sql_rows,
    stopped_before_publishing,
    make_table,
    write_files,
)


class Inbox:
    """File stream source for one warehouse table. Tests write rows as tuples of values for ``columns``."""

    def __init__(self, spark, folder, table, *columns):
        self.spark = spark
        self.path = folder / table
        self.table = table
        self.columns = columns
        self.numbers = count()
        self.path.mkdir()

    def deliver(self, *rows):
        df = make_table(
            self.spark, self.table, *(dict(zip(self.columns, row)) for row in rows)
        )
        df.coalesce(1).write.parquet(str(self.path / str(next(self.numbers))))

    def stream(self):
        return read_file_stream(self.spark, str(self.path), SCHEMAS[self.table])


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def test_pair_counts_process_each_file_exactly_once(spark, tmp_path, folder):
    def run():
        counts.start_pair_counts(
            spark, str(tmp_path / "in"), folder, max_files_per_batch=1
        ).awaitTermination()
        return collect_counts(counts.count_table(spark, folder).read())

    write_files(tmp_path / "in", {"first": "1|a|b\n"})
    assert run() == {("a", "b"): 2}
    write_files(tmp_path / "in", {"second": "1|a|b\n", "third": "2|a|c|a\n"})
    with stopped_before_publishing("version=0000000002"):
        run()
    assert run() == run() == {("a", "b"): 4, ("a", "c"): 4}


def test_pair_counts_include_files_with_old_modification_time(spark, tmp_path, folder):
    for name, age in (("fresh", timedelta(0)), ("archived", timedelta(days=400))):
        write_files(tmp_path / "in", {name: "1|a|b\n"})
        mtime = time.time() - age.total_seconds()
        os.utime(tmp_path / "in" / name, (mtime, mtime))
        counts.start_pair_counts(spark, str(tmp_path / "in"), folder).awaitTermination()
    assert collect_counts(counts.count_table(spark, folder).read()) == {("a", "b"): 4}


def test_query_with_trigger_interval_stays_active(spark, tmp_path, folder):
    input_dir = write_files(tmp_path / "in", {"first": "1|a|b\n"})
    query = counts.start_pair_counts(
        spark, input_dir, folder, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_counts(counts.count_table(spark, folder).read()) == {("a", "b"): 2}


def test_lines_are_accepted_or_quarantined_exactly_once(spark, tmp_path, folder):
    lines = Inbox(spark, tmp_path, "basket_lines", "line_id", "line_text")
    for batch in ([(1, "7|a|b|"), (2, "|a|a")], [(3, "7|a|b|"), (4, "8|a|a")], []):
        lines.deliver(*batch)
        intake.start_line_ingestion(lines.stream(), folder).awaitTermination()
    assert collect_rows(intake.read_accepted_baskets(spark, folder)) == [
        (1, "7", ["a", "b"]),
        (3, "7", ["a", "b"]),
    ]
    quarantined = intake.read_quarantined_lines(spark, folder).select(
        "line_id", "line_text", "status"
    )
    assert collect_rows(quarantined) == [
        (2, "|a|a", "no_id"),
        (4, "8|a|a", "repeated_item"),
    ]


@pytest.mark.parametrize("stop_at", ["job/baskets", "job/open_entries"])
def test_orders_close_once_and_late_entries_do_not_reopen_them(
    spark, tmp_path, folder, stop_at
):
    entries = Inbox(
        spark, tmp_path, "order_entries", "entry_id", "order_id", "item", "received_at"
    )
    ten_am = utc_timestamp("2025-01-01T10:00")
    eleven_am = utc_timestamp("2025-01-01T11:00")
    noon = utc_timestamp("2025-01-01T12:00")

    def run():
        start_order_assembly(entries.stream(), folder).awaitTermination()
        return collect_rows(
            OrderAssembly(spark, folder)
            .baskets.read()
            .select("order_id", "opened_at", "items")
        )

    entries.deliver((1, 7, "b", ten_am), (2, 7, "a", eleven_am))
    assert run() == []
    entries.deliver(
        (2, 7, "a", eleven_am),
        (3, 7, "a", eleven_am),
        (4, 7, "late", noon),
        (5, 8, "x", noon),
    )
    with stopped_before_publishing(stop_at):
        run()
    assert run() == [(7, ten_am, ["a", "a", "b"])]
    entries.deliver(
        (1, 7, "b", ten_am),
        (4, 7, "late", noon),
        (6, 7, "later", noon),
        (7, 8, "y", noon),
    )
    run()
    for _ in range(2):
        OrderAssembly(spark, folder).close_all()
    assert run() == [(7, ten_am, ["a", "a", "b"]), (8, noon, ["x", "y"])]
    assert collect_rows(
        OrderAssembly(spark, folder).stragglers.read().select("entry_id")
    ) == [(4,), (6,)]


def test_daily_top_pairs_are_published_once_after_watermark_passes(
    spark, tmp_path, folder
):
    baskets = Inbox(
        spark, tmp_path, "baskets", "basket_id", "ordered_at", "received_at", "items"
    )
    ordered_at = utc_timestamp("2025-01-01T09:00")
    before_cutoff = utc_timestamp("2025-01-02T23:59:59")
    cutoff = utc_timestamp("2025-01-03")

    def run():
        start_daily_top_pairs(baskets.stream(), folder).awaitTermination()
        return collect_rows(DailyTopPairs(spark, folder).lists.read())

    baskets.deliver(
        (1, ordered_at, ordered_at, ["a", "b"]),
        (2, utc_timestamp("2025-06-01"), before_cutoff, ["x", "y"]),
        (3, None, ordered_at, []),
    )
    assert run() == []
    baskets.deliver((4, ordered_at, before_cutoff, ["a", "b"]))
    assert run() == []
    baskets.deliver((5, ordered_at, cutoff, ["a", "b"]))
    with stopped_before_publishing("job/waiting"):
        run()
    assert run() == [(date(2025, 1, 1), 1, "a", "b", 2)]
    for _ in range(2):
        DailyTopPairs(spark, folder).close_all()
    assert run() == [
        (date(2025, 1, 1), 1, "a", "b", 2),
        (date(2025, 6, 1), 1, "x", "y", 1),
    ]
    assert collect_rows(
        DailyTopPairs(spark, folder).set_aside.read().select("basket_id")
    ) == [(3,), (5,)]


def test_evicted_neighbor_reenters_top_k_with_cumulative_count(spark, tmp_path, folder):
    baskets = Inbox(spark, tmp_path, "baskets", "items")

    def run(*item_lists):
        baskets.deliver(*([list(items)] for items in item_lists))
        counts.start_advice_table(baskets.stream(), folder, k=1).awaitTermination()
        return collect_rows(
            counts.list_table(spark, folder).read().filter("item = 'a'")
        )

    assert run("ab", "xy") == [("a", 1, "b", 1)]
    assert run("ac", "ac") == [("a", 1, "c", 2)]
    with stopped_before_publishing("job/lists"):
        run("ab", "ab")
    assert run("ad") == [("a", 1, "b", 3)]
    assert collect_rows(counts.list_table(spark, folder).last_added()) == [
        ("d", 1, "a", 1)
    ]


def test_requests_are_deduplicated_within_and_across_batches(spark, tmp_path, folder):
    requests = Inbox(spark, tmp_path, "advice_requests", "request_id", "item")
    prepared_answers = answers.prepare_answers(
        make_counts(spark, ("item1", "b", 2), ("b", "item1", 9), ("a", "item1", 4))
    )
    for batch in (
        [(1, "item1"), (1, "item1"), (2, "b")],
        [(3, "item01"), (1, "item1")],
    ):
        requests.deliver(*batch)
        answers.start_answering(
            requests.stream(), prepared_answers, folder
        ).awaitTermination()
    assert collect_rows(answers.answer_table(spark, folder).read()) == [
        (1, "ok", "b a", 9),
        (2, "invalid", None, None),
        (3, "no_match", None, None),
    ]


def test_late_rows_from_either_stream_update_conversion_outcomes(
    spark, tmp_path, folder
):
    requests = Inbox(
        spark,
        tmp_path,
        "advice_requests",
        "request_id",
        "shopper_id",
        "picked_item",
        "requested_at",
    )
    entries = Inbox(
        spark, tmp_path, "order_entries", "entry_id", "shopper_id", "item", "ordered_at"
    )
    requested_at = utc_timestamp("2025-01-01T10:30")
    ten_minutes_later = utc_timestamp("2025-01-01T10:40")
    one_hour_later = utc_timestamp("2025-01-01T11:30")

    def run():
        conversion.start_pick_conversion(
            requests.stream(), entries.stream(), folder
        ).awaitTermination()
        return collect_rows(conversion.read_outcomes(spark, folder))

    requests.deliver((1, 5, "a", requested_at))
    assert run() == [(1, False, None, None)]
    entries.deliver(
        (10, 5, "a", one_hour_later),
        (11, 6, "a", requested_at),
        (12, 5, "a", utc_timestamp("2025-09-01")),
    )
    assert run() == [(1, True, 10, one_hour_later)]
    entries.deliver((14, 5, "a", requested_at), (13, 5, "a", requested_at))
    requests.deliver((1, 5, "a", requested_at), (2, 5, "a", ten_minutes_later))
    with stopped_before_publishing("job/outcomes"):
        run()
    assert run() == [(1, True, 13, requested_at), (2, True, 10, one_hour_later)]


def test_counts_handle_out_of_order_change_events(spark, tmp_path, folder):
    changes = Inbox(
        spark,
        tmp_path,
        "basket_changes",
        "change_id",
        "basket_id",
        "change_kind",
        "changed_at",
        "items",
    )
    earlier = utc_timestamp("2025-01-01")
    later = utc_timestamp("2025-01-02")

    def run():
        counts.start_change_counts(
            changes.stream(), make_baskets(spark, "aab", "ab", "cd"), folder
        ).awaitTermination()
        return collect_counts(counts.count_table(spark, folder).read())

    changes.deliver((1, 2, "delete", later), (2, 9, "delete", later))
    assert run() == {("a", "b"): 2}
    stale_changes = [
        (3, 2, "upsert", earlier, ["c", "d"]),
        (4, 9, "upsert", earlier, ["p", "q"]),
    ]
    changes.deliver(*stale_changes, (5, 1, "upsert", later, ["x", "y"]))
    with stopped_before_publishing("job/counts"):
        run()
    assert run() == {("a", "b"): 1, ("x", "y"): 1}


@pytest.mark.parametrize("n_deliveries", [1, 7])
def test_results_are_independent_of_micro_batch_boundaries(
    spark, odd_warehouse, monkeypatch, n_deliveries
):
    monkeypatch.setattr(
        streams, "Replay", partial(streams.Replay, n_deliveries=n_deliveries)
    )
    # Lower the threshold so that a short stream compacts its table versions as a long-running one would.
    monkeypatch.setattr(tables, "VERSIONS_PER_MERGE", 2)
    plans = [
        plan for plan in all_plans().values() if plan.__module__ == streams.__name__
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(
            pool.map(lambda plan: collect_rows(plan(spark, odd_warehouse)), plans)
        )
    for plan, rows in zip(plans, results):
        assert_same_rows(rows, sql_rows(odd_warehouse, sql_definition(plan)))
