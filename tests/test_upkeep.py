"""Tests for the table load and incremental update jobs: validation, idempotency and failure recovery."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from basketweave.functions.weights import Weighting
from basketweave.jobs.basket_table import (
    append_baskets,
    create_basket_table,
    ingest_baskets,
)
from basketweave.jobs.catalogue import count_with_successor_mapping, publish_lists
from basketweave.jobs.corrections import CorrectedBaskets, apply_corrections
from basketweave.jobs.count_merge import load_counts, merge_batch
from basketweave.jobs.count_window import DateRange, move_window, create_window_table
from basketweave.jobs.daily_counts import DailyCounts
from basketweave.jobs.new_lines import IncrementalCounts, count_new_lines
from basketweave.jobs.orders_to_advice import orders_to_advice
from basketweave.jobs.stored import read_rows
from basketweave.sources.tables import CountTable, Table
from tests.helpers import (
    collect_counts,
    utc_timestamp,
    make_baskets,
    make_counts,
    collect_rows,
    snapshot_mtimes,
    stopped_before_publishing,
    make_table,
    write_files,
)


def make_entries(spark, *rows):
    return spark.createDataFrame(
        list(rows), "entry_id bigint, order_id bigint, item string"
    )


def make_dated_baskets(spark, *rows):
    records = [
        {"basket_id": n, "ordered_at": day and utc_timestamp(day), "items": list(items)}
        for n, (day, items) in enumerate(rows)
    ]
    return make_table(spark, "baskets", *records)


def make_changes(spark, *rows):
    columns = ("change_id", "basket_id", "change_kind", "changed_at", "items")
    return make_table(
        spark, "basket_changes", *(dict(zip(columns, row)) for row in rows)
    )


def test_ingest_rejects_incomplete_entries_and_never_overwrites(spark, tmp_path):
    entries = make_entries(
        spark,
        (1, 7, "b"),
        (1, 7, "b"),
        (2, 7, "a"),
        (3, None, "a"),
        (3, None, "a"),
        (4, 8, None),
    )
    table = ingest_baskets(entries, str(tmp_path))
    assert collect_rows(table.read()) == [("7", ["a", "b"])]
    assert collect_rows(table.read_side("rejected")) == [(3, None, "a"), (4, 8, None)]
    mtimes_before = snapshot_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        ingest_baskets(entries, str(tmp_path))
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_ingest_validates_source_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="order_id is missing.*item is int"):
        ingest_baskets(
            spark.createDataFrame([], "entry_id bigint, item int"), str(tmp_path)
        )


def test_append_is_atomic_and_requires_existing_table_with_matching_schema(
    spark, tmp_path
):
    path = str(tmp_path)
    batch = make_baskets(spark, "ab").withColumn("basket_id", lit("0"))
    with pytest.raises(FileNotFoundError):
        append_baskets(batch, path)
    create_basket_table(make_baskets(spark, "ab"), path)
    mtimes_before = snapshot_mtimes(tmp_path)
    with pytest.raises(ValueError, match="has the columns"):
        append_baskets(make_baskets(spark, "ab"), path)
    with stopped_before_publishing("version="):
        append_baskets(batch, path)
    assert collect_rows(append_baskets(batch, path).read()) == [("0", ["a", "b"])] * 2
    assert mtimes_before.items() <= snapshot_mtimes(tmp_path).items()
    assert read_rows(spark, path).count() == 2


def test_merge_batch_is_idempotent_and_requires_matching_weighting(spark, tmp_path):
    # The invalid lines are synthetic test data.
    raw_lines = ["a b\t2", "b a\t4", "a c\t2", "a a\t2", "a d\t0", "cut", ""]
    lines = spark.createDataFrame(
        [("part-0", text) for text in raw_lines], "file_name string, line_text string"
    )
    table = load_counts(lines, str(tmp_path), Weighting.PAIRS)
    batch = make_counts(spark, ("a", "b", 2), ("x", "y", 2))
    with pytest.raises(ValueError, match="holds pairs counts"):
        merge_batch(table, batch, Weighting.STRIPES, "monday")
    merged_df = merge_batch(table, batch, Weighting.PAIRS, "monday")
    assert collect_rows(merged_df) == [
        ("a", "b", 8, "updated"),
        ("a", "c", 2, "kept"),
        ("x", "y", 2, "inserted"),
    ]
    mtimes_before = snapshot_mtimes(tmp_path)
    merge_batch(CountTable(spark, str(tmp_path)), batch, Weighting.PAIRS, "monday")
    assert snapshot_mtimes(tmp_path) == mtimes_before
    assert collect_counts(table.read()) == collect_counts(merged_df)
    assert [text for _, text in collect_rows(table.read_side("quarantine"))] == [
        "a a\t2",
        "a d\t0",
        "cut",
    ]


def test_lines_are_counted_exactly_once_regardless_of_arrival_time(spark, tmp_path):
    def run_job(*rows):
        columns = ("file_name", "line_no", "landed_at", "line_text")
        lines = make_table(
            spark, "basket_lines", *(dict(zip(columns, row)) for row in rows)
        )
        return count_new_lines(IncrementalCounts(spark, str(tmp_path)), lines)

    january = utc_timestamp("2025-01-05")
    february = utc_timestamp("2025-02-05")
    first_batch = [("f", 2, february, "1|a|b"), ("f", 63, february, "2|a|b")]
    second_batch = [
        ("f", 1, february, "3|a|b"),
        ("f", 64, february, "4|a|c"),
        ("late", 2, january, "1|a|b"),
    ]
    assert run_job(*first_batch) == 2
    with stopped_before_publishing("version="):
        run_job(*first_batch, *second_batch[:1])
    assert run_job(*first_batch, *second_batch) == 3
    mtimes_before = snapshot_mtimes(tmp_path)
    assert run_job(*first_batch, *second_batch) == 0
    assert snapshot_mtimes(tmp_path) == mtimes_before
    assert collect_rows(IncrementalCounts(spark, str(tmp_path)).read()) == [
        ("a", "b", 4, january, february, 2),
        ("a", "c", 1, february, february, 1),
    ]


def test_refresh_recomputes_only_uncommitted_and_changed_days(spark, tmp_path):
    rows = [
        ("2025-01-01", "ab"),
        ("2025-01-02T23:59", "ab"),
        ("2025-01-03", "a"),
        (None, "ab"),
    ]
    with stopped_before_publishing("version=0000000001"):
        DailyCounts(spark, str(tmp_path)).refresh(
            make_dated_baskets(spark, *rows), days_per_version=2
        )
    table = DailyCounts(spark, str(tmp_path))
    assert table.refresh(make_dated_baskets(spark, *rows)) == ["2025-01-03", "undated"]
    baskets_with_late_arrival = make_dated_baskets(spark, *rows, ("2025-01-01", "abc"))
    assert table.refresh(baskets_with_late_arrival) == ["2025-01-01"]
    assert table.refresh(baskets_with_late_arrival) == []
    assert collect_counts(table.read(date(2025, 1, 1))) == {
        ("a", "b"): 4,
        ("a", "c"): 2,
        ("b", "c"): 2,
    }
    assert collect_counts(table.read(date(2025, 1, 2))) == {("a", "b"): 2}
    assert table.read().count() == 4
    assert collect_rows(table.read_side("undated").select("basket_id")) == [(3,)]


def test_move_window_is_idempotent_and_drops_zero_count_pairs(spark, tmp_path):
    baskets = make_dated_baskets(
        spark,
        ("2025-01-01", "abc"),
        ("2025-01-02", "ab"),
        ("2025-01-03", "xy"),
        (None, "ab"),
    )
    window = DateRange(date(2025, 1, 1), date(2025, 1, 2))
    target_window = window.shifted(timedelta(days=1))
    table = create_window_table(baskets, str(tmp_path), window)
    with stopped_before_publishing("version="):
        move_window(table, baskets, target_window)
    move_window(table, baskets, target_window)
    mtimes_before = snapshot_mtimes(tmp_path)
    move_window(CountTable(spark, str(tmp_path)), baskets, target_window)
    assert snapshot_mtimes(tmp_path) == mtimes_before
    assert collect_counts(table.read()) == {("a", "b"): 2, ("x", "y"): 2}


@pytest.mark.parametrize("arrival", ["2025-01-09", "2025-01-01", None])
def test_move_window_matches_full_recount_for_late_baskets_regardless_of_received_at(
    spark, tmp_path, arrival
):
    def make_received_baskets(received_at, *rows):
        return make_dated_baskets(spark, *rows).withColumn(
            "received_at",
            lit(received_at and utc_timestamp(received_at)).cast("timestamp"),
        )

    initial_df = make_received_baskets(
        "2025-01-03", ("2025-01-01", "ab"), ("2025-01-02", "ab"), ("2025-01-03", "ab")
    )
    late_df = make_received_baskets(
        arrival, ("2025-01-01", "ab"), ("2025-01-01", "pq"), ("2025-01-02", "xy")
    )
    window = DateRange(date(2025, 1, 1), date(2025, 1, 2))
    table = create_window_table(initial_df, str(tmp_path), window)
    target_window = window.shifted(timedelta(days=1))
    changes_df = move_window(table, initial_df.union(late_df), target_window)
    assert collect_counts(table.read()) == {("a", "b"): 4, ("x", "y"): 2}
    if arrival == "2025-01-09":
        assert collect_rows(changes_df) == [
            ("a", "b", 4, 2, 2, 4),
            ("x", "y", 0, 2, 0, 2),
        ]
    move_window(
        table,
        initial_df.union(late_df).union(
            make_received_baskets("2025-01-10", ("2025-01-02", "xy"))
        ),
        target_window,
    )
    assert collect_counts(table.read()) == {("a", "b"): 4, ("x", "y"): 4}


def test_corrections_are_idempotent_and_stale_upsert_does_not_restore_deleted_basket(
    spark, tmp_path
):
    table = CorrectedBaskets(spark, str(tmp_path))
    table.load(make_baskets(spark, "ab", "cd", "ef").withColumn("store_id", lit(5)))
    noon = utc_timestamp("2025-01-01T12:00")
    change_feed = make_changes(
        spark,
        (1, 0, "upsert", noon, ["x"]),
        (2, 1, "delete", noon),
        (3, 9, "upsert", noon, ["y"]),
    )
    assert table.apply(change_feed) == 3
    mtimes_before = snapshot_mtimes(tmp_path)
    assert (
        table.apply(
            change_feed.union(
                make_changes(
                    spark, (4, 1, "upsert", utc_timestamp("2025-01-01"), ["z"])
                )
            )
        )
        == 0
    )
    assert snapshot_mtimes(tmp_path) == mtimes_before
    assert table.apply(make_changes(spark, (5, 9, "upsert", noon, ["w"]))) == 1
    assert collect_rows(
        table.surviving().select("basket_id", "items", "store_id", "action")
    ) == [
        (0, ["x"], 5, "updated"),
        (2, ["e", "f"], 5, "kept"),
        (9, ["w"], None, "inserted"),
    ]


def test_counts_recover_after_failure_between_basket_and_count_commits(spark, tmp_path):
    def run_job():
        change_feed = make_changes(
            spark,
            (1, 0, "upsert", utc_timestamp("2025-01-01"), ["a", "x"]),
            (2, 1, "delete", utc_timestamp("2025-01-01")),
        )
        count_table = CountTable(spark, f"{tmp_path}/counts")
        basket_table = CorrectedBaskets(spark, f"{tmp_path}/baskets")
        return apply_corrections(count_table, basket_table, change_feed)

    CorrectedBaskets(spark, f"{tmp_path}/baskets").load(
        make_baskets(spark, "ab", "cd", "ab")
    )
    with stopped_before_publishing("counts/_versions/version=0000000001"):
        run_job()
    run_job()
    mtimes_before = snapshot_mtimes(tmp_path)
    assert run_job().collect() == [] and snapshot_mtimes(tmp_path) == mtimes_before
    assert collect_counts(CountTable(spark, f"{tmp_path}/counts").read()) == {
        ("a", "b"): 2,
        ("a", "x"): 2,
    }


def test_resolves_long_successor_chains_and_reports_cycles(spark, tmp_path):
    edges = [(f"c{n}", f"c{n + 1}") for n in range(70)] + [
        ("p", "q"),
        ("q", "r"),
        ("r", "p"),
        ("in", "p"),
        ("s", "s"),
    ]
    products = spark.createDataFrame(edges, "item string, replaced_by string")
    counts = count_with_successor_mapping(
        make_baskets(spark, ["c0", "c33", "in"]), products, str(tmp_path)
    )
    mapping_table = Table(spark, str(tmp_path))
    assert collect_counts(counts) == {("c70", "in"): 4}
    assert mapping_table.read().filter("final_name = 'c70'").count() == 70
    assert collect_rows(mapping_table.read_side("endless")) == [
        ("in",),
        ("p",),
        ("q",),
        ("r",),
        ("s",),
    ]


def test_serving_table_is_replaced_atomically(spark, tmp_path):
    publish_lists(make_counts(spark, ("a", "b", 2)), str(tmp_path))
    with stopped_before_publishing("version="):
        publish_lists(make_counts(spark, ("x", "y", 2)), str(tmp_path))
    assert collect_rows(Table(spark, str(tmp_path)).read().select("item")) == [
        ("a",),
        ("b",),
    ]
    publish_lists(make_counts(spark, ("x", "y", 2)), str(tmp_path))
    assert collect_rows(Table(spark, str(tmp_path)).read().select("item")) == [
        ("x",),
        ("y",),
    ]


def test_pipeline_resumes_without_rerunning_completed_stages(spark, tmp_path):
    input_path = str(tmp_path / "entries")
    work_dir = tmp_path / "work"
    make_entries(
        spark, (1, 7, "a"), (2, 7, "a"), (3, 7, "b"), (4, 7, "b c"), (5, None, "a")
    ).write.parquet(input_path)
    with stopped_before_publishing("work/stripes"):
        orders_to_advice(spark, input_path, str(work_dir))
    assert sorted(path.name for path in work_dir.iterdir()) == [
        "audit",
        "baskets",
        "pairs",
        "rejected",
        "settings",
    ]
    mtimes_before = snapshot_mtimes(work_dir)
    with pytest.raises(ValueError, match="belongs to a run"):
        orders_to_advice(spark, input_path, str(work_dir), k=3)
    # Simulate the partial output that a file system without atomic renames could leave behind.
    write_files(work_dir / "stripes", {"part-0": "a b\t999\n"})
    assert collect_rows(orders_to_advice(spark, input_path, str(work_dir))) == [
        ("pairs", "a", 1, "b", 4),
        ("pairs", "b", 1, "a", 4),
        ("stripes", "a", 1, "b", 1),
        ("stripes", "b", 1, "a", 1),
    ]
    assert mtimes_before.items() <= snapshot_mtimes(work_dir).items()
    assert collect_rows(spark.read.parquet(str(work_dir / "audit"))) == [
        (True, 1, "7|a|a|b")
    ]
    assert collect_rows(spark.read.parquet(str(work_dir / "rejected"))) == [
        (4, 7, "b c"),
        (5, None, "a"),
    ]
