"""Test per-batch shuffle cost as history grows, and the incremental jobs that publish recommendation lists."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, timestamp_seconds, xxhash64

from basketweave.functions.weights import Weighting
from basketweave.jobs.corrections import CorrectedBaskets, sync_counts
from basketweave.jobs.daily_counts import DailyCounts
from basketweave.jobs.growing_files import count_appended_lines, follow_files
from basketweave.jobs.maintained_advice import maintain_advice
from basketweave.jobs.new_lines import IncrementalCounts, count_new_lines
from basketweave.jobs.stored import read_totals
from basketweave.sources.count_files import read_quarantined_pairs
from basketweave.sources.tables import CountTable
from basketweave.streaming.answers import answer_batch, prepare_answers
from basketweave.streaming.counts import update_advice
from basketweave.streaming.orders import OrderAssembly
from tests.helpers import (
    collect_counts,
    utc_timestamp,
    configured,
    make_counts,
    collect_rows,
    shuffled_bytes,
    snapshot_mtimes,
    stopped_before_publishing,
    write_files,
)
from tests.test_upkeep import make_changes, make_dated_baskets


def keep_advice(rows, step, folder):
    update_advice(rows.select("items"), step, folder)


def answer(rows, step, folder):
    prepared_answers = prepare_answers(
        make_counts(rows.sparkSession, ("item1", "item2", 2))
    )
    answer_batch(
        rows.selectExpr("key AS request_id", "'item1' AS item"),
        step,
        folder,
        prepared_answers,
    )


def assemble(rows, step, folder):
    entries = rows.selectExpr(
        "key AS order_id", "~key AS entry_id", "items[0] AS item", "time AS received_at"
    )
    OrderAssembly(rows.sparkSession, folder).take(entries, step)


def correct(rows, step, folder):
    baskets = CorrectedBaskets(rows.sparkSession, f"{folder}/baskets")
    if step == 0:
        baskets.load(rows.selectExpr("key AS basket_id", "items"))
    else:
        change_exprs = (
            "id AS change_id",
            "xxhash64(id % 1000) AS basket_id",
            "'upsert' AS change_kind",
            "time AS changed_at",
        )
        baskets.apply(rows.selectExpr(*change_exprs, "items"))
    sync_counts(
        CountTable(rows.sparkSession, f"{folder}/counts"), baskets, Weighting.PAIRS
    )


def count_lines(rows, step, folder):
    line_exprs = (
        "hex(key) AS file_name",
        "id AS line_no",
        "time AS landed_at",
        "concat_ws('|', id, items) AS line_text",
    )
    count_new_lines(
        IncrementalCounts(rows.sparkSession, folder), rows.selectExpr(*line_exprs)
    )


@pytest.mark.parametrize("take", [keep_advice, answer, assemble, correct, count_lines])
def test_batch_shuffle_size_does_not_grow_with_history(
    spark, tmp_path, take, record_property
):
    def make_batch(start_id, n_rows):
        items = array(F.hex(xxhash64("id")), col("id").cast("string")).alias("items")
        time = timestamp_seconds(600 * col("id")).alias("time")
        return spark.range(start_id, start_id + n_rows, numPartitions=2).select(
            "id", xxhash64("id").alias("key"), items, time
        )

    def measure_shuffle_bytes(n_history_rows):
        take(make_batch(0, n_history_rows), 0, f"{tmp_path}/{n_history_rows}")
        bytes_before = shuffled_bytes(spark)
        take(make_batch(1_000_000, 300), 1, f"{tmp_path}/{n_history_rows}")
        return shuffled_bytes(spark) - bytes_before

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        short_history_bytes = measure_shuffle_bytes(5000)
        long_history_bytes = measure_shuffle_bytes(50_000)
    record_property("shuffled_bytes", (short_history_bytes, long_history_bytes))
    assert 0 < long_history_bytes <= 1.1 * short_history_bytes


def append(path, text):
    with path.open("ab") as file:
        file.write(text.encode())


def test_follow_files_counts_each_complete_line_exactly_once(spark, tmp_path):
    input_dir, counts_dir, lists_dir = (
        tmp_path / name for name in ("in", "counts", "lists")
    )

    def run():
        recommendations = follow_files(
            spark, str(input_dir), str(counts_dir), str(lists_dir)
        ).read()
        return collect_rows(
            recommendations.filter("item = 'a'").select("neighbor", "cnt")
        )

    write_files(input_dir, {"one": "\ufeff1|a|b\r\n2|a|c", "empty": ""})
    assert run() == [("b", 2)]
    append(input_dir / "one", "ake\n3|a|b\n")
    write_files(input_dir, {"two": "1|a|b\n"})
    for stop_at in ("counts/_versions", "lists/_versions"):
        with stopped_before_publishing(stop_at):
            run()
    assert run() == [("b", 6), ("cake", 2)]
    mtimes_before = snapshot_mtimes(tmp_path)
    assert (
        run() == [("b", 6), ("cake", 2)] and snapshot_mtimes(tmp_path) == mtimes_before
    )
    write_files(input_dir, {"one": "1|a\n"})
    with pytest.raises(ValueError, match="one is shorter"):
        run()


def test_line_numbers_are_consistent_across_file_splits(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"long": "1|a|b\n" * 900 + "2|a|"})
    table = CountTable(spark, f"{tmp_path}/t")
    for split_bytes, appended_text in (("700", "c\n" + "3|a|d\n" * 400), ("1100", "")):
        with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            assert count_appended_lines(table, input_dir) == 1
        append(tmp_path / "in" / "long", appended_text)
    assert collect_counts(table.read()) == {
        ("a", "b"): 1800,
        ("a", "c"): 2,
        ("a", "d"): 800,
    }


def test_corrections_overwrite_only_affected_days_and_update_export_and_lists(
    spark, tmp_path
):
    dated_baskets = [
        (f"2025-01-0{day}", items)
        for day, items in enumerate(["ab", "ac", "xy", ["p", "q r"]], 1)
    ]
    dated_baskets.append((None, "ab"))
    upsert = "upsert", utc_timestamp("2025-02-01"), ["a", "b"]
    changes = make_changes(
        spark,
        (1, 1, *upsert),
        (2, 2, "delete", utc_timestamp("2025-02-01")),
        (3, 9, *upsert),
    )

    def run():
        return collect_rows(
            maintain_advice(
                make_dated_baskets(spark, *dated_baskets), changes, str(tmp_path)
            ).read()
        )

    with stopped_before_publishing("lists/_versions"):
        run()
    expected = [
        ("a", 1, "b", 4, 2),
        ("b", 1, "a", 4, 2),
        ("p", 1, "q r", 2, 1),
        ("q r", 1, "p", 2, 1),
    ]
    assert run() == expected
    mtimes_before = snapshot_mtimes(tmp_path)
    assert run() == expected and snapshot_mtimes(tmp_path) == mtimes_before
    daily_counts = DailyCounts(spark, f"{tmp_path}/daily")
    assert [entry["version"] for entry in daily_counts.properties["days"].values()] == [
        0,
        1,
        1,
        0,
        1,
    ]
    assert collect_rows(daily_counts.read_side("undated").select("basket_id")) == [
        (4,),
        (9,),
    ]
    assert collect_counts(read_totals(spark, f"{tmp_path}/totals")) == {("a", "b"): 4}
    assert collect_counts(read_quarantined_pairs(spark, f"{tmp_path}/totals")) == {
        ("p", "q r"): 2
    }
