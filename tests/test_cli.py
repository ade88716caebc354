"""End-to-end CLI tests, from basket generation to recommendations."""

import json

import pytest

from basketweave.cli import main
from basketweave.plans import sql_parts as sql
from basketweave.plans.files import CLEAN_BASKET_FILES_SQL
from basketweave.plans.upkeep import (
    MAINTAINED_COUNTS_TO_ADVICE_JOB_SQL,
    SLIDE_COUNT_WINDOW_SQL,
)
from basketweave.sources.tables import CountTable, Table
from basketweave.streaming.counts import count_table
from tests.helpers import (
    collect_counts,
    brute_force_counts,
    read_part_files,
    collect_rows,
    sql_rows,
    write_files,
)

pytestmark = pytest.mark.usefixtures("spark")


def read_json_output(capsys):
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_generate_count_and_advise(spark, tmp_path, capsys):
    orders, pairs, stripes, lists, imported, streamed = (
        str(tmp_path / name) for name in "abcdef"
    )
    assert main(["generate", orders, "--baskets", "200", "--items", "30"]) == 0
    assert main(["audit", orders]) == 0
    assert not any(result["has_duplicates"] for result in read_json_output(capsys))
    assert (
        main(["pairs", orders, pairs, "--files", "1"])
        == main(["stripes", orders, stripes, "--files", "1"])
        == 0
    )
    assert main(["pairs", orders, pairs]) == 1

    assert main(["advise", "item7", pairs, stripes]) == 0
    counts = brute_force_counts(
        line.split("|")[1:] for lines in read_part_files(orders) for line in lines
    )
    top_pairs = sorted(
        (pair for pair in counts if "item7" in pair),
        key=lambda pair: (-counts[pair], pair),
    )[:10]
    assert [
        ((row["item_a"], row["item_b"]), row["cnt"]) for row in read_json_output(capsys)
    ] == [(pair, counts[pair] // divisor) for divisor in (1, 2) for pair in top_pairs]

    assert (
        main(["publish-lists", pairs, lists])
        == main(["import-counts", pairs, stripes, imported])
        == 0
    )
    assert (
        Table(spark, lists).read().count(),
        Table(spark, imported).read().count(),
    ) == (300, 2 * len(counts))
    assert main(["stream-counts", orders, streamed]) == 0
    assert collect_counts(count_table(spark, streamed).read()) == counts


def test_ingest_append_and_export(spark, tmp_path):
    entries, table, export = (
        str(tmp_path / name) for name in ("entries", "table", "export")
    )
    spark.createDataFrame(
        [(1, 7, "b"), (2, 7, "a")], "entry_id int, order_id int, item string"
    ).write.parquet(entries)
    batch = write_files(tmp_path / "batch", {"orders": "8|c\n"})
    assert main(["append", batch, table]) == 1
    assert (
        main(["ingest", entries, table])
        == main(["append", batch, table])
        == main(["export", table, export])
        == 0
    )
    assert sorted(sum(read_part_files(export), [])) == ["7|a|b", "8|c"]


def test_incremental_commands_are_noops_on_rerun(odd_warehouse, tmp_path, capsys):
    for _ in range(2):
        assert (
            main(
                [
                    "count-new-lines",
                    f"{odd_warehouse}/basket_lines.parquet",
                    f"{tmp_path}/lines",
                ]
            )
            == 0
        )
        assert (
            main(
                ["refresh-days", f"{odd_warehouse}/baskets.parquet", f"{tmp_path}/days"]
            )
            == 0
        )
    lines_result, days_result, *rerun_results = read_json_output(capsys)
    assert lines_result["new_lines"] and days_result["recounted"]
    assert rerun_results == [{"new_lines": 0}, {"recounted": []}]


def test_clean_writes_repaired_lines(odd_warehouse, tmp_path):
    assert (
        main(["clean", f"{odd_warehouse}/basket_lines.parquet", f"{tmp_path}/out"]) == 0
    )
    expected = sql_rows(
        odd_warehouse, f"SELECT clean_text FROM ({CLEAN_BASKET_FILES_SQL})"
    )
    assert (
        sorted((line,) for lines in read_part_files(tmp_path / "out") for line in lines)
        == expected
    )


def test_move_window_initializes_then_slides_the_window(spark, odd_warehouse, tmp_path):
    for date_range in (("2025-03-03", "2025-03-30"), ("2025-03-10", "2025-04-06")):
        assert (
            main(
                [
                    "move-window",
                    f"{odd_warehouse}/baskets.parquet",
                    str(tmp_path),
                    *date_range,
                ]
            )
            == 0
        )
    expected_sql = f"SELECT item_a, item_b, new_cnt FROM ({SLIDE_COUNT_WINDOW_SQL}) WHERE new_cnt > 0"
    assert collect_rows(CountTable(spark, str(tmp_path)).read()) == sql_rows(
        odd_warehouse, expected_sql
    )


def test_apply_changes_is_idempotent_and_matches_full_recount(
    spark, odd_warehouse, tmp_path, capsys
):
    inputs = [
        f"{odd_warehouse}/{name}.parquet" for name in ("baskets", "basket_changes")
    ]
    for _ in range(2):
        assert main(["apply-changes", *inputs, str(tmp_path)]) == 0
    n_changed_first, n_changed_second = (
        run["changed_baskets"] for run in read_json_output(capsys)
    )
    assert n_changed_first > 0 == n_changed_second
    expected = sql_rows(odd_warehouse, sql.counts(sql.CORRECTED_ITEMS, "pairs_cnt"))
    assert collect_rows(CountTable(spark, f"{tmp_path}/counts").read()) == expected


def test_daily_counts_from_corrected_baskets_can_be_published_queried_and_exported(
    spark, odd_warehouse, tmp_path, capsys
):
    inputs = [
        f"{odd_warehouse}/{name}.parquet" for name in ("baskets", "basket_changes")
    ]
    work_dir, days_dir, lists_dir, text_dir = (
        str(tmp_path / name) for name in ("work", "days", "lists", "text")
    )
    assert (
        main(["refresh-days", inputs[0], days_dir])
        == main(["apply-changes", *inputs, work_dir])
        == 0
    )
    assert (
        main(["refresh-days", f"{work_dir}/baskets", days_dir])
        == main(["publish-lists", days_dir, lists_dir])
        == 0
    )
    expected = [
        row[:4] for row in sql_rows(odd_warehouse, MAINTAINED_COUNTS_TO_ADVICE_JOB_SQL)
    ]
    assert collect_rows(Table(spark, lists_dir).read()) == expected
    assert main(["export-counts", days_dir, text_dir]) == 0
    read_json_output(capsys)
    for counts_dir in (days_dir, text_dir):
        assert main(["ask", "item20", counts_dir]) == 0
        assert [row["cnt"] for row in read_json_output(capsys)] == [
            cnt for item, *_, cnt in expected if item == "item20"
        ]


def test_follow_files_and_merge_baskets_share_a_count_table(spark, tmp_path, capsys):
    inbox = write_files(tmp_path / "in", {"f": "1|a|b\n"})
    batch = write_files(tmp_path / "batch", {"f": "2|a|a|b\n"})
    counts = str(tmp_path / "counts")
    lists = str(tmp_path / "lists")
    assert main(["merge-baskets", batch, counts, "monday"]) == 1
    assert main(["follow-files", inbox, counts, lists]) == 0
    assert (
        main(["merge-baskets", batch, counts, "monday"])
        == main(["merge-baskets", batch, counts, "monday"])
        == 0
    )
    assert (
        main(["follow-files", inbox, counts, lists]) == main(["ask", "a", counts]) == 0
    )
    assert read_json_output(capsys) == [
        {"rank": 1, "item_a": "a", "item_b": "b", "cnt": 6}
    ]
    assert collect_rows(Table(spark, lists).read()) == [
        ("a", 1, "b", 6),
        ("b", 1, "a", 6),
    ]


def test_invalid_arguments_exit_with_code_one_and_write_nothing(tmp_path):
    missing = str(tmp_path / "missing")
    output = str(tmp_path / "out")
    assert main(["advise", "item1000", missing, missing]) == 1
    assert main(["pairs", missing, output]) == 1
    assert main(["run", "nope", missing, output]) == 1
    assert main(["pairs"]) == 1
    assert list(tmp_path.iterdir()) == []
