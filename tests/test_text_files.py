"""Tests for the text file formats and the jobs that read and write them."""

import gzip
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from basketweave.functions.weights import Weighting
from basketweave.jobs import basket_files as jobs
from basketweave.jobs.result_folders import advise, import_counts
from basketweave.operators.counts import count_pairs, count_stripes
from basketweave.operators.recommend import recommend, recommend_per_group
from basketweave.plans.index import all_plans, sql_definition
from basketweave.sources import text_files
from basketweave.sources.basket_files import (
    read_baskets,
    read_rejected_baskets,
    write_baskets,
)
from basketweave.sources.count_files import (
    read_counts,
    read_quarantined_pairs,
    write_counts,
)
from basketweave.sources.generator import generate_baskets
from basketweave.sources.text_files import read_lines, restore_files
from tests.helpers import (
    collect_counts,
    make_baskets,
    configured,
    make_counts,
    read_part_files,
    collect_rows,
    snapshot_mtimes,
    sql_rows,
    write_files,
)
from tests.warehouses import empty_tables, write_warehouse

RESULT_FILES = {
    "part-r-00000": "item1 item2\t6\nitem1 item4\t4\nitem1 item3\t4\nitem10 item2\t20\n",
    "part-r-00001": "item0 item1\t10\n\nitem1 item5\t2\nitem1 item6\t2\n",
    "notes.txt": "item1 item9\t99\n",
    "_SUCCESS": "",
}


def test_reads_baskets_from_file_directory_or_glob(spark, tmp_path):
    write_files(tmp_path, {"a.txt": "1|x|y\r\n2|z", "b.txt": "3||x|\n"})
    (tmp_path / "c.gz").write_bytes(gzip.compress(b"4|w\n"))
    expected = [("1", ["x", "y"]), ("2", ["z"]), ("3", ["", "x"]), ("4", ["w"])]
    assert collect_rows(read_baskets(spark, str(tmp_path))) == expected
    assert collect_rows(read_baskets(spark, f"{tmp_path}/*.txt")) == expected[:3]
    assert collect_rows(read_baskets(spark, f"{tmp_path}/a.txt")) == expected[:2]


def test_valid_baskets_round_trip_and_invalid_baskets_are_rejected(spark, tmp_path):
    path = str(tmp_path / "out")
    write_baskets(
        make_baskets(
            spark,
            ["b", None, "", " a ", "b"],
            None,
            ["a|b", ""],
            ["a", "", None],
            ["c\r"],
        ),
        path,
    )
    assert collect_rows(read_baskets(spark, path)) == [
        ("0", ["b", "", " a ", "b"]),
        ("1", []),
    ]
    assert collect_rows(read_rejected_baskets(spark, path)) == [
        ("2", ["a|b", ""], "separator"),
        ("3", ["a", ""], "empty_last"),
        ("4", ["c\r"], "separator"),
    ]


def test_rejects_basket_id_containing_separator(spark, tmp_path):
    write_baskets(
        make_baskets(spark, "a").withColumn("basket_id", lit("7|8")),
        str(tmp_path / "out"),
    )
    assert collect_rows(read_rejected_baskets(spark, str(tmp_path / "out"))) == [
        ("7|8", ["a"], "separator")
    ]


def test_quarantines_counts_with_nulls(spark, tmp_path):
    write_counts(
        make_counts(spark, ("a", None, 2), ("a", "b", None)), str(tmp_path / "out")
    )
    assert collect_rows(read_quarantined_pairs(spark, str(tmp_path / "out"))) == [
        ("a", "b", None),
        ("a", None, 2),
    ]


def test_overwrite_is_opt_in_and_backs_up_existing_directory(spark, tmp_path):
    path = str(tmp_path / "out")
    write_baskets(make_baskets(spark, "a"), path)
    with pytest.raises(FileExistsError):
        write_baskets(make_baskets(spark, "b"), path)
    write_baskets(make_baskets(spark, "c"), path, overwrite=True)
    (backup_dir,) = tmp_path.glob(".replaced-out-*")
    assert (read_part_files(path), read_part_files(backup_dir)) == (
        [["0|c"]],
        [["0|a"]],
    )


@pytest.mark.parametrize("num_files", [None, 3])
def test_result_files_are_sorted_and_round_trip(spark, tmp_path, num_files):
    counts = count_pairs(generate_baskets(spark, 300, num_items=40))
    path = str(tmp_path / "out")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_counts(counts, path, num_files)
    pairs_per_file = [
        [tuple(line.split()[:2]) for line in lines] for lines in read_part_files(path)
    ]
    assert (
        len(pairs_per_file) == (num_files or 8) and (tmp_path / "out/_SUCCESS").exists()
    )
    assert all(
        pairs == sorted(pairs)
        for pairs in ([sum(pairs_per_file, [])] if num_files else pairs_per_file)
    )
    assert collect_counts(read_counts(spark, path)) == collect_counts(counts)


def test_quarantines_pairs_that_serialize_ambiguously(spark, tmp_path):
    input_path = write_files(
        tmp_path / "in", {"orders": "0|a b|c\n1|a|b c\n2|x|y\n3||x\n"}
    )
    jobs.count_files(spark, input_path, str(tmp_path / "out"), Weighting.PAIRS)
    assert read_part_files(tmp_path / "out") == [["x y\t2"]]
    quarantined_df = read_quarantined_pairs(spark, str(tmp_path / "out"))
    assert collect_counts(quarantined_df) == {
        ("a", "b c"): 2,
        ("a b", "c"): 2,
        ("", "x"): 2,
    }


def test_count_files_does_not_overwrite_existing_output(spark, tmp_path):
    write_files(tmp_path, {"in/orders": "0|a|b\n", "out/kept": "x"})
    mtimes_before = snapshot_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        jobs.count_files(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), Weighting.STRIPES
        )
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = make_counts(spark, ("a", "b", 1)).withColumn(
        "cnt", raise_error(col("item_a")).cast("long")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write_counts(failing_df, str(tmp_path / "out"))
    assert list(tmp_path.iterdir()) == []


def test_only_part_files_are_ranked_overall_and_per_file(spark, tmp_path):
    counts = read_counts(spark, write_files(tmp_path, RESULT_FILES), with_file=True)
    assert collect_rows(recommend(counts, "item1", k=2)) == [
        (1, "item0", "item1", 10),
        (2, "item1", "item2", 6),
    ]
    assert collect_rows(recommend_per_group(counts, "item1", k=2)) == [
        ("part-r-00000", 1, "item1", "item2", 6),
        ("part-r-00000", 2, "item1", "item3", 4),
        ("part-r-00001", 1, "item0", "item1", 10),
        ("part-r-00001", 2, "item1", "item5", 2),
    ]


def test_advise_breaks_ties_by_file_order_and_reports_malformed_lines(
    spark, tmp_path, caplog
):
    # The truncated line is synthetic test data.
    result_dirs = {
        "pairs": write_files(tmp_path / "pairs", RESULT_FILES),
        "stripes": write_files(
            tmp_path / "stripes", {"part-0": "item7 item1 +3\nitem1 ite\n \n"}
        ),
    }
    assert collect_rows(
        advise(spark, "item1", result_dirs, str(tmp_path / "report"), k=2)
    ) == [
        ("pairs", 1, "part-r-00001", "item0", "item1", 10),
        ("pairs", 2, "part-r-00000", "item1", "item2", 6),
        ("pairs", 3, "part-r-00000", "item1", "item4", 4),
        ("pairs", 4, "part-r-00001", "item1", "item5", 2),
        ("stripes", 1, "part-0", "item7", "item1", 3),
    ]
    assert collect_rows(spark.read.parquet(str(tmp_path / "report"))) == [
        ("stripes", "part-0", "item1 ite")
    ]
    assert "ignored 1 lines" in caplog.text


def test_advise_validates_item_name_before_reading(spark, tmp_path):
    with pytest.raises(ValueError, match="not an item name"):
        advise(spark, "item1000", {"pairs": str(tmp_path / "missing")})


def test_malformed_count_lines_fail_on_read_and_are_quarantined_on_import(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    malformed_lines = ["a b", "a b 1.0", "a b 9223372036854775808", "a b c 1"]
    input_path = write_files(
        tmp_path / "in", {"part-0": "\n".join([" b\va  -07 ", "", *malformed_lines])}
    )
    with pytest.raises(Exception, match="malformed count line: a b"):
        read_counts(spark, input_path).collect()
    table = import_counts(spark, {"old": input_path}, str(tmp_path / "table"))
    assert collect_rows(table.read()) == [("old", "part-0", "b", "a", -7)]
    assert collect_rows(table.read_side("quarantine")) == [
        ("old", "part-0", line) for line in malformed_lines
    ]


def test_audit_finds_first_line_with_duplicate_items_across_input_splits(
    spark, tmp_path
):
    lines = [f"{n}|a|{'a' if n in (950, 1000, 2500) else 'b'}" for n in range(3000)]
    write_files(
        tmp_path,
        {"long": "\n".join(lines), "clean": "7|a|A\n\n", "ragged 1+1": " 7|a|| \n"},
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert collect_rows(jobs.audit_files(spark, str(tmp_path))) == [
            ("clean", 2, 0, False, None),
            ("long", 3000, 3, True, "950|a|a"),
            ("ragged 1+1", 1, 1, True, " 7|a|| "),
        ]
        assert collect_rows(jobs.audit_duplicates(spark, str(tmp_path))) == [
            (True, 4, "950|a|a")
        ]
    assert collect_rows(jobs.audit_duplicates(spark, str(tmp_path / "clean"))) == [
        (False, 0, None)
    ]


def test_file_restored_in_chunks_preserves_line_order(spark, tmp_path, monkeypatch):
    shuffled_df = spark.range(2000).orderBy(F.hash("id"))
    archive_df = shuffled_df.selectExpr(
        "'007' AS file_name", "id AS line_no", "string(id) AS line_text"
    )
    monkeypatch.setattr(text_files, "PIECE_BITS", 7)
    path = restore_files(archive_df, str(tmp_path / "files"))
    assert len(list(tmp_path.glob("files/file_name=007/*/part-*"))) == 16
    lines = read_lines(spark, path).orderBy("position").select("file_name", "line_text")
    assert lines.collect() == [("007", str(n)) for n in range(2000)]


def test_pair_counts_are_twice_stripe_counts_after_cleaning(spark, tmp_path):
    raw_lines = ["1|a|b|a||", "1|a|b|a||", "1|b|c", "2||", ""]
    path = str(tmp_path / "clean")
    cleaned_df = jobs.clean_files(
        spark.createDataFrame(
            list(enumerate(raw_lines)), "line_id long, line_text string"
        ),
        path,
    )
    assert collect_rows(cleaned_df) == [(0, "1|a|b", 2, 3), (2, "1|b|c", 1, 0)]
    assert collect_rows(jobs.read_dropped_lines(spark, path)) == [
        (1, "1|a|b|a||", "resent"),
        (3, "2||", "no_items"),
        (4, "", "no_items"),
    ]
    assert collect_counts(count_pairs(read_baskets(spark, path))) == {
        ("a", "b"): 2,
        ("b", "c"): 2,
    }
    assert collect_counts(count_stripes(read_baskets(spark, path))) == {
        ("a", "b"): 1,
        ("b", "c"): 1,
    }


def assert_uniform(frequencies, expected_values):
    expected_count = frequencies.total() / len(expected_values)
    assert set(frequencies) == set(expected_values)
    assert all(
        abs(n - expected_count) <= 5 * math.sqrt(expected_count)
        for n in frequencies.values()
    )


def test_generated_files_are_uniform_and_pass_duplicate_audit(spark, tmp_path):
    audit_result = jobs.generate_files(spark, str(tmp_path / "out"), 30_000)
    assert audit_result == {
        "has_duplicates": False,
        "n_offending": 0,
        "first_line": None,
    }
    records = [
        line.split("|") for lines in read_part_files(tmp_path / "out") for line in lines
    ]
    item_names = [f"item{n}" for n in range(1000)]
    assert sorted(int(fields[0]) for fields in records) == list(range(30_000))
    assert_uniform(Counter(len(fields) - 1 for fields in records), range(1, 16))
    assert_uniform(
        Counter(item for fields in records for item in fields[1:]), item_names
    )
    assert_uniform(Counter(fields[1] for fields in records), item_names)


def test_generated_basket_size_can_equal_but_not_exceed_item_count(spark):
    baskets = generate_baskets(spark, 3000, num_items=3, min_items=3, max_items=3)
    permutation_counts = Counter(
        "".join(item[-1] for item in items) for _, items in baskets.collect()
    )
    assert_uniform(permutation_counts, ["012", "021", "102", "120", "201", "210"])
    with pytest.raises(ValueError, match="cannot hold"):
        generate_baskets(spark, num_items=14)


def test_generated_baskets_depend_only_on_seed_and_id(spark):
    baseline = collect_rows(generate_baskets(spark, 50))
    assert (
        collect_rows(generate_baskets(spark, 500))[:50]
        == baseline
        != collect_rows(generate_baskets(spark, 50, seed=1))
    )


def test_files_with_same_basename_get_separate_audit_rows(spark, tmp_path):
    write_files(tmp_path, {"d1/orders.txt": "1|a|b\n", "d2/orders.txt": "1|a|a\n"})
    for pattern in ("d*/orders.txt", "{d1,d2}"):
        audit_df = jobs.audit_files(spark, f"{tmp_path}/{pattern}").select(
            "file_name", "has_duplicates"
        )
        assert collect_rows(audit_df) == [
            ("d1/orders.txt", False),
            ("d2/orders.txt", True),
        ]
    assert (
        jobs.audit_files(spark, f"{tmp_path}/d1/orders.txt").first().file_name
        == "orders.txt"
    )


@pytest.mark.parametrize(
    "name",
    [
        "read_counts",
        "advisor_job",
        "duplicate_audit_job",
        "append_baskets",
        "read_baskets",
    ],
)
def test_plans_preserve_leading_bom_character_in_first_line(spark, tmp_path, name):
    tables = {
        "basket_lines": [
            (n, f"file{n // 2}", n % 2 + 1, None, "\ufeff7|a|a") for n in range(6)
        ],
        "count_lines": [
            (n, "pairs", f"part-{n // 2}", n % 2 + 1, f"\ufeffx{n} item5\t2")
            for n in range(6)
        ],
    }
    data_dir = write_warehouse(tmp_path, empty_tables() | tables)
    plan = all_plans()[name]
    rows = collect_rows(plan(spark, data_dir))
    assert rows == sql_rows(data_dir, sql_definition(plan))
    assert rows and all("".join(map(str, row)).count("\ufeff") == 1 for row in rows)


def test_write_counts_preserves_leading_bom_character_in_first_item(spark, tmp_path):
    rows = [("\ufeffa", "\ufeffb", 1), ("\ufeffa", "\ufeffc", 2)]
    write_counts(make_counts(spark, *rows), str(tmp_path / "out"), num_files=1)
    assert collect_rows(read_counts(spark, str(tmp_path / "out"))) == rows
