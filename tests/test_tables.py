"""Tests for versioned tables with atomic commits."""

import pytest

from basketweave.functions.weights import Weighting
from basketweave.jobs.stored import read_rows, read_totals
from basketweave.sources import tables
from basketweave.sources.tables import CountTable, KeyedTable, Table
from tests.helpers import (
    collect_counts,
    make_counts,
    collect_rows,
    snapshot_mtimes,
    stopped_before_publishing,
    write_files,
)


def test_interrupted_commit_leaves_rows_side_tables_and_properties_unchanged(
    spark, tmp_path
):
    Table(spark, str(tmp_path)).create(
        spark.range(2), {"notes": spark.range(5, 6)}, owner="first"
    )
    mtimes_before = snapshot_mtimes(tmp_path)
    with stopped_before_publishing("version="):
        Table(spark, str(tmp_path)).replace(
            spark.range(9), {"notes": spark.range(1)}, owner="second"
        )
    table = Table(spark, str(tmp_path))
    assert snapshot_mtimes(tmp_path) == mtimes_before
    assert (collect_rows(table.read()), collect_rows(table.read_side("notes"))) == (
        [(0,), (1,)],
        [(5,)],
    )
    assert table.properties["owner"] == "first"


def test_reader_keeps_snapshot_and_stale_writer_fails(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.create(spark.range(1))
    snapshot_df = table.read()
    stale_writer = Table(spark, str(tmp_path))
    table.replace(spark.range(7, 8))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(3))
    assert (
        collect_rows(snapshot_df),
        collect_rows(Table(spark, str(tmp_path)).read()),
    ) == ([(0,)], [(7,)])


def test_create_fails_in_non_empty_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Table(spark, write_files(tmp_path, {"part-0.parquet": ""})).create(
            spark.range(1)
        )


def test_open_fails_on_table_type_mismatch(spark, tmp_path):
    CountTable(spark, str(tmp_path)).add(
        make_counts(spark, ("a", "b", 2)), Weighting.PAIRS
    )
    with pytest.raises(ValueError, match="holds pair counts"):
        Table(spark, str(tmp_path))


def test_append_is_idempotent_per_step_and_rejects_earlier_steps(spark, tmp_path):
    for step in (0, 0, 1, 1):
        Table(spark, str(tmp_path)).append(spark.range(step, step + 1), step=step)
    with pytest.raises(ValueError, match="cannot go back"):
        Table(spark, str(tmp_path)).append(spark.range(1), step=0)
    assert collect_rows(Table(spark, str(tmp_path)).read()) == [(0,), (1,)]


@pytest.fixture
def frequent_merges(monkeypatch):
    monkeypatch.setattr(tables, "VERSIONS_PER_MERGE", 2)


def test_compaction_merges_small_appends_and_skips_initial_load(
    spark, tmp_path, frequent_merges
):
    table = Table(spark, str(tmp_path))
    table.create(spark.range(1))
    for n in range(1, 10):
        table.append(spark.range(n, n + 1, numPartitions=1))
    assert collect_rows(table.read()) == [(n,) for n in range(10)]
    assert len(table.live_versions()) == 3 and table.live_versions()[0] == 0


def test_upserts_replace_all_rows_of_a_key_across_compactions(
    spark, tmp_path, frequent_merges
):
    expected = {}
    for batch in (
        {"a": [1, 2], "b": [3]},
        {"a": [4]},
        {"a": [5, 6], "c": [7]},
        {"b": [8]},
        {"c": [9]},
    ):
        table = KeyedTable(spark, str(tmp_path), "key")
        table.append(
            spark.createDataFrame(
                [(n, key) for key in batch for n in batch[key]], "n int, key string"
            )
        )
        expected |= batch
        assert collect_rows(table.read()) == sorted(
            (n, key) for key in expected for n in expected[key]
        )
    assert len(table.live_versions()) == 2


def test_counts_are_summed_and_zero_totals_dropped_across_compactions(
    spark, tmp_path, frequent_merges
):
    table = CountTable(spark, str(tmp_path))
    table.create(make_counts(spark, ("a", "b", 2), ("a", "c", 4)))
    for deltas in ([("a", "b", -2)], [("a", "c", 2)], [("b", "c", 2)]):
        table.add(make_counts(spark, *deltas), Weighting.PAIRS)
    assert collect_counts(table.read()) == {("a", "c"): 6, ("b", "c"): 2}
    table.compact()
    assert collect_counts(table.read_versions(table.live_versions())) == {
        ("a", "c"): 6,
        ("b", "c"): 2,
    }


def test_deltas_are_compacted_once_they_reach_half_the_table_size(spark, tmp_path):
    def make_pair_counts(num_pairs, cnt):
        return spark.range(num_pairs).selectExpr(
            "md5(string(id)) AS item_a", "'z' AS item_b", f"{cnt}L AS cnt"
        )

    table = CountTable(spark, str(tmp_path))
    for num_pairs, cnt in ((20_000, 2), (1, 2), (1, 2), (19_000, -2)):
        table.add(make_pair_counts(num_pairs, cnt), Weighting.PAIRS)
    assert table.live_versions() == [0, 1, 2, 3]
    table.add(make_pair_counts(1, 2), Weighting.PAIRS)
    assert (
        table.read_versions(table.live_versions()).count(),
        table.read().count(),
    ) == (1002, 1001)


def test_replaced_rows_are_not_visible_to_any_reader(spark, tmp_path):
    path = str(tmp_path / "it's 100% a table")
    for n in (1, 2):
        KeyedTable(spark, path, "id").replace(spark.range(n, n + 1))
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(path)
    assert (
        collect_rows(
            spark.read.schema("id bigint")
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
        == []
    )
    assert collect_rows(read_rows(spark, path)) == [(2,)]
    with pytest.raises(ValueError, match="not counts"):
        read_totals(spark, path)
