"""Test shopper erasure against brute-force counts and hand-computed results, using synthetic shoppers."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from basketweave import cli
from basketweave.cluster import new_scratch_path, temporary_scratch
from basketweave.jobs import erasure
from basketweave.jobs.erasure import AdviceSnapshot, erase_shoppers
from basketweave.operators.counts import count_pairs
from basketweave.plans.upkeep import rebuild_counts_after_erasure
from tests.helpers import (
    collect_counts,
    brute_force_counts,
    collect_rows,
    snapshot_mtimes,
    stopped_before_publishing,
    make_table,
)

PARTNERS = [f"p{n:02}" for n in range(11)]
RETAINED_BASKETS = [(2, ["hub", partner]) for partner in PARTNERS] + [
    (None, ["x", "y"]),
    (3, None),
]
ERASED_BASKETS = [
    (1, ["hub", "private", "private"]),
    (1, ["hub", "p10", None]),
    (1, None),
]


def make_baskets_table(spark):
    rows = (
        {"basket_id": n, "shopper_id": shopper_id, "items": items}
        for n, (shopper_id, items) in enumerate(RETAINED_BASKETS + ERASED_BASKETS)
    )
    return make_table(spark, "baskets", *rows)


def make_erasure_requests(spark, *shopper_ids):
    return make_table(
        spark,
        "erasure_requests",
        *({"shopper_id": shopper_id} for shopper_id in shopper_ids),
    )


@pytest.fixture(scope="module")
def old(spark, tmp_path_factory):
    snapshot = AdviceSnapshot(spark, str(tmp_path_factory.mktemp("old")))
    snapshot.load(make_baskets_table(spark))
    return snapshot


def test_interrupted_erasure_resumes_incrementally_and_removes_shopper_data(
    spark, old, tmp_path, monkeypatch
):
    def erase(*shopper_ids):
        erase_shoppers(
            old,
            make_erasure_requests(spark, *shopper_ids),
            AdviceSnapshot(spark, str(tmp_path)),
        )

    def spy_count_pairs(baskets):
        input_row_counts.append(baskets.count())
        return count_pairs(baskets)

    input_row_counts = []
    monkeypatch.setattr(erasure, "count_pairs", spy_count_pairs)
    for table in ("/counts/", "/lists/"):
        with stopped_before_publishing(table):
            erase(1, 1, None, 99)
    erase(1, 1, None, 99)

    new = AdviceSnapshot(spark, str(tmp_path))
    assert set(input_row_counts) == {len(ERASED_BASKETS)}
    assert new.baskets.read().count() == len(RETAINED_BASKETS)
    assert collect_counts(new.counts.read()) == brute_force_counts(
        items for _, items in RETAINED_BASKETS
    )
    assert collect_rows(new.lists.read()) == [
        *(
            ("hub", rank, partner, 2, 11)
            for rank, partner in enumerate(PARTNERS[:10], 1)
        ),
        *((partner, 1, "hub", 2, 1) for partner in PARTNERS),
        ("x", 1, "y", 2, 1),
        ("y", 1, "x", 2, 1),
    ]
    assert "private" not in str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in tmp_path.rglob("*.parquet")
        ]
    )

    mtimes_before = snapshot_mtimes(tmp_path)
    erase(1)
    with pytest.raises(ValueError, match="fewer requests"):
        erase(1, 2)
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_erasure_rejects_source_snapshot_as_target(spark, old):
    with pytest.raises(ValueError, match="does not stem"):
        erase_shoppers(old, make_erasure_requests(spark, 1), old)


def test_erasure_plan_retains_only_one_version_per_table(spark, odd_warehouse):
    with temporary_scratch(spark):
        scratch_dir = Path(urlparse(new_scratch_path(spark, "probe")).path).parent
        assert rebuild_counts_after_erasure(spark, odd_warehouse).count()
        parquet_dirs = {
            file.parent.relative_to(scratch_dir).parts
            for file in scratch_dir.rglob("*.parquet")
        }
    assert sorted(parts[1:] for parts in parquet_dirs) == [
        (table, "_versions", "version=0000000000")
        for table in ("baskets", "counts", "lists")
    ]


def test_cli_erases_shoppers_and_reports_snapshot_to_delete(spark, tmp_path, capsys):
    baskets_path, requests_path, old_path, new_path = (
        str(tmp_path / name) for name in ("in", "requests", "first", "second")
    )
    make_baskets_table(spark).write.parquet(baskets_path)
    make_erasure_requests(spark, 1).write.parquet(requests_path)
    assert cli.main(["store-advice", baskets_path, old_path]) == 0
    mtimes_before = snapshot_mtimes(old_path)
    assert cli.main(["erase-shoppers", old_path, requests_path, new_path]) == 0
    assert json.loads(capsys.readouterr().out)["still_to_delete"].endswith(old_path)
    assert snapshot_mtimes(old_path) == mtimes_before
    assert cli.main(["ask", "private", f"{new_path}/counts"]) == 0
    assert capsys.readouterr().out == ""
