"""Shared test helpers: DataFrame builders, brute-force reference counts and assertions."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import permutations
from pathlib import Path

import duckdb
import pytest

from basketweave.sources import folders
from basketweave.sources.warehouse import SCHEMAS


def utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_baskets(spark, *item_lists):
    rows = [
        (i, None if items is None else list(items))
        for i, items in enumerate(item_lists)
    ]
    return spark.createDataFrame(rows, "basket_id bigint, items array<string>")


def make_counts(spark, *rows):
    return spark.createDataFrame(list(rows), "item_a string, item_b string, cnt bigint")


def make_table(spark, name, *rows):
    """Build a DataFrame with a warehouse table's schema from dicts. Omitted columns are null."""
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def _normalize_value(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _sorted_rows(table):
    rows = [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    return sorted(
        rows,
        key=lambda row: [
            (v is None, round(v, 9) if isinstance(v, float) else v) for v in row
        ],
    )


def collect_rows(df):
    """Collect all rows as sorted tuples, with nulls last and timestamps in UTC."""
    return _sorted_rows(df.toArrow())


def collect_counts(df):
    rows = collect_rows(df.select("item_a", "item_b", "cnt"))
    counts = {(a, b): cnt for a, b, cnt in rows}
    assert len(counts) == len(rows), "a pair has several rows"
    return counts


def brute_force_counts(item_lists, weighting="pairs"):
    counts = Counter()
    for items in item_lists:
        items = [item for item in items or [] if item is not None]
        if weighting == "pairs":
            counts.update(
                tuple(sorted(pair))
                for pair in permutations(items, 2)
                if pair[0] != pair[1]
            )
        else:
            partners = items if weighting == "stripes" else set(items)
            counts.update((a, b) for a in set(items) for b in partners if a < b)
    return dict(counts)


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(query).to_arrow_table()


def sql_rows(data_dir, query):
    def as_utc(value):
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    return [tuple(map(as_utc, row)) for row in _sorted_rows(run_sql(data_dir, query))]


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )


def write_files(folder, files):
    """Write ``{relative path: text}`` without newline translation and return the folder's path."""
    for name, text in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def read_part_files(folder):
    """Return the lines of each part file, ordered by file name."""
    return [
        path.read_bytes().decode().split("\n")[:-1]
        for path in sorted(Path(folder).glob("part-*"))
    ]


def snapshot_mtimes(folder):
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df):
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def recorded_plans(spark):
    """Yield a list that is populated on exit with the physical plan of every statement run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        n_executions = status_store.executionsCount()
        return (
            status_store.executionsList(n_executions - 1, 1).head().executionId()
            if n_executions
            else -1
        )

    plans, previous_id = [], get_last_execution_id()
    yield plans
    executions = (
        status_store.execution(i)
        for i in range(previous_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def shuffled_bytes(spark):
    """Return the session's cumulative shuffle write size in bytes."""
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_before_publishing(fragment):
    """Inject a failure just before publishing to a path containing ``fragment``, and expect the block to raise."""
    original_move = folders.move

    def failing_move(spark, source, target):
        if fragment in target:
            raise RuntimeError("stopped by the test")
        original_move(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(folders, "move", failing_move)
        yield
