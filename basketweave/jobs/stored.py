"""Generic readers for stored job output that detect the table type from its metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.jobs.corrections import CorrectedBaskets
from basketweave.jobs.daily_counts import DailyCounts
from basketweave.jobs.new_lines import IncrementalCounts
from basketweave.jobs.pair_summary import PairSummary
from basketweave.operators.counts import PAIR_KEY
from basketweave.sources.count_files import read_counts
from basketweave.sources.tables import CountTable, KeyedTable, Table
from basketweave.sources.versions import get_latest_version

TABLE_CLASSES_BY_KIND = {
    table_cls.KIND: table_cls
    for table_cls in (
        Table,
        KeyedTable,
        CountTable,
        CorrectedBaskets,
        DailyCounts,
        IncrementalCounts,
        PairSummary,
    )
}


def open_table(spark: SparkSession, path: str) -> Table | DailyCounts | None:
    """Open the table at ``path`` with the class that wrote it, or return None if there is no table."""
    kind = get_latest_version(spark, path)[1].get("kind")
    if kind and kind not in TABLE_CLASSES_BY_KIND:
        raise ValueError(
            f"{path} holds {kind}, which only the job that keeps them can read"
        )
    return TABLE_CLASSES_BY_KIND[kind](spark, path) if kind else None


def read_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the table at ``path``, excluding replaced and deleted ones, or fall back to Parquet."""
    table = open_table(spark, path)
    if table is None:
        return spark.read.parquet(path)
    return table.surviving() if isinstance(table, CorrectedBaskets) else table.read()


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read ``item_a, item_b, cnt`` from a count table or a result folder. Daily counts are summed over all days."""
    table = open_table(spark, path)
    if table is None:
        return read_counts(spark, path)
    if not isinstance(table, CountTable | DailyCounts):
        raise ValueError(f"{path} holds {table.KIND}, not counts")
    return (table.totals() if isinstance(table, DailyCounts) else table.read()).select(
        *PAIR_KEY, "cnt"
    )
