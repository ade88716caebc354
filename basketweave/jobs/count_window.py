"""Sliding-window pair counts, updated incrementally from the baskets that enter and leave the window."""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when

from basketweave.cluster import materialize
from basketweave.functions.calendar import in_date_range
from basketweave.functions.weights import Weighting
from basketweave.operators.baskets import basket_fingerprint
from basketweave.operators.counts import PAIR_KEY, count_weighted
from basketweave.operators.pairs import tallied_pairs
from basketweave.sources.tables import CountTable

# Sentinel for a missing arrival time, in microseconds.
MIN_ARRIVAL_MICROS = -(2**63)


class DateRange(NamedTuple):
    """An inclusive range of UTC dates from ``first`` to ``last``."""

    first: date
    last: date

    def shifted(self, offset: timedelta) -> DateRange:
        """Return a range of the same length that starts ``offset`` later."""
        return DateRange(self.first + offset, self.last + offset)

    def holds_order(self) -> Column:
        """Return a predicate that is true for baskets ordered within the range."""
        return in_date_range("ordered_at", self.first, self.last)


def _arrival_micros() -> Column:
    return coalesce(unix_micros("received_at"), lit(MIN_ARRIVAL_MICROS))


def _coverage_aggregates(window: DateRange) -> list[Column]:
    """Return aggregates for the arrival watermark and the fingerprint of the baskets in ``window``."""
    watermark = coalesce(
        F.max(when(window.holds_order(), _arrival_micros())), lit(MIN_ARRIVAL_MICROS)
    )
    return [
        watermark.alias("counted_until"),
        basket_fingerprint(window.holds_order()).alias("baskets"),
    ]


def create_window_table(
    baskets: DataFrame,
    table_path: str,
    window: DateRange,
    weighting: Weighting = Weighting.PAIRS,
) -> CountTable:
    """Create a count table for ``window``, recording the date range and arrival watermark in its properties."""
    table = CountTable(baskets.sparkSession, table_path)
    in_window = baskets.filter(window.holds_order())
    coverage = in_window.agg(*_coverage_aggregates(window)).first().asDict()
    table.create(
        count_weighted(in_window, weighting),
        weighting=weighting,
        days=list(map(str, window)),
        **coverage,
    )
    return table


def move_window(table: CountTable, baskets: DataFrame, window: DateRange) -> DataFrame:
    """Atomically update the stored counts to match a recount of ``window``. Write nothing if they are up to date.

    Returns ``old_cnt, added, retired, new_cnt`` for each pair in the old or new window. Only baskets that arrived by
    the stored watermark are subtracted, and later arrivals are added wherever they fall in ``window``. If previously
    counted baskets have changed, for example after corrections, all counts are retired and recomputed.
    """
    stored_window = DateRange(*map(date.fromisoformat, table.properties["days"]))
    was_counted = stored_window.holds_order() & (
        _arrival_micros() <= table.properties["counted_until"]
    )
    relevant = baskets.filter(window.holds_order() | stored_window.holds_order())
    coverage = (
        relevant.agg(
            basket_fingerprint(was_counted).alias("earlier"),
            *_coverage_aggregates(window),
        )
        .first()
        .asDict()
    )
    stored_counts = table.read().withColumnRenamed("cnt", "old_cnt")
    if coverage.pop("earlier") != table.properties["baskets"]:
        stored_counts = stored_counts.withColumn("retired", col("old_cnt"))
        was_counted = lit(False)

    weight = Weighting(table.properties["weighting"]).weight()
    is_entering = col("enters")
    delta_baskets = relevant.filter(window.holds_order() != was_counted).select(
        window.holds_order().alias("enters"), "items"
    )
    delta_pairs = tallied_pairs(delta_baskets).select(
        *PAIR_KEY,
        when(is_entering, weight).alias("added"),
        when(~is_entering, weight).alias("retired"),
    )
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("old_cnt", "added", "retired")
    ]
    changes = (
        stored_counts.unionByName(delta_pairs, allowMissingColumns=True)
        .groupBy(*PAIR_KEY)
        .agg(*sums)
    )
    changes = changes.withColumn(
        "new_cnt", col("old_cnt") + col("added") - col("retired")
    )
    if window != stored_window or coverage["baskets"] != table.properties["baskets"]:
        changes = materialize(changes)
        new_counts = changes.filter(col("new_cnt") > 0).select(
            *PAIR_KEY, col("new_cnt").alias("cnt")
        )
        table.replace(new_counts, days=list(map(str, window)), **coverage)
    return changes
