"""Pair counts partitioned by order day, recomputed per day as new and late-arriving baskets come in."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from datetime import date
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, count, get, lit, size

from basketweave.cluster import repartition_by_input_size
from basketweave.functions.calendar import in_date_range, utc_day
from basketweave.functions.weights import Weighting, checked_sum
from basketweave.operators.baskets import basket_fingerprint
from basketweave.operators.counts import PAIR_KEY, count_pairs, sum_pairs
from basketweave.operators.pairs import tallied_pairs_by_partition
from basketweave.sources.versions import VersionedFolder

SCHEMA = "order_day date, item_a string, item_b string, cnt bigint"
UNDATED = "undated"
NO_BASKETS = "none"
DAYS_PER_VERSION = 31
# Target number of pairs that one task generates and aggregates. A lane is one partition of a day's pairs.
PAIRS_PER_LANE = 2_500_000
# With more partitions per day, the replicated baskets would outweigh the pairs, and a best seller would cause skew.
MAX_LANES = 8


def _count_pairs_by_day(baskets: DataFrame, n_pairs: Mapping[date, float]) -> DataFrame:
    """Count pairs per ``order_day``, clustered by day. ``n_pairs`` is the estimated number of pairs for each day.

    Each day's baskets are sent to a few dedicated partitions, which generate and aggregate pairs without another
    shuffle. Days that are too large for this are aggregated by pair and then rebalanced by day.
    """
    order_day = col("order_day")
    required_partitions = {
        day: math.ceil(n / PAIRS_PER_LANE) or 1 for day, n in n_pairs.items()
    }
    partitions_by_day = {
        day: n for day, n in required_partitions.items() if n <= MAX_LANES
    }
    large_days = [day for day in required_partitions if day not in partitions_by_day]
    dfs = []
    if large_days or not partitions_by_day:
        dfs.append(
            count_pairs(
                baskets.filter(order_day.isin(large_days)), per=["order_day"]
            ).hint("rebalance", "order_day")
        )
    if partitions_by_day:
        *offsets, n_tasks = accumulate(partitions_by_day.values(), initial=0)
        day_index = (
            array_position(lit(list(partitions_by_day)), order_day).cast("int") - 1
        )
        first_partition, n_partitions = (
            get(lit(values), day_index)
            for values in (offsets, list(partitions_by_day.values()))
        )
        pairs = tallied_pairs_by_partition(
            baskets.filter(order_day.isin(list(partitions_by_day))),
            first_partition,
            n_partitions,
            n_tasks,
        )
        dfs.append(
            sum_pairs(pairs, Weighting.PAIRS, per=["lane", "order_day"]).drop("lane")
        )
    return reduce(DataFrame.unionByName, dfs)


class DailyCounts(VersionedFolder):
    """Pair counts with ``Weighting.PAIRS``, partitioned by UTC ``order_day``.

    For each day, the table properties record the version that holds it and a fingerprint of its baskets.
    """

    KIND = "daily pair counts"

    def live_versions(self) -> list[int]:
        """Return the versions that hold the current counts for at least one day."""
        return sorted(
            {entry["version"] for entry in self.properties.get("days", {}).values()}
        )

    def read(self, day: date | None = None) -> DataFrame:
        """Read the counts for all days, or for a single ``day`` without opening any other day's files."""
        days_by_version = defaultdict(list)
        for day_key, entry in self.properties.get("days", {}).items():
            if day_key != UNDATED and day in (None, date.fromisoformat(day_key)):
                days_by_version[entry["version"]].append(date.fromisoformat(day_key))
        dfs = [
            self.read_versions([v]).filter(col("order_day").isin(days))
            for v, days in days_by_version.items()
        ]
        counts = (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else self.spark.createDataFrame([], SCHEMA)
        )
        return counts.select("order_day", *PAIR_KEY, "cnt")

    def totals(self) -> DataFrame:
        """Sum the counts over all days. ``n_days`` is the number of days on which the pair was bought."""
        daily_counts = repartition_by_input_size(
            self.read().drop("order_day"), *PAIR_KEY
        )
        return daily_counts.groupBy(*PAIR_KEY).agg(
            checked_sum("cnt").alias("cnt"), count("*").alias("n_days")
        )

    def refresh(
        self,
        baskets: DataFrame,
        days_per_version: int = DAYS_PER_VERSION,
        all_days: bool = False,
    ) -> list[str]:
        """Recount the days whose basket fingerprint has changed, and return those days.

        ``baskets`` must be complete for every day it covers. Other days are left unchanged, or cleared if
        ``all_days`` is set. Days are committed in batches, so an interrupted run only redoes unfinished batches.
        Baskets with a null ``ordered_at`` go to the ``undated`` side output.
        """
        day_key = coalesce(utc_day("ordered_at").cast("string"), lit(UNDATED))
        stored_days = self.properties.get("days", {})
        # Collects only one row per calendar day.
        day_stats = (
            baskets.groupBy(day_key)
            .agg(basket_fingerprint(), F.sum(size("items") ** 2 / 2))
            .collect()
        )
        fingerprints = {day: fingerprint for day, fingerprint, _ in day_stats}
        n_pairs = {day: n or 0 for day, _, n in day_stats}
        if all_days:
            fingerprints = dict.fromkeys(stored_days, NO_BASKETS) | fingerprints
        stale_days = sorted(
            day
            for day in fingerprints
            if stored_days.get(day, {}).get("baskets") != fingerprints[day]
        )
        for start in range(0, len(stale_days), days_per_version):
            batch = {
                day: fingerprints[day]
                for day in stale_days[start : start + days_per_version]
            }
            self._replace_days(baskets, batch, n_pairs)
        return stale_days

    def _replace_days(
        self,
        baskets: DataFrame,
        fingerprints: Mapping[str, str],
        n_pairs: Mapping[str, float],
    ) -> None:
        days = [
            date.fromisoformat(day_key)
            for day_key in fingerprints
            if day_key != UNDATED
        ]
        in_range = (
            baskets.filter(in_date_range("ordered_at", min(days), max(days)))
            if days
            else baskets
        )
        selected = in_range.withColumn("order_day", utc_day("ordered_at")).filter(
            col("order_day").isin(days)
        )
        counts = _count_pairs_by_day(
            selected.select("order_day", "items"),
            {day: n_pairs.get(str(day), 0) for day in days},
        )
        side_outputs = (
            {UNDATED: baskets.filter(col("ordered_at").isNull())}
            if UNDATED in fingerprints
            else {}
        )
        entries = {
            day_key: {"version": self.version + 1, "baskets": fingerprint}
            for day_key, fingerprint in fingerprints.items()
        }
        self._publish(
            counts,
            side_outputs,
            {"days": {**self.properties.get("days", {}), **entries}},
            "order_day",
        )
