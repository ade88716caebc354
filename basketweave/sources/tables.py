"""Versioned tables in which each version is a full snapshot or a delta, so small changes need only small writes."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from basketweave.functions.weights import Weighting, checked_sum
from basketweave.operators.counts import PAIR_KEY, merge_counts
from basketweave.sources import folders
from basketweave.sources.versions import SideOutputs, VersionedFolder

# Fan-in for tiered compaction: this many versions of one tier are merged into one version of the next tier.
# This keeps the number of folders a stream reads small without requiring a full table rewrite.
VERSIONS_PER_MERGE = 16
# Tables whose deltas cancel or supersede earlier rows are fully compacted once the deltas reach this fraction of the
# base version's size. This amortizes each rewrite over the new data and bounds the share of obsolete rows scanned.
FOLD_SHARE = 0.5
# A count table above this size is compacted only if a sample of this size reaches that ratio of obsolete to live rows.
FOLD_SAMPLE_BYTES = 1 << 20


class Table(VersionedFolder):
    """A versioned table that supports appends and overwrites.

    Writes with a ``step`` property, such as a micro-batch id, are idempotent: repeating the last committed step
    is a no-op. An earlier step raises an error, because it means that a stream has lost its checkpoint.
    """

    KIND = "appended rows"
    FOLDS = False

    def live_versions(self) -> list[int]:
        """Return the versions that make up the current table state, oldest first."""
        self.require_exists()
        return [version for version, _ in self.properties["live"]]

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._combined(self.live_versions())

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows of a bucketed table whose bucket keys appear in ``keys_df``.

        Only ``keys_df`` is shuffled, and it should be deduplicated. The stored rows are semi-joined to it bucket
        by bucket, so unmatched rows are dropped before the versions are merged.
        """
        join_keys = self.properties["bucket_by"]
        lookup_keys = keys_df.select(*join_keys).hint("shuffle_hash")
        return self._resolve(
            self.read_versions(self.live_versions()).join(
                lookup_keys, join_keys, "left_semi"
            )
        )

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the current rows, or return an empty DataFrame with ``template_df``'s schema if there is no table."""
        return self.read() if self.exists else template_df.limit(0)

    def create(
        self, df: DataFrame, side_outputs: SideOutputs | None = None, **properties: Any
    ) -> None:
        """Write the first version. Fails if the table exists or its folder contains other data."""
        if self.exists or folders.glob_names(
            self.spark, f"{self.path}/[!_.]*", last_only=True
        ):
            raise FileExistsError(f"{self.path} already exists")
        self.replace(df, side_outputs, **properties)

    def replace(
        self, df: DataFrame, side_outputs: SideOutputs | None = None, **properties: Any
    ) -> None:
        """Overwrite the table with ``df``, raising the bucket count if the session has more shuffle partitions."""
        if not self._is_repeat(properties):
            n_buckets = max(self.properties["n_buckets"], self._session_buckets())
            self._publish(
                df,
                side_outputs,
                {**properties, "live": [[self.version + 1, 0]], "n_buckets": n_buckets},
            )

    def append(
        self, df: DataFrame, side_outputs: SideOutputs | None = None, **properties: Any
    ) -> None:
        """Append ``df``, which must match the table schema. The first append creates the table."""
        self._require_columns_of_table(df)
        if not self._is_repeat(properties):
            if self._is_due_for_folding():
                self.compact()
            self._merge_small_versions()
            self._publish(
                df,
                side_outputs,
                {**properties, "live": [*self._live(), [self.version + 1, 1]]},
            )

    def compact(self) -> None:
        """Rewrite the current rows as a single version."""
        self.replace(self.read())

    def _combined(self, versions: Sequence[int]) -> DataFrame:
        df = self.read_versions(versions)
        return df.drop("version") if len(versions) == 1 else self._resolve(df)

    def _resolve(self, df: DataFrame) -> DataFrame:
        """Merge rows from consecutive live versions, each tagged with its ``version``, into their net result."""
        return df.drop("version")

    def _live(self) -> list[list[int]]:
        """Return ``[version, append count]`` for each live version. A count of 0 marks a full snapshot."""
        return self.properties.get("live", [])

    def _is_due_for_folding(self) -> bool:
        if not self.FOLDS or len(self._live()) < 2:
            return False
        base_size, *delta_sizes = (
            folders.size_in_bytes(self.spark, self._folder(v))
            for v in self.live_versions()
        )
        return sum(delta_sizes) >= FOLD_SHARE * base_size

    def _merge_small_versions(self) -> None:
        while len(self._live()) >= VERSIONS_PER_MERGE:
            versions, append_counts = zip(
                *self._live()[-VERSIONS_PER_MERGE:], strict=True
            )
            if len(set(append_counts)) > 1:
                return
            live = [
                *self._live()[:-VERSIONS_PER_MERGE],
                [self.version + 1, sum(append_counts)],
            ]
            self._publish(self._combined(versions), None, {"live": live})

    def _is_repeat(self, property_updates: Mapping[str, Any]) -> bool:
        step = property_updates.get("step")
        last_step = self.properties.get("step", -1)
        if step is not None and step < last_step:
            raise ValueError(
                f"{self.path} is at step {last_step} and cannot go back to step {step}"
            )
        return step == last_step

    def _require_columns_of_table(self, df: DataFrame) -> None:
        if self.exists:
            expected_types = {
                field.name: field.dataType.simpleString() for field in self.schema
            }
            if dict(df.dtypes) != expected_types:
                raise ValueError(
                    f"{self.path} has the columns {expected_types}, not {dict(df.dtypes)}"
                )


class KeyedTable(Table):
    """A table whose appends are upserts: the latest rows written for a ``key`` supersede its earlier rows."""

    KIND = "upserted rows"
    FOLDS = True

    def __init__(self, spark: SparkSession, path: str, key: str | None = None) -> None:
        super().__init__(spark, path, bucket_by=[key] if key else [])
        if not self.properties["bucket_by"]:
            raise ValueError("a new table needs a key")
        (self.key,) = self.properties["bucket_by"]

    def _resolve(self, df: DataFrame) -> DataFrame:
        latest_version = F.max("version").over(Window.partitionBy(self.key))
        return (
            df.withColumn("_newest", latest_version)
            .filter("version = _newest")
            .drop("version", "_newest")
        )


class CountTable(Table):
    """Pair counts for a single weighting. Each version stores deltas, and pairs that sum to zero are omitted."""

    KIND = "pair counts"
    FOLDS = True
    # Pairs are read with hash aggregations and hash joins, so sorting the buckets would only slow down writes.
    SORTS_BUCKETS = False

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, bucket_by=PAIR_KEY)

    def add(
        self,
        counts: DataFrame,
        weighting: Weighting,
        side_outputs: SideOutputs | None = None,
        **properties: Any,
    ) -> None:
        """Add ``counts``, which must have one non-zero row per pair. Fails if the weighting does not match."""
        self.require_weighting(weighting)
        self.append(counts, side_outputs, weighting=weighting, **properties)

    def require_weighting(self, weighting: Weighting) -> None:
        """Raise ``ValueError`` if ``weighting`` differs from that of the stored counts."""
        stored_weighting = self.properties.get("weighting", weighting)
        if stored_weighting != weighting:
            raise ValueError(
                f"{self.path} holds {stored_weighting} counts, which do not add to {weighting} counts"
            )

    def last_totals(self) -> DataFrame:
        """Return the current totals of the pairs written by the latest version, aggregated bucket by bucket."""
        # With an inner or semi join, Spark loses track of the versions' shared bucketing and shuffles them.
        # Counts are never null, but filtering on both sides stops the optimizer from converting this to an inner join.
        updated_pairs = (
            self.last_added()
            .select(*PAIR_KEY, lit(True).alias("is_wanted"))
            .hint("shuffle_hash")
        )
        joined = (
            self.read_versions(self.live_versions())
            .drop("version")
            .join(updated_pairs, PAIR_KEY, "left")
        )
        return self._resolve(joined.filter(col("is_wanted") | col("cnt").isNull()))

    def _is_due_for_folding(self) -> bool:
        """Check if compaction is worthwhile. Deltas mostly add new pairs, so their size alone does not justify it."""
        if not super()._is_due_for_folding():
            return False
        n_bytes = sum(
            folders.size_in_bytes(self.spark, self._folder(v))
            for v in self.live_versions()
        )
        if n_bytes <= FOLD_SAMPLE_BYTES:
            return True
        is_sampled = xxhash64(*PAIR_KEY) % math.ceil(n_bytes / FOLD_SAMPLE_BYTES) == 0
        sample = self.read_versions(self.live_versions()).filter(is_sampled)
        pair_stats = sample.groupBy(*PAIR_KEY).agg(
            count("*").alias("n_rows"), (checked_sum("cnt") != 0).alias("is_live")
        )
        n_rows, n_live = pair_stats.agg(F.sum("n_rows"), count_if("is_live")).first()
        return (n_rows or 0) - n_live >= FOLD_SHARE * n_live

    def _resolve(self, df: DataFrame) -> DataFrame:
        return merge_counts(df).filter(col("cnt") != 0)
