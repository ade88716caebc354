"""Apply order corrections to stored baskets and keep their counts in sync.

Each version of the basket table records its edits, with the items before and after. A count table tracks the
last basket version it has processed, so it catches up if a job is interrupted between the two writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from basketweave.cluster import materialize_with_metrics
from basketweave.functions.weights import Weighting
from basketweave.operators.changes import (
    compute_count_deltas,
    filter_newer_changes,
    get_latest_changes,
)
from basketweave.operators.counts import PAIR_KEY, count_weighted
from basketweave.sources.tables import CountTable, KeyedTable

EDITS_OUTPUT = "edits"


class CorrectedBaskets(KeyedTable):
    """Baskets keyed by ``basket_id``, each with the ``change_id`` and ``action`` of its latest change.

    A deleted basket is kept as a tombstone, so that an older, late-arriving upsert cannot restore it.
    """

    KIND = "corrected baskets"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, key="basket_id")

    def load(self, baskets: DataFrame) -> None:
        """Initialize the table from uncorrected baskets. Upserts preserve source columns other than ``items``."""
        initial_metadata = {
            "action": lit("kept"),
            "changed_at": lit(None).cast("timestamp"),
            "change_id": lit(None).cast("long"),
            "deleted": lit(False),
        }
        self.create(baskets.withColumns(initial_metadata))

    def apply(self, changes: DataFrame) -> int:
        """Atomically merge a change feed and return the number of baskets changed. Reapplying a feed is a no-op."""
        latest_changes = get_latest_changes(changes)
        current = self.read_matching(latest_changes)
        edits, metrics = materialize_with_metrics(
            filter_newer_changes(current, latest_changes), n_edits=count("*")
        )
        if metrics["n_edits"]:
            in_initial_load = col("old.action") != "inserted"
            edits = edits.withColumn(
                "action", when(in_initial_load, "updated").otherwise("inserted")
            )
            preserved_cols = {
                name: col("old")[name]
                for name in current.columns
                if name not in edits.columns
            }
            rows = edits.withColumns(preserved_cols).select(current.columns)
            self.append(
                rows,
                {
                    EDITS_OUTPUT: edits.select(
                        "basket_id", col("old.items").alias("old_items"), "items"
                    )
                },
            )
        return metrics["n_edits"]

    def surviving(self) -> DataFrame:
        """Return the baskets that are not marked as deleted."""
        return self.read().filter(~col("deleted")).drop("deleted")


def sync_counts(
    count_table: CountTable, baskets: CorrectedBaskets, weighting: Weighting
) -> None:
    """Sync ``count_table`` with ``baskets``: a full count on the first run, then incremental updates from edits."""
    baskets.require_exists()
    count_table.require_weighting(weighting)
    if not count_table.exists:
        count_table.create(
            count_weighted(baskets.surviving(), weighting),
            weighting=weighting,
            step=baskets.version,
        )
    for version in baskets.versions_with_side(
        EDITS_OUTPUT, after=count_table.properties["step"]
    ):
        count_table.add(
            compute_count_deltas(baskets.read_side(EDITS_OUTPUT, version), weighting),
            weighting,
            step=version,
        )


def apply_corrections(
    count_table: CountTable,
    baskets: CorrectedBaskets,
    changes: DataFrame,
    weighting: Weighting = Weighting.PAIRS,
) -> DataFrame:
    """Apply a change feed to the baskets and their counts. Returns ``old_cnt, new_cnt, delta`` per changed pair."""
    sync_counts(count_table, baskets, weighting)
    old_counts = count_table.read()
    deltas = old_counts.limit(0)
    if baskets.apply(changes):
        sync_counts(count_table, baskets, weighting)
        deltas = count_table.last_added()
    old_cnt = coalesce("cnt", lit(0))
    return old_counts.join(
        deltas.withColumnRenamed("cnt", "delta").hint("merge"), PAIR_KEY, "right"
    ).select(
        *PAIR_KEY,
        old_cnt.alias("old_cnt"),
        (old_cnt + col("delta")).alias("new_cnt"),
        "delta",
    )
