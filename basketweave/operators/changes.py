"""Process order upserts and deletes, and compute the resulting pair count deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, struct, when

from basketweave.functions.weights import Weighting
from basketweave.operators.counts import PAIR_KEY
from basketweave.operators.pairs import tallied_pairs

UPSERT, DELETE = "upsert", "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each basket, breaking ties by the highest ``change_id``.

    Other change kinds are ignored. Returns ``basket_id, changed_at, change_id, deleted, items``.
    """
    change_kind = col("change_kind")
    change_record = struct(
        "changed_at",
        "change_id",
        (change_kind == DELETE).alias("deleted"),
        when(change_kind == UPSERT, col("items")).alias("items"),
    )
    return (
        changes.filter(change_kind.isin(UPSERT, DELETE))
        .groupBy("basket_id")
        .agg(max_by(change_record, struct("changed_at", "change_id")).alias("winner"))
        .select("basket_id", "winner.*")
    )


def filter_newer_changes(current: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the rows from ``get_latest_changes`` that are newer than their basket's row in ``current``.

    Adds ``old``, the row of ``current`` being replaced, or null if there is none. Duplicate and stale changes
    are dropped, so feeds can be replayed or arrive out of order.
    """
    existing = current.select(
        "basket_id", struct(*current.drop("basket_id").columns).alias("old")
    )
    is_newer = struct("changed_at", "change_id") > struct(
        "old.changed_at", "old.change_id"
    )
    return latest_changes.join(existing, "basket_id", "left").filter(
        col("old.change_id").isNull() | is_newer
    )


def compute_count_deltas(updates: DataFrame, weighting: Weighting) -> DataFrame:
    """Return the non-zero pair count deltas from replacing each basket's ``old_items`` with ``items``."""
    signed_versions = array(
        struct(lit(-1).alias("sign"), col("old_items").alias("items")),
        struct(lit(1).alias("sign"), "items"),
    )
    pairs = tallied_pairs(updates.select(inline(signed_versions)))
    deltas = pairs.groupBy(*PAIR_KEY).agg(
        F.sum(col("sign") * weighting.weight()).alias("cnt")
    )
    return deltas.filter(col("cnt") != 0)
