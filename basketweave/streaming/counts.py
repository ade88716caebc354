"""Incrementally maintain pair counts and recommendation lists from a stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from basketweave.cluster import materialize
from basketweave.functions.reuse import evaluate_once
from basketweave.functions.weights import Weighting
from basketweave.jobs.corrections import CorrectedBaskets, sync_counts
from basketweave.operators.baskets import explode_distinct_items
from basketweave.operators.counts import count_text_baskets, count_weighted
from basketweave.operators.pairs import symmetrize_pairs
from basketweave.operators.recommend import (
    LIST_LENGTH,
    top_k_neighbors,
    prune_neighbors_by_cutoff,
)
from basketweave.sources.tables import CountTable, KeyedTable
from basketweave.streaming.batches import for_each_batch, read_file_stream


def count_table(spark: SparkSession, folder: str) -> CountTable:
    """Return the count table that this module's jobs maintain under ``folder``."""
    return CountTable(spark, f"{folder}/counts")


def list_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of recommendation lists that ``start_advice_table`` maintains under ``folder``."""
    return KeyedTable(spark, f"{folder}/lists", key="item")


def start_pair_counts(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    weighting: Weighting = Weighting.PAIRS,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a query that adds basket text files from ``input_dir`` to ``count_table``, each line exactly once."""

    def process_batch(batch: DataFrame, step: int) -> None:
        count_table(batch.sparkSession, folder).add(
            count_text_baskets(batch, weighting, "value"), weighting, step=step
        )

    lines = read_file_stream(
        spark, input_dir, "value string", "text", max_files_per_batch
    )
    return for_each_batch(lines, folder, process_batch, interval)


def start_change_counts(
    changes: DataFrame,
    baskets: DataFrame,
    folder: str,
    weighting: Weighting = Weighting.BASKETS,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``count_table`` equal to a full recount of ``baskets`` as corrections arrive, possibly out of order."""

    def apply_corrections(batch: DataFrame, step: int) -> None:
        corrected_baskets = CorrectedBaskets(batch.sparkSession, f"{folder}/baskets")
        corrected_baskets.apply(batch)
        sync_counts(
            count_table(batch.sparkSession, folder), corrected_baskets, weighting
        )

    stored_baskets = CorrectedBaskets(baskets.sparkSession, f"{folder}/baskets")
    if not stored_baskets.exists:
        stored_baskets.load(baskets.select("basket_id", "items"))
    sync_counts(count_table(baskets.sparkSession, folder), stored_baskets, weighting)
    return for_each_batch(changes, folder, apply_corrections, interval)


def compute_list_updates(
    lists: DataFrame, increased_counts: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recompute the top-k ``lists`` that change given the new pair totals in ``increased_counts``.

    A neighbor can only enter a list if its count increased, so the new list is the top k of the old list and
    the updated pairs. Most updated pairs still rank below the old cutoff and are pruned before the shuffle.
    """
    candidates = top_k_neighbors(
        prune_neighbors_by_cutoff(symmetrize_pairs(increased_counts), lists, k), k=k
    ).withColumn("has_grown", lit(True))
    existing = lists.withColumn("has_grown", lit(False))
    entries = (
        candidates.unionByName(existing)
        .groupBy("item")
        .agg(
            sort_array(
                collect_list(struct(-col("cnt"), "neighbor", "cnt", "has_grown"))
            ).alias("entries")
        )
    )
    # Keep each neighbor's first occurrence: if it is in both inputs, its new, higher count sorts first.
    deduplicated = F.filter(
        "entries",
        lambda entry, i: array_position("entries.neighbor", entry["neighbor"]) == i + 1,
    )
    merged = entries.select(
        "item", evaluate_once(F.slice(deduplicated, 1, k)).alias("entries")
    )
    return (
        merged.filter(array_contains("entries.has_grown", True))
        .select("item", posexplode("entries").alias("index", "entry"))
        .select(
            "item",
            (col("index") + 1).cast("long").alias("rank"),
            "entry.neighbor",
            "entry.cnt",
        )
    )


def update_advice(
    batch: DataFrame,
    step: int,
    folder: str,
    weighting: Weighting = Weighting.STRIPES,
    k: int = LIST_LENGTH,
) -> None:
    """Add one micro-batch of baskets to the counts and upsert the recommendation lists that change."""
    counts = count_table(batch.sparkSession, folder)
    lists = list_table(batch.sparkSession, folder)
    counts.add(count_weighted(batch, weighting), weighting, step=step)
    if lists.exists:
        affected_lists = materialize(
            lists.read_matching(explode_distinct_items(batch).distinct())
        )
        lists.append(
            compute_list_updates(affected_lists, counts.last_totals(), k), step=step
        )
    else:
        lists.append(top_k_neighbors(symmetrize_pairs(counts.read()), k=k), step=step)


def start_advice_table(
    baskets: DataFrame,
    folder: str,
    weighting: Weighting = Weighting.STRIPES,
    k: int = LIST_LENGTH,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains each item's recommendations in ``list_table``, upserting only changed lists.

    All counts are retained in ``count_table``, so a neighbor that drops off a list can re-enter with its full count.
    """
    process_batch = partial(update_advice, folder=folder, weighting=weighting, k=k)
    return for_each_batch(baskets.select("items"), folder, process_batch, interval)
