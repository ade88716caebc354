"""Resolve the catalogue's ``replaced_by`` chains and rename basket items accordingly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, inline, lit, when

from basketweave.cluster import materialize_with_metrics
from basketweave.functions.items import item_frequencies
from basketweave.functions.nulls import all_not_null
from basketweave.functions.weights import Weighting
from basketweave.operators.counts import sum_pairs
from basketweave.operators.pairs import line_pairs
from basketweave.operators.skew import lookup

MAX_BROADCAST_NAMES = 500_000


def final_names(products: DataFrame) -> DataFrame:
    """Return ``item, final_name, endless`` for each replaced item. Items whose chain has a cycle keep their name.

    Uses pointer jumping: each iteration points an item at its target's target, so a chain of length n takes about
    log2(n) iterations. If an iteration resolves no new chains, only those with cycles remain.
    """
    chains = products.filter(all_not_null("replaced_by")).select(
        "item", col("replaced_by").alias("target"), lit(False).alias("ended")
    )
    n_unresolved = None
    while True:
        next_hops = lookup(
            chains, chains.toDF("target", "beyond", "beyond_ended"), "target", "left"
        )
        chains, metrics = materialize_with_metrics(
            next_hops.select(
                "item",
                coalesce("beyond", "target").alias("target"),
                coalesce("beyond_ended", lit(True)).alias("ended"),
            ),
            n_open=count_if(~col("ended")),
        )
        if metrics["n_open"] in (0, n_unresolved):
            break
        n_unresolved = metrics["n_open"]
    final_name = when(col("ended"), col("target")).otherwise(col("item"))
    return chains.select(
        "item", final_name.alias("final_name"), (~col("ended")).alias("endless")
    )


def count_renamed_pairs(
    baskets: DataFrame, name_mapping: DataFrame, weighting: Weighting = Weighting.PAIRS
) -> DataFrame:
    """Count pairs after mapping each item to its ``final_name``. ``basket_id`` must be unique.

    Items are renamed before pairing, which joins far fewer rows than renaming the pairs would. The mapping uses a
    broadcast or shuffle hash join, so no task has to buffer and sort all the lines of a popular item.
    """
    lines = baskets.select("basket_id", inline(item_frequencies()))
    join_strategy = (
        "broadcast" if name_mapping.count() <= MAX_BROADCAST_NAMES else "shuffle_hash"
    )
    joined_lines = lookup(
        lines,
        name_mapping.select("item", "final_name").hint(join_strategy),
        "item",
        "left",
    )
    renamed_lines = joined_lines.withColumn("item", coalesce("final_name", "item"))
    return sum_pairs(line_pairs(renamed_lines, col("n")), weighting)
