"""Catalogue jobs that publish recommendation lists and remap counts to successor items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketweave.functions.weights import Weighting
from basketweave.operators.recommend import LIST_LENGTH, recommend_batch
from basketweave.operators.successors import count_renamed_pairs, final_names
from basketweave.sources.tables import Table

CYCLES_OUTPUT = "endless"


def publish_lists(counts: DataFrame, table_path: str, k: int = LIST_LENGTH) -> Table:
    """Atomically overwrite the serving table with each item's top ``k`` recommendations."""
    table = Table(counts.sparkSession, table_path)
    table.replace(recommend_batch(counts, k=k))
    return table


def count_with_successor_mapping(
    baskets: DataFrame,
    products: DataFrame,
    mapping_path: str,
    weighting: Weighting = Weighting.PAIRS,
) -> DataFrame:
    """Count item pairs, attributing each replaced item's history to its final successor.

    The mapping is written to ``mapping_path``. Its ``endless`` side output lists the items whose successor chain
    contains a cycle, so that the catalogue owners can fix them.
    """
    mapping_df = final_names(products)
    mapping_table = Table(baskets.sparkSession, mapping_path)
    mapping_table.replace(
        mapping_df, {CYCLES_OUTPUT: mapping_df.filter("endless").select("item")}
    )
    return count_renamed_pairs(baskets, mapping_table.read(), weighting)
