"""Propagate order corrections to the daily counts, a text export and the serving lists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketweave.cluster import materialize, materialize_with_small_splits
from basketweave.functions.weights import Weighting
from basketweave.jobs.corrections import CorrectedBaskets
from basketweave.jobs.daily_counts import DailyCounts
from basketweave.operators.pairs import symmetrize_pairs
from basketweave.operators.recommend import LIST_LENGTH, top_k_neighbors, contenders
from basketweave.sources.count_files import write_counts
from basketweave.sources.tables import Table


def maintain_advice(
    baskets: DataFrame, changes: DataFrame, folder: str, k: int = LIST_LENGTH
) -> Table:
    """Apply ``changes`` to the tables in ``folder`` and return ``lists``: ``item, rank, neighbor, cnt, n_days``.

    The first run stores ``baskets`` and their ``daily`` counts. Each run recounts only the days affected by its
    changes, then builds the lists and the ``totals`` text export from the stored counts alone. The lists are written
    last and record their source counts version, so an interrupted run resumes and a rerun is a no-op.
    """
    spark = baskets.sparkSession
    corrected_baskets = CorrectedBaskets(spark, f"{folder}/baskets")
    daily_counts = DailyCounts(spark, f"{folder}/daily")
    if not corrected_baskets.exists:
        corrected_baskets.load(baskets)
        daily_counts.refresh(corrected_baskets.surviving())
    corrected_baskets.apply(changes)
    daily_counts.refresh(materialize(corrected_baskets.surviving()), all_days=True)

    lists = Table(spark, f"{folder}/lists")
    if lists.properties.get("counts_version") != daily_counts.version:
        totals = materialize_with_small_splits(daily_counts.totals())
        write_counts(totals, f"{folder}/totals", overwrite=True)
        candidates = contenders(symmetrize_pairs(totals), Weighting.PAIRS, k)
        lists.replace(
            top_k_neighbors(candidates, k=k), counts_version=daily_counts.version
        )
    return lists
