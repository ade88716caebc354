"""Answer a stream of recommendation requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit
from pyspark.sql.streaming import StreamingQuery

from basketweave.operators.counts import PAIR_KEY
from basketweave.operators.pairs import canonical_pairs
from basketweave.operators.recommend import (
    LIST_LENGTH,
    collect_in_rank_order,
    recommend_for_valid_items,
    request_status,
)
from basketweave.operators.skew import lookup
from basketweave.sources.tables import Table
from basketweave.streaming.batches import for_each_batch


def prepare_answers(stored_counts: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Precompute ``item, advice, top_cnt`` for each valid item name in counts read from result files.

    Duplicate pairs, in either item order, are deduplicated by keeping the maximum count.
    """
    counts = (
        canonical_pairs(stored_counts, *PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .agg(F.max("cnt").alias("cnt"))
    )
    recommendations = array_join(collect_in_rank_order("neighbor"), " ")
    return (
        recommend_for_valid_items(counts, k)
        .groupBy("item")
        .agg(recommendations.alias("advice"), F.max("cnt").alias("top_cnt"))
    )


def answer_table(spark: SparkSession, folder: str) -> Table:
    """Return the answer table under ``folder``, with columns ``request_id, status, advice, top_cnt``."""
    return Table(spark, f"{folder}/answers", bucket_by=["request_id"])


def answer_batch(batch: DataFrame, step: int, folder: str, prepared: DataFrame) -> None:
    """Answer the requests in one micro-batch, skipping any that have already been answered."""
    table = answer_table(batch.sparkSession, folder)
    requests = batch.distinct()
    if table.exists:
        # When ids increase over time, this range filter also lets the scan skip nearly all historical data.
        min_id, max_id = batch.agg(F.min("request_id"), F.max("request_id")).first()
        answered = table.read_matching(requests).filter(
            col("request_id").between(lit(min_id), lit(max_id))
        )
        requests = requests.join(answered, "request_id", "left_anti")
    status = request_status(col("advice").isNotNull()).alias("status")
    table.append(
        lookup(requests, prepared, "item", "left").select(
            "request_id", status, "advice", "top_cnt"
        ),
        step=step,
    )


def start_answering(
    requests: DataFrame, prepared: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends one answer per ``request_id`` to ``answer_table``, even with late redeliveries.

    The output table also serves as the deduplication state. ``prepared`` should be the materialized output of
    ``prepare_answers``, since every micro-batch reads it.
    """
    process_batch = partial(answer_batch, folder=folder, prepared=prepared)
    return for_each_batch(
        requests.select("request_id", "item"), folder, process_batch, interval
    )
