"""Track conversions by matching picked items in the request stream to subsequent purchases in the order stream.

Either stream can be days late, and a late purchase can replace an existing match. Both sides are therefore stored
in tables, and an outcome is recomputed whenever a micro-batch affects it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from basketweave.cluster import materialize
from basketweave.functions.calendar import add_duration, to_micros
from basketweave.functions.nulls import all_not_null
from basketweave.operators.conversion import ATTRIBUTION_KEY, match_first_purchases
from basketweave.operators.skew import lookup
from basketweave.sources.tables import KeyedTable, Table
from basketweave.streaming.batches import for_each_batch

CONVERSION_WINDOW = timedelta(hours=1)
PICK_COLUMNS = ["request_id", *ATTRIBUTION_KEY, "requested_at"]
PURCHASE_COLUMNS = ["entry_id", *ATTRIBUTION_KEY, "ordered_at"]


def _outcome_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/outcomes", key="request_id")


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current ``request_id, converted, entry_id, ordered_at`` for every pick."""
    outcomes = _outcome_table(spark, folder).read()
    return outcomes.select(
        "request_id",
        col("entry_id").isNotNull().alias("converted"),
        "entry_id",
        "ordered_at",
    )


def update_outcomes(
    events: DataFrame, step: int, folder: str, window: timedelta = CONVERSION_WINDOW
) -> None:
    """Process one micro-batch of picks and purchases, and upsert the outcomes it may have changed."""
    purchases = Table(events.sparkSession, f"{folder}/purchases")
    outcomes = _outcome_table(events.sparkSession, folder)
    purchases.append(
        events.select(*PURCHASE_COLUMNS).filter(all_not_null(*PURCHASE_COLUMNS)),
        step=step,
    )

    # Only picks in this time range can be affected, so the scans can skip all other historical data.
    requested_us = unix_micros("requested_at")
    ordered_us = unix_micros("ordered_at")
    window_us = to_micros(window)
    time_range = events.agg(
        F.min(coalesce(requested_us, ordered_us - window_us)),
        F.max(coalesce(requested_us, ordered_us)),
    ).first()
    start, end = (timestamp_micros(lit(bound).cast("long")) for bound in time_range)

    picks = events.select(*PICK_COLUMNS).filter(all_not_null(*PICK_COLUMNS))
    if outcomes.exists:
        stored_picks = outcomes.read_versions(outcomes.live_versions()).filter(
            col("requested_at").between(start, end)
        )
        affected_picks = lookup(
            stored_picks,
            purchases.last_added().select(*ATTRIBUTION_KEY).distinct(),
            ATTRIBUTION_KEY,
            "left_semi",
        )
        picks = picks.unionByName(affected_picks.select(*PICK_COLUMNS))
    picks = materialize(picks.distinct())
    purchases_in_range = purchases.read().filter(
        col("ordered_at").between(start, add_duration(end, window))
    )
    candidate_purchases = lookup(
        purchases_in_range,
        picks.select(*ATTRIBUTION_KEY).distinct(),
        ATTRIBUTION_KEY,
        "left_semi",
    )
    outcomes.append(
        match_first_purchases(picks, candidate_purchases, window), step=step
    )


def start_pick_conversion(
    requests: DataFrame,
    order_entries: DataFrame,
    folder: str,
    window: timedelta = CONVERSION_WINDOW,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains conversion outcomes under ``folder``. Read them with ``read_outcomes``."""
    picks = requests.select(
        "request_id", "shopper_id", col("picked_item").alias("item"), "requested_at"
    )
    events = picks.unionByName(
        order_entries.select(*PURCHASE_COLUMNS), allowMissingColumns=True
    )
    return for_each_batch(
        events,
        folder,
        lambda batch, step: update_outcomes(batch, step, folder, window),
        interval,
    )
