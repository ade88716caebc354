"""Match each shopper's pick to their first purchase of that item within an attribution window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, last, struct, unix_micros

from basketweave.functions.calendar import to_micros, floor_div_duration
from basketweave.operators.skew import lookup

ATTRIBUTION_KEY = ["shopper_id", "item"]


def match_first_purchases(
    picks: DataFrame, purchases: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Add the ``entry_id`` and ``ordered_at`` of each pick's earliest matching purchase, or nulls if unmatched.

    A purchase matches a pick (``shopper_id, item, requested_at``) if it has the same shopper and item and occurs
    between ``requested_at`` and ``max_delay`` later, inclusive. Ties are broken by the lowest ``entry_id``.

    This is an as-of join: both sides are unioned and scanned once with a window function, so a hot key, such as
    a shared card buying a best seller, does not produce a cross product of picks and purchases. Each window
    partition holds the picks of one time bucket of length ``max_delay`` and the purchases of that bucket and the next.
    """
    time_bucket = floor_div_duration(unix_micros("moment"), max_delay)
    purchase_events = (
        purchases.groupBy(*ATTRIBUTION_KEY, col("ordered_at").alias("moment"))
        .agg(F.min("entry_id").alias("entry_id"))
        .withColumns({"match": struct(col("moment").alias("ordered_at"), "entry_id")})
        .select(
            *ATTRIBUTION_KEY,
            "moment",
            "match",
            explode(array(time_bucket, time_bucket - 1)).alias("slot"),
        )
    )
    pick_events = (
        picks.select(*ATTRIBUTION_KEY, col("requested_at").alias("moment"))
        .distinct()
        .withColumn("slot", time_bucket)
    )
    latest_first_window = (
        Window.partitionBy(*ATTRIBUTION_KEY, "slot")
        .orderBy(desc("moment"), col("match").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        purchase_events.unionByName(pick_events, allowMissingColumns=True)
        .withColumn(
            "next_sale", last("match", ignorenulls=True).over(latest_first_window)
        )
        .filter(col("match").isNull())
        .filter(
            unix_micros("next_sale.ordered_at") - unix_micros("moment")
            <= to_micros(max_delay)
        )
        .select(
            *ATTRIBUTION_KEY,
            col("moment").alias("requested_at"),
            "next_sale.entry_id",
            "next_sale.ordered_at",
        )
    )
    return lookup(picks, matches, [*ATTRIBUTION_KEY, "requested_at"], "left")
