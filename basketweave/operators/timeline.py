"""Time-based co-occurrence: weekly trends, consecutive orders and sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    lit,
    size,
    unix_date,
    unix_micros,
)

from basketweave.functions.calendar import to_micros, utc_week, floor_div_duration
from basketweave.functions.items import distinct_items
from basketweave.functions.nulls import all_not_null
from basketweave.operators.counts import PAIR_KEY, count_together
from basketweave.operators.pairs import explode_basket_items
from basketweave.operators.recommend import LIST_LENGTH, top_k_neighbors
from basketweave.operators.skew import lookup, with_next_value


def trending_pairs(
    baskets: DataFrame,
    prior_weeks: int = 4,
    min_count: int = 3,
    min_growth: float = 2.0,
) -> DataFrame:
    """Return, for each week, the pairs whose share of baskets grew relative to the preceding weeks.

    ``growth`` applies add-one smoothing to ``prior_cnt`` so that it is finite for new pairs. Each window
    partition holds at most one row per calendar week.
    """

    def sum_over_prior_weeks(value_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(unix_date("week_start"))
            .rangeBetween(-7 * prior_weeks, -1)
        )
        return coalesce(F.sum(value_col).over(window), lit(0))

    dated_baskets = baskets.filter(all_not_null("ordered_at")).select(
        utc_week("ordered_at").alias("week_start"), "items"
    )
    volumes = dated_baskets.groupBy("week_start").agg(count("*").alias("volume"))
    volumes = volumes.withColumn("prior_volume", sum_over_prior_weeks("volume"))
    counts = count_together(dated_baskets, per=["week_start"]).withColumn(
        "prior_cnt", sum_over_prior_weeks("cnt", *PAIR_KEY)
    )
    growth = (col("cnt").cast("double") * col("prior_volume")) / (
        (col("prior_cnt") + 1.0) * col("volume")
    )
    return (
        lookup(counts.filter(col("cnt") >= min_count), volumes, "week_start")
        .select("week_start", *PAIR_KEY, "cnt", "prior_cnt", growth.alias("growth"))
        .filter(col("growth") >= min_growth)
    )


def next_order_pairs(baskets: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return, for each item, the top ``k`` other items in the same shopper's next non-empty basket."""
    history = baskets.filter(all_not_null("shopper_id", "ordered_at")).select(
        "shopper_id", "ordered_at", "basket_id", distinct_items().alias("items")
    )
    history = history.filter(size("items") > 0)
    transitions = with_next_value(
        history, "shopper_id", ["ordered_at", "basket_id"], "items", "next_items"
    )
    counts = (
        explode_basket_items(transitions.select("items", "next_items"))
        .select("item", explode("next_items").alias("neighbor"))
        .filter(col("item") != col("neighbor"))
        .groupBy("item", "neighbor")
        .agg(count("*").alias("cnt"))
    )
    return top_k_neighbors(counts, k=k).withColumnRenamed("neighbor", "next_item")


def sessionize_requests(
    requests: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize requests into ``shopper_id, visit, items`` baskets; a gap over ``max_gap`` starts a new session.

    Requests are pre-aggregated into time buckets of width ``max_gap``, which cannot contain a session boundary.
    The gap-detection window therefore sees one row per bucket, however many requests a crawler sends.
    """
    request_micros = unix_micros("requested_at")
    buckets = (
        requests.filter(all_not_null("shopper_id", "item", "requested_at"))
        .groupBy(
            "shopper_id", floor_div_duration(request_micros, max_gap).alias("slot")
        )
        .agg(
            F.min(request_micros).alias("first"),
            F.max(request_micros).alias("last"),
            collect_set("item").alias("items"),
        )
    )
    shopper_window = Window.partitionBy("shopper_id").orderBy("slot")
    return (
        buckets.withColumn(
            "after_pause",
            col("first") - lag("last").over(shopper_window) > to_micros(max_gap),
        )
        .withColumn("visit", count_if("after_pause").over(shopper_window))
        .select("shopper_id", "visit", explode("items").alias("item"))
        .groupBy("shopper_id", "visit")
        .agg(collect_set("item").alias("items"))
    )


def visit_pairs(
    requests: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Count, for each pair, the sessions that requested both items and the distinct shoppers in those sessions."""
    shopper_counts = count_together(
        sessionize_requests(requests, max_gap), per=["shopper_id"]
    )
    return shopper_counts.groupBy(*PAIR_KEY).agg(
        F.sum("cnt").alias("n_visits"), count("*").alias("n_shoppers")
    )
