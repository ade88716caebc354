"""Publish each order day's most frequent pairs exactly once, from baskets that arrive in ``received_at`` order.

A day is finalized once the stream is ``allowed_lateness`` past its end. The watermark uses arrival time: with order
time, a single point-of-sale terminal with a fast clock could close days early. Baskets are buffered as is, since
they are smaller than their exploded pairs, and are counted once, when their day is finalized.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, unix_date, unix_micros
from pyspark.sql.streaming import StreamingQuery

from basketweave.functions.calendar import to_micros, utc_day, floor_div_duration
from basketweave.operators.recommend import LIST_LENGTH
from basketweave.operators.top_pairs import top_pairs
from basketweave.sources.tables import Table
from basketweave.streaming.batches import for_each_batch

ALLOWED_LATENESS = timedelta(days=1)
# Table properties store dates as days since the Unix epoch; this sentinel precedes every date.
MIN_DAY_SENTINEL = -(2**31)


def _order_day() -> Column:
    return unix_date(utc_day("ordered_at"))


class DailyTopPairs:
    """The job's tables: final results (``lists``), buffered baskets (``waiting``) and rejected baskets (``set_aside``).

    The ``open_from`` property of ``lists`` and ``waiting`` is the first day that has not been finalized.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = LIST_LENGTH) -> None:
        self.lists = Table(spark, f"{folder}/lists")
        self.waiting = Table(spark, f"{folder}/waiting")
        self.set_aside = Table(spark, f"{folder}/set_aside")
        self.k = k

    def take(
        self,
        batch: DataFrame,
        step: int,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
    ) -> None:
        """Process one micro-batch of baskets and publish the days it finalizes."""
        watermark_day = floor_div_duration(
            unix_micros("received_at") - to_micros(allowed_lateness), timedelta(days=1)
        )
        prev_open_from = self.waiting.properties.get("open_from", MIN_DAY_SENTINEL)
        open_from = batch.agg(
            greatest(F.max(watermark_day), lit(prev_open_from))
        ).first()[0]

        is_on_time = coalesce(
            _order_day() >= greatest(watermark_day, lit(prev_open_from)), lit(False)
        )
        self.set_aside.append(batch.filter(~is_on_time), step=step)
        on_time_baskets = batch.filter(is_on_time).select("ordered_at", "items")
        if open_from == prev_open_from:
            self.waiting.append(on_time_baskets, step=step)
        else:
            self._publish(
                self.waiting.read_or_empty(on_time_baskets).unionByName(
                    on_time_baskets
                ),
                open_from,
                step=step,
            )

    def close_all(self) -> None:
        """Finalize and publish all remaining open days. Call this after the stream has ended."""
        buffered_baskets = self.waiting.read()
        prev_open_from = lit(self.waiting.properties.get("open_from", MIN_DAY_SENTINEL))
        self._publish(
            buffered_baskets,
            buffered_baskets.agg(
                greatest(F.max(_order_day()) + 1, prev_open_from)
            ).first()[0],
        )

    def _publish(self, baskets: DataFrame, open_from: int, **properties: int) -> None:
        is_final = _order_day() < open_from
        first_unpublished_day = self.lists.properties.get("open_from", MIN_DAY_SENTINEL)
        if first_unpublished_day < open_from or not self.lists.exists:
            finalized_baskets = baskets.filter(
                is_final & (_order_day() >= first_unpublished_day)
            )
            finalized_baskets = finalized_baskets.withColumn(
                "order_day", utc_day("ordered_at")
            )
            self.lists.append(
                top_pairs(finalized_baskets, ["order_day"], self.k), open_from=open_from
            )
        self.waiting.replace(
            baskets.filter(~is_final), open_from=open_from, **properties
        )


def start_daily_top_pairs(
    baskets: DataFrame,
    folder: str,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    k: int = LIST_LENGTH,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that populates the ``DailyTopPairs`` tables under ``folder`` from a stream of baskets."""

    def process_batch(batch: DataFrame, step: int) -> None:
        DailyTopPairs(batch.sparkSession, folder, k).take(batch, step, allowed_lateness)

    return for_each_batch(baskets, folder, process_batch, interval)
