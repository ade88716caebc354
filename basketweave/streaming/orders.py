"""Sessionize a stream of order entries into baskets. Entries must arrive in ``received_at`` order.

An order opens with its first entry and closes once event time is more than ``timeout`` past that entry. Any
entries after that deadline are late and go to ``stragglers``, whenever they arrive. The basket table records
which orders are closed, so the only state that is rewritten is the entries of open orders.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from basketweave.cluster import materialize
from basketweave.functions.calendar import add_duration
from basketweave.functions.nulls import all_not_null
from basketweave.operators.skew import lookup
from basketweave.sources.tables import Table
from basketweave.streaming.batches import for_each_batch

ORDER_TIMEOUT = timedelta(hours=1)
ENTRY_COLUMNS = ["order_id", "entry_id", "item", "received_at"]


def _group_into_baskets(entries: DataFrame) -> DataFrame:
    return entries.groupBy("order_id").agg(
        F.min("received_at").alias("opened_at"),
        sort_array(collect_list("item")).alias("items"),
    )


class OrderAssembly:
    """The output and state tables for order sessionization, stored under one folder.

    ``baskets`` holds closed orders, ``stragglers`` holds late entries, ``placed`` holds the ids of the entries
    written to either (for deduplication), and ``open_entries`` holds the entries of open orders.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.baskets = Table(spark, f"{folder}/baskets", bucket_by=["order_id"])
        self.stragglers = Table(spark, f"{folder}/stragglers")
        self.placed = Table(spark, f"{folder}/placed", bucket_by=["entry_id"])
        self.open_entries = Table(spark, f"{folder}/open_entries")

    def take(
        self, batch: DataFrame, batch_id: int, timeout: timedelta = ORDER_TIMEOUT
    ) -> None:
        """Process one micro-batch of entries and close the orders that have timed out."""
        new_entries = batch.select(*ENTRY_COLUMNS)
        entries = self.open_entries.read_or_empty(new_entries).unionByName(new_entries)
        bounds = entries.agg(
            F.max(unix_micros("received_at")), F.min("order_id"), F.max("order_id")
        )
        watermark_micros, min_order_id, max_order_id = bounds.first()
        # When order ids increase over time, this range filter also lets the scans skip nearly all historical data.
        in_id_range = col("order_id").between(lit(min_order_id), lit(max_order_id))

        def anti_join(table: Table, df: DataFrame, key: str) -> DataFrame:
            return (
                df.join(table.read_matching(df).filter(in_id_range), key, "left_anti")
                if table.exists
                else df
            )

        valid_entries = entries.filter(all_not_null(*ENTRY_COLUMNS))
        pending_entries = anti_join(self.placed, valid_entries.distinct(), "entry_id")
        deadlines = valid_entries.groupBy("order_id").agg(
            add_duration(F.min("received_at"), timeout).alias("deadline")
        )
        deadlines = anti_join(self.baskets, deadlines, "order_id")
        on_time = col("received_at") <= col("deadline")
        status = when(
            on_time & (unix_micros("deadline") < lit(watermark_micros)), "basket"
        ).when(on_time, "open")
        with_deadlines = lookup(pending_entries, deadlines, "order_id", "left")
        classified = materialize(
            with_deadlines.select(
                *ENTRY_COLUMNS, status.otherwise("straggler").alias("fate")
            )
        )

        def filter_by_status(value: str) -> DataFrame:
            return classified.filter(col("fate") == value).drop("fate")

        self.stragglers.append(filter_by_status("straggler"), step=batch_id)
        self.baskets.append(
            _group_into_baskets(filter_by_status("basket")), step=batch_id
        )
        self.placed.append(
            classified.filter(col("fate") != "open").select("entry_id", "order_id"),
            step=batch_id,
        )
        self.open_entries.replace(filter_by_status("open"), step=batch_id)

    def close_all(self) -> None:
        """Close all remaining open orders after the stream has ended. This is idempotent."""
        open_entries = self.open_entries.read()
        closed_baskets = self.baskets.read_matching(
            open_entries.select("order_id").distinct()
        )
        self.baskets.append(
            _group_into_baskets(open_entries).join(
                closed_baskets, "order_id", "left_anti"
            )
        )
        self.open_entries.replace(open_entries.limit(0))


def start_order_assembly(
    entries: DataFrame,
    folder: str,
    timeout: timedelta = ORDER_TIMEOUT,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream entries into the ``OrderAssembly`` tables under ``folder``, deduplicating redelivered entries."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        OrderAssembly(batch.sparkSession, folder).take(batch, batch_id, timeout)

    return for_each_batch(
        entries.select(*ENTRY_COLUMNS), folder, process_batch, trigger_interval
    )
