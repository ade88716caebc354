"""Replay a stored table as a stream, to backfill or test a streaming job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from basketweave.sources import folders
from basketweave.streaming.batches import read_file_stream


class Replay:
    """Split a table by ``arrival_column`` into similarly sized deliveries and move them to ``inbox`` in order.

    Each delivery is a folder with any number of files and is published with a single rename. Rows are written
    as Parquet or, if ``text_column`` is given, as text files containing that column.
    """

    def __init__(
        self,
        df: DataFrame,
        arrival_column: str,
        folder: str,
        n_deliveries: int = 3,
        text_column: str | None = None,
    ) -> None:
        self.spark = df.sparkSession
        self.inbox = f"{folder}/inbox"
        self._waiting = f"{folder}/waiting"
        self._format = "text" if text_column else "parquet"
        arrival_seconds = unix_seconds(arrival_column).alias("moment")
        probabilities = [n / n_deliveries for n in range(1, n_deliveries)]
        boundaries = (
            df.select(arrival_seconds).approxQuantile("moment", probabilities, 0.01)
            if probabilities
            else []
        )
        delivery_id = sum(
            ((arrival_seconds > boundary).cast("int") for boundary in boundaries),
            lit(0),
        )
        staged_df = df.select(
            col(text_column).alias("value") if text_column else "*",
            delivery_id.alias("delivery"),
        )
        staged_df.write.partitionBy("delivery").format(self._format).save(self._waiting)
        self._schema = staged_df.drop("delivery").schema
        folders.make_folder(self.spark, self.inbox)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all past and future deliveries."""
        return read_file_stream(self.spark, self.inbox, self._schema, self._format)

    def deliver_next(self) -> bool:
        """Move the next delivery, if any, to ``inbox`` and return whether more are pending."""
        pending = folders.glob_names(self.spark, f"{self._waiting}/delivery=*")
        if pending:
            next_id = min(int(name.removeprefix("delivery=")) for name in pending)
            folders.move(
                self.spark,
                f"{self._waiting}/delivery={next_id}",
                f"{self.inbox}/delivery-{next_id}",
            )
        elif not folders.glob_names(self.spark, f"{self.inbox}/*"):
            # Emit one batch even for an empty table, so that the job creates its tables.
            self.spark.createDataFrame([], self._schema).write.format(
                self._format
            ).save(f"{self.inbox}/empty")
        return len(pending) > 1


def run_replays(start_query: Callable[[], StreamingQuery], *replays: Replay) -> None:
    """Advance each replay by one delivery and run the query to completion, repeating until none are pending."""
    has_more = True
    while has_more:
        has_more = any([replay.deliver_next() for replay in replays])
        start_query().awaitTermination()
