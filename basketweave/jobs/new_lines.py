"""Incremental counting of the basket lines that no previous run has processed.

Files can arrive late or be appended to, so neither file names nor timestamps identify new data. Each run commits
its counts and processed lines in a single version, and a ledger of all processed lines is built from those versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    timestamp_micros,
    unix_micros,
)

from basketweave.cluster import materialize_with_metrics
from basketweave.functions.weights import Weighting, checked_sum
from basketweave.operators.baskets import parse_baskets
from basketweave.operators.counts import PAIR_KEY
from basketweave.operators.pairs import is_long_line, tallied_pairs
from basketweave.sources.tables import CountTable, Table

COUNTS_SCHEMA = "item_a string, item_b string, cnt bigint, first_landed_at timestamp, last_landed_at timestamp, n_runs bigint"
LEDGER_OUTPUT = "counted"
# Each ledger row covers a block (``stretch``) of 64 consecutive lines, so a long file does not become a hot key.
LEDGER_KEY = ["file_name", "stretch"]


class IncrementalCounts(CountTable):
    """Pair counts with their lines' ``first_landed_at`` and ``last_landed_at``, and the contributing ``n_runs``."""

    KIND = "pair counts with landing times"

    def _resolve(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*PAIR_KEY).agg(
            checked_sum("cnt").alias("cnt"),
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
            F.sum("n_runs").alias("n_runs"),
        )


class ProcessedLineLedger(Table):
    """Bitmaps of processed lines, as ``file_name, stretch, counted``. Each version stores only its newly set bits."""

    KIND = "counted lines"
    FOLDS = True

    def __init__(self, counts: IncrementalCounts) -> None:
        super().__init__(counts.spark, f"{counts.path}/_ledger", bucket_by=LEDGER_KEY)
        self.counts = counts

    def catch_up(self) -> None:
        """Record the lines from all runs committed to the count table since the last call."""
        for version in self.counts.versions_with_side(
            LEDGER_OUTPUT, after=self.properties.get("step", -1)
        ):
            self.append(self.counts.read_side(LEDGER_OUTPUT, version), step=version)

    def uncounted(self, bitmaps: DataFrame) -> DataFrame:
        """Clear the already recorded ``bits`` in ``bitmaps`` and drop the blocks that have none left."""
        if not self.exists:
            return bitmaps
        new_bits = col("bits").bitwiseAND(bitwise_not(coalesce("counted", lit(0))))
        return (
            bitmaps.join(self.read_matching(bitmaps), LEDGER_KEY, "left")
            .withColumn("bits", new_bits)
            .filter("bits != 0")
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*LEDGER_KEY).agg(bit_or("counted").alias("counted"))


def count_new_lines(
    table: IncrementalCounts, lines: DataFrame, weighting: Weighting = Weighting.STRIPES
) -> int:
    """Add the unprocessed ``lines`` (``file_name, line_no, landed_at, line_text``) to ``table``; return how many.

    ``lines`` may be the full archive or any subset of it. The first pass skips the text column and builds one
    bitmap per 64-line block; only blocks with new lines are then parsed and recorded.
    """
    ledger = ProcessedLineLedger(table)
    ledger.catch_up()
    indexed_lines = lines.withColumns(
        {
            "stretch": shiftright("line_no", 6),
            "bit": expr("shiftleft(1L, int(line_no & 63))"),
        }
    )
    bitmaps = indexed_lines.groupBy(*LEDGER_KEY).agg(
        bit_or("bit").alias("bits"), F.min("landed_at").alias("since")
    )
    new_bitmaps, metrics = materialize_with_metrics(
        ledger.uncounted(bitmaps),
        n_new=F.sum(bit_count("bits")),
        since=F.min(unix_micros("since")),
    )
    if not metrics["n_new"]:
        return 0
    new_bitmaps = new_bitmaps.select(*LEDGER_KEY, col("bits").alias("counted"))
    recent_lines = indexed_lines.filter(
        col("landed_at") >= timestamp_micros(lit(metrics["since"]))
    )
    new_lines = recent_lines.join(new_bitmaps, LEDGER_KEY).filter(
        col("counted").bitwiseAND(col("bit")) != 0
    )
    counts = (
        tallied_pairs(parse_baskets(new_lines), is_long_line())
        .groupBy(*PAIR_KEY)
        .agg(
            weighting.total().alias("cnt"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            lit(1).cast("long").alias("n_runs"),
        )
    )
    table.add(counts, weighting, {LEDGER_OUTPUT: new_bitmaps})
    ledger.catch_up()
    return metrics["n_new"]
