"""Incremental ingestion of plain-text basket files that land in a folder and are appended to in place.

The count table checkpoints each file's size and processed line count in the same version as the counts. Each run
compares sizes from the folder listing, skips files last modified before the oldest file that grew, and parses only
the lines past the checkpoint. A final line without a line feed is deferred until it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    split,
    timestamp_micros,
    unix_micros,
    when,
)

from basketweave.cluster import materialize, materialize_with_metrics
from basketweave.functions.weights import Weighting
from basketweave.operators.counts import count_text_baskets
from basketweave.operators.pairs import symmetrize_pairs
from basketweave.operators.recommend import (
    LIST_LENGTH,
    top_k_neighbors,
    recommend_batch,
    prune_neighbors_by_cutoff,
)
from basketweave.sources.tables import CountTable, Table
from basketweave.sources.text_files import BYTE_ORDER_MARK, list_files, read_lines

PROGRESS_OUTPUT = "progress"
SPLIT_KEY = ["file_name", "piece", "split"]


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Return each split's offset from ``row`` to line number (``shift``) and its file's complete lines (``n_whole``).

    A ``piece`` ends in a line feed if its line lengths, plus one line feed each, add up to its size in bytes,
    allowing for a byte-order mark.
    """
    splits = lines.groupBy(*SPLIT_KEY, "piece_bytes").agg(
        count("*").alias("n"),
        F.min("row").alias("first_row"),
        F.sum(octet_length("line_text") + 1).alias("read"),
    )
    file_window = Window.partitionBy("file_name")
    unread_bytes = col("piece_bytes") - F.sum("read").over(
        Window.partitionBy("file_name", "piece")
    )
    n_unterminated = F.max(
        (~col("unread").isin(0, len(BYTE_ORDER_MARK.encode()))).cast("int")
    ).over(file_window)
    lines_before = F.sum("n").over(file_window.orderBy("piece", "split")) - col("n")
    return splits.withColumn("unread", unread_bytes).select(
        *SPLIT_KEY,
        (lines_before + 1 - col("first_row")).alias("shift"),
        (F.sum("n").over(file_window) - n_unterminated).alias("n_whole"),
    )


def count_appended_lines(
    table: CountTable, folder: str, weighting: Weighting = Weighting.PAIRS
) -> int:
    """Atomically add the counts of unprocessed lines in ``folder`` to ``table``; return the number of files that grew.

    Raises ``ValueError`` if a file has been truncated. Counts from deleted files are retained.
    """
    spark = table.spark
    table.require_weighting(weighting)
    if PROGRESS_OUTPUT in table.properties.get("sides", {}):
        progress = table.read_side(PROGRESS_OUTPUT)
    else:
        progress = spark.createDataFrame(
            [], "file_name string, n_bytes_seen bigint, n_counted bigint"
        )
    size_delta = col("n_bytes") - col("n_bytes_seen")
    files, metrics = materialize_with_metrics(
        list_files(spark, folder)
        .join(progress, "file_name", "full")
        .fillna(0, ["n_bytes_seen", "n_counted"]),
        n_grown=count_if(size_delta > 0),
        since=F.min(when(size_delta > 0, unix_micros("modified_at"))),
        shrunk=F.min(when(size_delta < 0, col("file_name"))),
    )
    if metrics["shrunk"] is not None:
        raise ValueError(f"{metrics['shrunk']} is shorter than when it was counted")
    if not metrics["n_grown"] and table.exists:
        return 0

    modified_since = timestamp_micros(lit(metrics["since"]).cast("long"))
    lines = read_lines(spark, folder, modified_since=modified_since, lineSep="\n")
    lines = materialize(
        lines.select("file_name", "position.*", "piece_bytes", "line_text")
    )
    splits = materialize(
        _compute_split_offsets(lines).join(files.filter(size_delta > 0), "file_name")
    )
    line_no = col("row") + col("shift")
    new_lines = lines.join(splits, SPLIT_KEY).filter(
        line_no.between(col("n_counted") + 1, col("n_whole"))
    )
    # Treat a carriage return as a line terminator too, consistent with the other readers.
    basket_lines = new_lines.select(
        explode(split("line_text", "\r")).alias("line_text")
    )

    new_progress = files.join(
        splits.select("file_name", "n_whole").distinct(), "file_name", "left"
    ).select(
        "file_name",
        greatest("n_bytes", "n_bytes_seen").alias("n_bytes_seen"),
        greatest("n_whole", "n_counted").alias("n_counted"),
    )
    table.add(
        count_text_baskets(basket_lines, weighting),
        weighting,
        {PROGRESS_OUTPUT: new_progress},
    )
    return metrics["n_grown"]


def _update_top_k_lists(
    lists: DataFrame, increased_totals: DataFrame, k: int
) -> DataFrame:
    """Merge ``increased_totals`` into the top-k ``lists``. Only pairs whose count increased can enter a list."""
    candidates = top_k_neighbors(
        prune_neighbors_by_cutoff(symmetrize_pairs(increased_totals), lists, k), k=k
    )
    entries = candidates.unionByName(lists).drop("rank").repartition("item")
    return top_k_neighbors(
        entries.groupBy("item", "neighbor").agg(F.max("cnt").alias("cnt")), k=k
    )


def follow_files(
    spark: SparkSession,
    folder: str,
    counts_path: str,
    lists_path: str,
    k: int = LIST_LENGTH,
) -> Table:
    """Count the new lines in ``folder``, then sync the serving table with the counts and return it.

    Lists that were already in sync are updated incrementally from the stored totals of the pairs this run changed.
    Stale lists, such as those left by an interrupted run or another writer, are rebuilt from the full count table.
    """
    counts = CountTable(spark, counts_path)
    lists = Table(spark, lists_path)
    was_in_sync = (
        lists.properties.get("counts_version"),
        lists.properties.get("k"),
    ) == (counts.version, k)
    count_appended_lines(
        counts, folder, counts.properties.get("weighting", Weighting.PAIRS)
    )
    if lists.properties.get("counts_version") != counts.version:
        if was_in_sync:
            ranked = _update_top_k_lists(lists.read(), counts.last_totals(), k)
        else:
            ranked = recommend_batch(counts.read(), k=k)
        lists.replace(ranked, counts_version=counts.version, k=k)
    return lists
