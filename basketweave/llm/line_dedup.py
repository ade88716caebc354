"""Line-level deduplication: remove boilerplate shared by many documents, such as menus, notices and footers.

Line hashes are indexed as levelled sorted runs, as in an LSM tree. Each new batch is anti-joined to the runs with
a sort-merge join to skip lines whose outcome it cannot change, and the rest are written as a level 0 run. When a
level is full, its runs are compacted into one run at the next level. All runs share one bucket layout, so neither
the joins nor the compaction shuffle them.

A line's key is the line trimmed of ASCII whitespace, with A to Z lower-cased. A key is *repeated* if it has at least
``min_length`` code points and occurs in at least ``min_docs`` documents. Repeated lines are removed from every
document except the *keeper*, the one with the largest ``doc_id`` among them, which retains all its occurrences.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    least,
    length,
    lit,
    md5,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    unhex,
    when,
)

from basketweave.cluster import materialize, new_scratch_path
from basketweave.functions.reuse import bind
from basketweave.llm.columns import WHITESPACE, ascii_lower, document_key, text_lines
from basketweave.llm.joins import left_join_lookup, materialize_for_join
from basketweave.operators.skew import lookup
from basketweave.sources.versions import VersionedFolder

MIN_LENGTH = 20
MIN_DOC_FREQUENCY = 3
RUNS_PER_LEVEL = 3
N_BATCHES = 4
SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1


def _non_null_doc_id() -> Column:
    return coalesce("document.doc_id", lit(SMALLEST_ID))


def hash_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``document, line_no, line_hash`` (128 bits) for lines with a trimmed length of at least ``min_length``."""
    lines = docs.select(document_key().alias("document"), "text")
    lines = lines.select("document", posexplode(text_lines()).alias("line_no", "line"))
    stripped = btrim("line", lit(WHITESPACE))
    line_hash = unhex(md5(ascii_lower(stripped))).alias("line_hash")
    return lines.filter(length(stripped) >= min_length).select(
        "document", "line_no", line_hash
    )


class LineHashIndex(VersionedFolder):
    """An index of ``line_hash, n_docs, keeper`` entries, stored as sorted runs under ``path``.

    ``n_docs`` is capped at ``min_docs``. The first batch fixes ``min_docs`` and ``min_length``; reopening the index
    with different values raises ``ValueError``.
    """

    KIND = "runs of line hashes"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_docs: int = MIN_DOC_FREQUENCY,
        min_length: int = MIN_LENGTH,
    ) -> None:
        super().__init__(spark, path, bucket_by=["line_hash"])
        self.min_docs = min_docs
        self.min_length = min_length
        rules = {"min_docs": min_docs, "min_length": min_length}
        if self.properties.setdefault("rules", rules) != rules:
            raise ValueError(f"{path} was built with {self.properties['rules']}")

    @property
    def levels(self) -> list[list[int]]:
        """The version numbers of the active runs at each level, starting at level 0."""
        return [list(runs) for runs in self.properties.get("levels", [[]])]

    def add(self, lines: DataFrame, step: int) -> None:
        """Add a batch of ``hash_lines`` output as a new run. ``step`` must increase; replaying a step is a no-op."""
        if step <= self.properties.get("step", -1):
            return
        self.compact()
        entries = lines.groupBy("line_hash").agg(
            self._saturated(count_distinct(_non_null_doc_id())),
            F.max(_non_null_doc_id()).alias("keeper"),
        )
        if self.exists:
            saturated = (
                self._entries()
                .filter(col("n_docs") == self.min_docs)
                .toDF("known_hash", "n", "known_keeper")
            )
            is_redundant = (col("line_hash") == col("known_hash")) & (
                col("keeper") <= col("known_keeper")
            )
            entries = entries.join(saturated.hint("merge"), is_redundant, "left_anti")
        level_zero, *higher_levels = self.levels
        self._publish(
            entries,
            None,
            {"levels": [[*level_zero, self.version + 1], *higher_levels], "step": step},
        )

    def compact(self) -> None:
        """Merge the runs of each full level into a single run at the next level."""
        while full_levels := [
            level
            for level, runs in enumerate(self.levels)
            if len(runs) >= RUNS_PER_LEVEL
        ]:
            levels, level = self.levels, full_levels[0]
            merged = self._merged(self._entries(levels[level]))
            next_level_runs = levels[level + 1] if level + 1 < len(levels) else []
            levels[level : level + 2] = [], [*next_level_runs, self.version + 1]
            self._publish(merged, None, {"levels": levels})

    def repeated(self, among: DataFrame | None = None) -> DataFrame:
        """Return ``line_hash, keeper`` for repeated keys, optionally restricted to the lines in ``among``."""
        entries = self._entries()
        if among is not None:
            entries = entries.join(
                among.select("line_hash").distinct().hint("merge"),
                "line_hash",
                "left_semi",
            )
        return (
            self._merged(entries).filter(col("n_docs") == self.min_docs).drop("n_docs")
        )

    def _entries(self, runs: Sequence[int] | None = None) -> DataFrame:
        return self.read_versions(
            runs or [run for level in self.levels for run in level]
        ).drop("version")

    def _merged(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy("line_hash").agg(
            self._saturated(F.sum("n_docs")), F.max("keeper").alias("keeper")
        )

    def _saturated(self, n_docs: Column) -> Column:
        return least(n_docs, lit(self.min_docs)).alias("n_docs")


def _remove_duplicate_lines(
    docs: DataFrame, lines: DataFrame, repeated: DataFrame
) -> DataFrame:
    duplicate_lines = lookup(lines, repeated, "line_hash").filter(
        _non_null_doc_id() != col("keeper")
    )
    dropped_by_doc = duplicate_lines.groupBy("document").agg(
        sort_array(collect_set("line_no")).alias("dropped_lines")
    )
    dropped = coalesce("dropped_lines", array().cast("array<int>"))

    def rebuild_text(all_lines: Column) -> Column:
        retained_line_nos = array_except(sequence(lit(0), size(all_lines) - 1), dropped)
        return array_join(
            transform(retained_line_nos, lambda line_no: all_lines[line_no]), "\n"
        )

    return left_join_lookup(
        docs, document_key(), materialize_for_join(dropped_by_doc)
    ).withColumns(
        {
            "text": when(size(dropped) > 0, bind(text_lines(), rebuild_text)).otherwise(
                col("text")
            ),
            "dropped_lines": dropped,
            "n_lines": size(text_lines()).cast("long"),
            "n_dropped": size(dropped).cast("long"),
        }
    )


def dedup_batch(batch: DataFrame, index: LineHashIndex, step: int) -> DataFrame:
    """Add a batch of new documents to ``index`` and deduplicate its lines against everything indexed so far.

    The output schema matches ``dedup_lines``. Earlier batches are not updated. Replaying the last step is idempotent.
    """
    lines = materialize(hash_lines(batch, index.min_length))
    index.add(lines, step)
    return _remove_duplicate_lines(batch, lines, index.repeated(among=lines))


def dedup_lines(
    docs: DataFrame,
    min_docs: int = MIN_DOC_FREQUENCY,
    min_length: int = MIN_LENGTH,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``dropped_lines``, ``n_lines`` and ``n_dropped``.

    The corpus is loaded into a new index in ``n_batches`` descending id ranges, so later batches can skip common
    lines, and is then deduplicated against the full index. The number of batches does not affect the result.

    ``dropped_lines`` holds zero-based positions and ``n_lines`` is the count before removal. A null or empty text has
    one line and is unchanged; a text with every line removed becomes empty. Rows that share a ``doc_id`` count as
    one document, and a null id sorts lowest. Each input row yields one output row, so empty input gives empty output.
    Other columns pass through unless they share a name with an output column.
    """
    index = LineHashIndex(
        docs.sparkSession,
        new_scratch_path(docs.sparkSession, "line-runs"),
        min_docs,
        min_length,
    )
    lines = materialize(hash_lines(docs, min_length))
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    split_points = (
        lines.agg(percentile_approx(_non_null_doc_id(), quantiles, 100)).first()[0]
        or []
    )[:-1]
    boundaries = sorted({SMALLEST_ID, *split_points, LARGEST_ID + 1}, reverse=True)
    for step, (end, start) in enumerate(pairwise(boundaries)):
        index.add(lines.filter(_non_null_doc_id().between(start, end - 1)), step)
    return _remove_duplicate_lines(docs, lines, index.repeated())
