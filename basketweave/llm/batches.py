"""Vectorized text processing inside Spark tasks, in chunks of about 1 MB to bound memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from basketweave.llm.columns import document_text

CHUNK_BYTES = 1 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A task aggregates its buffered counts above this many rows, and flushes them if over half this many remain.
MAX_PENDING_COUNTS = 1 << 20

# Splits texts into units, such as words or n-grams. Yields any number of (units, index of each unit's text).
Extractor = Callable[[pa.Array], Iterable[tuple[pa.Array, np.ndarray]]]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already sets a batch size.

    With the default of 64 MB, each core holds several copies of a batch in off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``CHUNK_BYTES``. Texts are never split, so a slice's last one may overrun."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:end]


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the document text as an Arrow UDF. It must return one value per input text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    configure_arrow_batch_size(SparkSession.active())
    # The UDF is deterministic; the flag only stops the optimizer from duplicating the call in each filter on it.
    return arrow_udf(apply_in_chunks, result_type).asNondeterministic()(document_text())


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_by_parent(
    values: pa.Array, parent_indices: np.ndarray, n_parents: int
) -> pa.ListArray:
    """Group ``values`` into one list per parent. ``parent_indices`` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_parents + 1)), values
    )


def sum_by_parent(
    values: np.ndarray, parent_indices: np.ndarray, n_parents: int
) -> np.ndarray:
    """Sum integer or boolean ``values`` per parent."""
    return np.bincount(parent_indices, values, n_parents).astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and each text's start offset followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_position_ranges(offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Split concatenated texts into bounded ranges, yielding the start, end and text index of each position."""
    for start in range(0, offsets[-1], CHUNK_BYTES):
        end = min(start + CHUNK_BYTES, offsets[-1])
        yield start, end, np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.clip(offsets, start, end))
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat array, and the index of each word's text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def count_units(
    docs: DataFrame, extract: Extractor, unit_type: str, per: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each unit in the texts as ``unit, n``, grouped by the ``per`` columns.

    Counts are pre-aggregated map-side, so a very frequent unit adds only one row per task to the shuffle.
    """
    keys = [*per, "unit"]

    def split_by_group(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        if not per:
            return [batch]
        return [
            batch.take(rows)
            for rows in batch.select(per)
            .to_pandas()
            .groupby(list(per))
            .indices.values()
        ]

    def count_group(group: pa.RecordBatch) -> Iterator[pa.Table]:
        for chunk in iter_chunks(group["text"]):
            for units, _ in extract(chunk):
                values, freqs = units.value_counts().flatten()
                yield pa.table(
                    [
                        *(pa.repeat(group[name][0], len(values)) for name in per),
                        values,
                        freqs,
                    ],
                    [*keys, "n"],
                )

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.select([*keys, "n_sum"]).rename_columns([*keys, "n"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for counts in (
            counts
            for batch in batches
            for group in split_by_group(batch)
            for counts in count_group(group)
        ):
            pending.append(counts)
            if sum(map(len, pending)) > MAX_PENDING_COUNTS:
                pending = [merge_counts(pending)]
                if len(pending[0]) > MAX_PENDING_COUNTS // 2:
                    yield from pending.pop().to_batches()
        if pending:
            yield from merge_counts(pending).to_batches()

    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(*per, document_text().alias("text"))
    schema_fields = [
        *(f"{name} {dtype}" for name, dtype in texts.dtypes[:-1]),
        f"unit {unit_type}",
        "n bigint",
    ]
    return (
        texts.mapInArrow(count_partition, ", ".join(schema_fields))
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"))
    )
