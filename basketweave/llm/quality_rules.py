"""Rule-based quality filtering of documents that are too short or too repetitive.

A suffix array is built over the words of each text. Each interval of adjacent suffixes with a long common prefix
is a passage that occurs more than once. The spans of the maximal repeats are merged, and thresholds limit the
fraction of the text that they cover and the length of the longest repeat. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, lit, regexp_count, size, struct

from basketweave.functions.reuse import bind
from basketweave.llm.batches import (
    group_by_parent,
    apply_text_udf,
    make_struct_array,
    split_words,
    sum_by_parent,
)
from basketweave.llm.columns import (
    WORD_PATTERN,
    quoted,
    text_lines,
    document_text,
    expand_struct,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3
METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_repeat_words bigint, repeated_fraction double, longest_repeat bigint, "
    "repeat_spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. A *repeat* is a passage of ``min_repeat`` or more words that occurs at least twice."""

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat: int = 5
    max_repeated_fraction: float = 0.3
    max_longest_repeat: int = 100


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start position of each suffix, in sorted order. The last symbol must be unique.

    Uses prefix doubling (Larsson and Sadakane, 2007), re-sorting only the suffixes that are still tied.
    """
    order = np.argsort(symbols)
    keys = symbols[order]
    tied = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int64)
    depth = 1
    while len(tied):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = order[tied]
        keys = rank[suffixes] * len(symbols) + rank[suffixes + depth]
        key_order = np.argsort(keys)
        order[tied], keys = suffixes[key_order], keys[key_order]
        depth *= 2
    return order


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in ``order`` and its predecessor.

    Most values are one less than the value at the previous text position, so only the remaining (irreducible)
    values are computed by direct comparison (Kärkkäinen et al., 2009).
    """
    positions = np.arange(len(symbols))
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    has_common_prefix = (symbols == symbols[predecessors]) & (positions != order[0])
    is_reducible = np.append(
        False, has_common_prefix[:-1] & (predecessors[1:] == predecessors[:-1] + 1)
    )
    lengths, pending = np.zeros_like(order), np.flatnonzero(
        has_common_prefix & ~is_reducible
    )
    depth = 1
    while len(pending):
        offsets = depth + np.arange(min(depth, len(symbols) // len(pending)))
        left, right = (
            symbols.take(starts[:, None] + offsets, mode="clip")
            for starts in (pending, predecessors[pending])
        )
        mismatches = left != right
        lengths[pending] = depth + mismatches.argmax(axis=1)
        pending = pending[~mismatches.any(axis=1)]
        depth += len(offsets)
    return (np.maximum.accumulate(lengths + positions) - positions)[order]


def _repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeat starting at each position (the depth of its innermost LCP interval)."""
    order = suffix_array(symbols)
    lcp = lcp_array(symbols, order)
    lengths = np.empty_like(lcp)
    lengths[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    return lengths


def _repeat_mask(lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the positions covered by a repeated passage of at least ``min_length`` words."""
    positions = np.arange(len(lengths))
    return (
        np.maximum.accumulate(np.where(lengths >= min_length, positions + lengths, 0))
        > positions
    )


def _compute_metrics(texts: pa.Array, min_repeat: int) -> pa.StructArray:
    words, text_indices = split_words(texts)
    n_texts = len(texts)
    encoded = words.dictionary_encode()
    # Give each text a disjoint symbol range and a unique sentinel, so one suffix array covers the whole batch.
    word_positions = np.arange(len(words)) + text_indices
    symbols = -1 - np.arange(len(words) + n_texts)
    symbols[word_positions] = (
        text_indices * len(encoded.dictionary) + encoded.indices.to_numpy()
    )
    lengths = _repeat_lengths(symbols)

    n_words = np.bincount(text_indices, minlength=n_texts)
    text_starts = np.cumsum(n_words + 1) - (n_words + 1)
    word_lengths = pc.utf8_length(words).to_numpy()
    in_repeat = _repeat_mask(lengths, min_repeat)
    word_chars = sum_by_parent(word_lengths, text_indices, n_texts)
    starts, ends = np.flatnonzero(np.diff(in_repeat, prepend=False)).reshape(-1, 2).T
    span_text_indices = np.searchsorted(text_starts, starts, side="right") - 1
    spans = make_struct_array(
        start=starts - text_starts[span_text_indices],
        end=ends - text_starts[span_text_indices],
    )
    return make_struct_array(
        n_words=n_words,
        word_chars=word_chars,
        n_repeat_words=sum_by_parent(
            _repeat_mask(lengths, WINDOW_WORDS)[word_positions], text_indices, n_texts
        ),
        repeated_fraction=sum_by_parent(
            word_lengths * in_repeat[word_positions], text_indices, n_texts
        )
        / np.maximum(word_chars, 1),
        longest_repeat=np.maximum.reduceat(
            np.where(lengths >= min_repeat, lengths, 0), text_starts
        ),
        repeat_spans=group_by_parent(spans, span_text_indices, n_texts),
    )


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality metrics and pass/fail flags to ``docs``. Words are split on ASCII whitespace and compared exactly.

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (markup characters) and ``n_dup_lines``
      (non-blank lines that duplicate an earlier line);
    * ``n_repeat_words``: words in three-word windows that occur at least twice;
    * ``repeat_spans``: the merged repeats as zero-based word positions, end exclusive; ``repeated_fraction``: their
      fraction of ``word_chars``; ``longest_repeat``: length in words. First and overlapping occurrences are included;
    * ``base_failed``: too few words, or too many words in repeated windows;
    * ``kept``: not ``base_failed`` and within both repeat thresholds. A value equal to a threshold passes.

    A null or empty text has all-zero metrics and fails. Long texts are not truncated, and memory use is proportional
    to their word count. Rows are evaluated independently, so duplicate rows get identical results and empty input
    returns no rows. Other columns pass through unless their name collides with an output column.
    """
    non_blank_lines = F.filter(text_lines(), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = bind(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )
    n_words = col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_window_percent * n_words
    )
    within_fraction_limit = col("repeated_fraction") <= thresholds.max_repeated_fraction
    return expand_struct(
        docs,
        apply_text_udf(
            partial(_compute_metrics, min_repeat=thresholds.min_repeat), METRICS_SCHEMA
        ),
    ).withColumns(
        {
            "n_symbols": regexp_count(document_text(), lit(SYMBOL_PATTERN)).cast(
                "long"
            ),
            "n_dup_lines": n_dup_lines.cast("long"),
            "base_failed": base_failed,
            "kept": ~base_failed
            & within_fraction_limit
            & (col("longest_repeat") <= thresholds.max_longest_repeat),
        }
    )


def drop_low_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns and values."""
    packed = docs.select("text", struct(*map(quoted, docs.columns)).alias("row"))
    return evaluate_quality(packed, thresholds).filter("kept").select("row.*")
