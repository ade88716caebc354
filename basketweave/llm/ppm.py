"""Byte-level prediction by partial matching (PPM), pretrained on a corpus (Cleary and Witten, 1984; Moffat, 1990).

Each byte is predicted from the longest context in which it was seen. Under method C, a context with T occurrences of
D distinct bytes assigns probability c / (T + D) to a byte seen c times, and escapes to the next shorter context with
probability D / (T + D). After an escape, bytes seen in the longer context are excluded: their counts are subtracted
from T. Escaping from the empty context falls back to a uniform distribution over the remaining bytes.

The trie is stored as a DataFrame. A node is encoded as a leading 1 bit followed by its bytes, so ``node >> 8`` is its
parent (the context) and the root is 1. The model does not adapt during scoring, so a byte's code length depends only
on the n-gram ending at that byte, and exclusion reduces to one factor per context.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    shiftright,
    when,
)

from basketweave.cluster import materialize
from basketweave.llm.batches import count_units, flatten_bytes, iter_position_ranges
from basketweave.llm.scoring import LanguageModel
from basketweave.operators.skew import lookup

ORDER = 4
MAX_ORDER = 6
ALPHABET_SIZE = 256
# Neither byte occurs in UTF-8. START pads the contexts at the beginning of a text, and END is its last symbol.
START, END = b"\xff", b"\xfe"


def _extract_byte_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the leaf node for each byte of the texts, encoding that byte and the ``order`` bytes before it."""
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    )
    framed = pc.binary_join_element_wise(
        START * order, pc.binary_join(words, " ").cast(pa.binary()), END, b""
    )
    data, offsets = flatten_bytes(framed)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, strides=(1,))
    marker_bit = 1 << 8 * (order + 1)
    for start, end, text_indices in iter_position_ranges(offsets):
        is_symbol = data[start:end] != START[0]
        yield pa.array(
            ((byte_windows[start:end] & (marker_bit - 1)) | marker_bit)[is_symbol]
        ), text_indices[is_symbol]


def _suffix(node_col: str, depth: Column) -> Column:
    """Return the node that encodes the last ``depth`` bytes of ``node_col``."""
    marker_bit = call_function("shiftleft", lit(1).cast("long"), 8 * depth)
    return col(node_col).bitwiseAND(marker_bit - 1).bitwiseOR(marker_bit)


def _explode_suffixes(units: DataFrame, order: int) -> DataFrame:
    with_depth = units.withColumn("depth", explode(lit(list(range(1, order + 2)))))
    return with_depth.withColumn("node", _suffix("unit", col("depth")))


def _build_trie(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Return ``node, depth, n`` and ``mass``, the T + D of the node's context. A context has at most 256 nodes."""
    nodes = (
        _explode_suffixes(ngram_counts, order)
        .groupBy("node", "depth")
        .agg(F.sum("n").alias("n"))
    )
    return nodes.withColumn(
        "mass", F.sum(col("n") + 1).over(Window.partitionBy(shiftright("node", 8)))
    )


def _compute_escape_probs(trie: DataFrame) -> DataFrame:
    """Return ``context, log_prob``: the log of the escape probability times the exclusion renormalization factor."""
    lower_order = trie.select(
        col("node").alias("suffix"),
        col("n").alias("n_below"),
        col("mass").alias("mass_below"),
    )
    joined = trie.withColumn("suffix", _suffix("node", col("depth") - 1)).join(
        lower_order, "suffix", "left"
    )
    lower_order_mass = coalesce(F.max("mass_below"), lit(ALPHABET_SIZE))
    excluded_count = F.sum(coalesce("n_below", lit(1)))
    escape_prob = (
        count("*")
        / F.max("mass")
        * lower_order_mass
        / (lower_order_mass - excluded_count)
    )
    return joined.groupBy(shiftright("node", 8).alias("context")).agg(
        F.log10(escape_prob).alias("log_prob")
    )


def _score_with_backoff(
    units: DataFrame, symbols: DataFrame, escapes: DataFrame, order: int
) -> DataFrame:
    # Key escapes by the negated context so that a single join covers both tables.
    prob_table = symbols.select(col("node").alias("step"), "log_prob")
    prob_table = prob_table.unionByName(
        escapes.select((-col("context")).alias("step"), "log_prob")
    )
    lookup_keys = _explode_suffixes(units, order).withColumn(
        "step", explode(array("node", -shiftright("node", 8)))
    )

    def log_prob_at(depth: int, condition: Column) -> Column:
        return F.max(when((col("depth") == depth) & condition, col("log_prob")))

    log_prob = lit(-log10(ALPHABET_SIZE))
    for depth in range(1, order + 2):
        backoff_log_prob = (
            coalesce(log_prob_at(depth, col("step") < 0), lit(0.0)) + log_prob
        )
        log_prob = coalesce(log_prob_at(depth, col("step") > 0), backoff_log_prob)
    return (
        lookup(lookup_keys, prob_table, "step", "left")
        .groupBy("unit")
        .agg(log_prob.alias("log_prob"))
    )


def train_ppm(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Train a model on all of ``docs`` with contexts of up to ``order`` bytes, for ``scoring.score_documents``.

    Texts are normalized by lower-casing A to Z, joining words with single spaces and appending an end marker.
    Null and empty texts consist of only that marker, and duplicate rows each count. If ``docs`` is empty, every byte
    has probability 1/256.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    extract_ngrams = partial(_extract_byte_ngrams, order=order)
    trie = materialize(_build_trie(count_units(docs, extract_ngrams, "bigint"), order))
    symbols = trie.withColumn("log_prob", F.log10(col("n") / col("mass")))
    leaves = symbols.filter(col("depth") == order + 1).select(
        col("node").alias("unit"), "n", "log_prob"
    )
    score_unseen = partial(
        _score_with_backoff,
        symbols=symbols,
        escapes=_compute_escape_probs(trie),
        order=order,
    )
    return LanguageModel(extract_ngrams, leaves, score_unseen)


def bits_per_byte(score: Column) -> Column:
    """Compute the code length per symbol from a document's ``scoring.score_documents`` struct."""
    return -score["log_prob"] / log10(2) / score["n_units"]
