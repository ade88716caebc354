"""Interpolated Kneser-Ney character language models (Chen and Goodman, 1998), stored in sorted hash arrays.

Spark counts the n-grams of all texts and derives the continuation counts of the lower orders. For each order, a
model holds the sorted hashes of its n-grams with their discounted probabilities, and the sorted hashes of their
contexts with their backoff weights. Models too large for this stay in a DataFrame of the same probabilities and
weights, and n-grams are scored by joining to it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    log2,
    map_from_entries,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
    when,
)

from basketweave.llm.batches import flatten_bytes, iter_position_ranges
from basketweave.operators.skew import lookup

# Four 16-bit symbols are packed into one 64-bit integer, with the last symbol in the lowest bits.
ORDER = 4
SYMBOL_BITS = 16
DISCOUNT = 0.75
SEPARATOR_SYMBOL = ord(" ")
FIRST_SURROGATE, N_SURROGATES = 0xD800, 0x800
# Multiplying by an odd number permutes the 64-bit values, so these hashes never collide.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

HashArray = tuple[np.ndarray, np.ndarray]
# One entry per order, starting at 1: (discounted n-gram probabilities, context backoff weights).
Model = list[tuple[HashArray, HashArray]]


def _to_symbol(code_point: int) -> int:
    """Map letters and marks to lowercase symbols, and all other characters to the separator.

    Code points beyond 16 bits are mapped into the unused surrogate range.
    """
    if unicodedata.category(chr(code_point))[0] not in "LM":
        return SEPARATOR_SYMBOL
    lowercase = ord(chr(code_point).lower()[0])
    return (
        lowercase
        if lowercase < 1 << SYMBOL_BITS
        else FIRST_SURROGATE + lowercase % N_SURROGATES
    )


def character_grams(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the n-grams ending at each letter and at the separator after each word. Contexts never span words."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    offsets = np.append(0, np.cumsum(pc.utf8_length(padded).to_numpy(), dtype=np.int64))
    characters = " " * (ORDER - 1) + flatten_bytes(padded)[0].tobytes().decode()
    for start, end, parent_indices in iter_position_ranges(offsets):
        code_points = np.frombuffer(
            characters[start : end + ORDER - 1].encode("utf-32-le"), "<u4"
        )
        symbol_table = np.bincount(code_points).astype(bool).astype(np.uint16)
        present = np.flatnonzero(symbol_table)
        symbol_table[present] = [
            _to_symbol(code_point) for code_point in present.tolist()
        ]
        symbols = symbol_table[code_points]

        grams = np.empty((end - start, ORDER), "<u2")
        grams[:, 0], in_word = symbols[ORDER - 1 :], True
        for lag in range(1, ORDER):
            lagged = symbols[ORDER - 1 - lag : -lag]
            in_word = in_word & (lagged != SEPARATOR_SYMBOL)
            grams[:, lag] = np.where(in_word, lagged, SEPARATOR_SYMBOL)
        is_valid = (grams[:, 0] != SEPARATOR_SYMBOL) | (grams[:, 1] != SEPARATOR_SYMBOL)
        yield pa.array(grams.view("<i8").ravel()[is_valid]), parent_indices[is_valid]


def compute_discounted_probs(counts: DataFrame, model_cols: Sequence[str]) -> DataFrame:
    """Compute ``order, gram, n, share, weight`` for every order from ``unit, n`` counts, grouped by ``model_cols``.

    ``n`` is the occurrence count and ``share`` the discounted probability. The highest order uses ``n``, while lower
    orders use the continuation count: the number of distinct symbols that precede the n-gram. ``weight`` is the
    backoff weight of the context, which has at most 65,536 n-grams.
    """
    order, unit = col("order"), col("unit")
    unused_bits = 64 - order * SYMBOL_BITS
    gram = call_function(
        "shiftrightunsigned", call_function("shiftleft", unit, unused_bits), unused_bits
    )
    preceding = call_function(
        "shiftrightunsigned", unit, order * SYMBOL_BITS
    ).bitwiseAND(2**SYMBOL_BITS - 1)
    grams = (
        counts.withColumn("order", explode(lit(list(range(1, ORDER + 1)))))
        .groupBy(*model_cols, order, gram.alias("gram"))
        .agg(F.sum("n").alias("n"), count_distinct(preceding).alias("n_continued"))
    )
    adjusted_count = when(order == ORDER, col("n")).otherwise(col("n_continued"))
    by_context = Window.partitionBy(
        *model_cols, order, shiftrightunsigned("gram", SYMBOL_BITS)
    )
    prob = (adjusted_count - DISCOUNT) / F.sum(adjusted_count).over(by_context)
    weight = (
        DISCOUNT * count("*").over(by_context) / F.sum(adjusted_count).over(by_context)
    )
    return grams.select(
        *model_cols, order, "gram", "n", prob.alias("share"), weight.alias("weight")
    )


def _term_keys(order: Column, gram: Column) -> tuple[list[Column], list[Column]]:
    """Return the ``term, key`` join keys for an n-gram's probability and backoff weight (which negates the order)."""
    context = shiftrightunsigned(gram, SYMBOL_BITS)
    return [order.alias("term"), gram.alias("key")], [
        (-order).alias("term"),
        context.alias("key"),
    ]


def build_term_table(probs: DataFrame, model_col: str) -> DataFrame:
    """Reshape ``compute_discounted_probs`` output to ``term, key, by_model``, with values keyed by model name."""
    prob_keys, weight_keys = _term_keys(col("order"), col("gram"))
    weights = probs.select(
        model_col, *weight_keys, col("weight").alias("value")
    ).distinct()
    terms = probs.select(
        model_col, *prob_keys, col("share").alias("value")
    ).unionByName(weights)
    by_model = map_from_entries(collect_list(struct(model_col, "value")))
    return terms.groupBy("term", "key").agg(by_model.alias("by_model"))


def compute_code_lengths(
    units: DataFrame, terms: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Return ``unit, bits``: the code length of each n-gram under each named model.

    ``units`` must be distinct, and ``terms`` is the output of ``build_term_table``.
    """
    orders, keys = range(1, ORDER + 1), []
    for order in orders:
        unused_bits = 64 - order * SYMBOL_BITS
        keys += _term_keys(
            lit(order), shiftrightunsigned(shiftleft("unit", unused_bits), unused_bits)
        )
    unit_keys = units.select("unit", inline(array(*map(struct, keys))))
    by_term = map_from_entries(collect_list(struct("term", "by_model")))
    unit_terms = (
        lookup(unit_keys, terms, ["term", "key"], "left")
        .groupBy("unit")
        .agg(by_term.alias("by_term"))
    )

    def compute_bits(model_name: Column) -> Column:
        probability = lit(2.0**-SYMBOL_BITS)
        for order in orders:
            discounted_prob, weight = (
                try_element_at(col("by_term")[term], model_name)
                for term in (order, -order)
            )
            probability = (
                coalesce(discounted_prob, lit(0.0))
                + coalesce(weight, lit(1.0)) * probability
            )
        return -log2(probability)

    return unit_terms.select(
        "unit", transform(lit(list(model_names)), compute_bits).alias("bits")
    )


def _build_hash_array(keys: np.ndarray, values: np.ndarray) -> HashArray:
    hashes = keys * HASH_MULTIPLIER
    sort_indices = np.argsort(hashes)
    return hashes[sort_indices], values[sort_indices]


def build_model(discounted_probs: pd.DataFrame) -> Model:
    """Build a model from a subset of ``compute_discounted_probs`` rows.

    The probability mass of pruned n-grams is added to the backoff weight of their context.
    """
    model = []
    for order in range(1, ORDER + 1):
        rows = discounted_probs[discounted_probs["order"] == order].sort_values("gram")
        grams = rows["gram"].to_numpy().view(np.uint64)
        probs = rows["share"].to_numpy()
        contexts, context_ids = np.unique(
            grams >> np.uint64(SYMBOL_BITS), return_inverse=True
        )
        model.append(
            (
                _build_hash_array(grams, probs),
                _build_hash_array(contexts, 1.0 - np.bincount(context_ids, probs)),
            )
        )
    return model


def _look_up(
    arrays: Sequence[HashArray], keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up ``keys``, returning one row of values per array. Keys are sorted once so each search runs in order."""
    key_hashes, inverse = np.unique(keys * HASH_MULTIPLIER, return_inverse=True)
    result = np.full((len(arrays), len(key_hashes)), default)
    for row, (hashes, values) in zip(result, arrays):
        if len(hashes):
            indices = np.searchsorted(hashes, key_hashes).clip(max=len(hashes) - 1)
            np.copyto(row, values[indices], where=hashes[indices] == key_hashes)
    return result[:, inverse]


def compute_probabilities(models: Sequence[Model], grams: np.ndarray) -> np.ndarray:
    """Compute the probability of each n-gram's last symbol given its context, under each model."""
    probability = 2.0**-SYMBOL_BITS
    for level in range(ORDER):
        suffixes = grams.view(np.uint64) & np.uint64(
            2 ** (SYMBOL_BITS * (level + 1)) - 1
        )
        discounted_probs = _look_up(
            [model[level][0] for model in models], suffixes, 0.0
        )
        weights = _look_up(
            [model[level][1] for model in models],
            suffixes >> np.uint64(SYMBOL_BITS),
            1.0,
        )
        probability = discounted_probs + weights * probability
    return probability
