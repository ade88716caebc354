"""Mix sources to target weights by upsampling and downsampling their documents.

Word counts are summed per source, and a source's sampling rate is its target divided by its size. Each document is
emitted ``floor(rate)`` times, plus once more if a hash-seeded draw falls below the fractional part of the rate.
Per-source statistics stay in a DataFrame, so this scales to millions of sources.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from basketweave.cluster import materialize
from basketweave.llm.columns import document_key, uniform_draw, word_count
from basketweave.llm.joins import left_join_lookup, materialize_for_join
from basketweave.operators.skew import add_global_row_number

MAX_EPOCHS = 3
# Sampling a source with few documents can miss its target by a wide margin, in which case more seeds are tried.
TOLERANCE = 0.02
N_SEEDS = 16

# Adds a non-negative ``weight`` column to a DataFrame of ``source, source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights cannot be negative")
    weight_map = create_map(
        *(
            lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    weight = try_element_at(weight_map.cast("map<string, double>"), col("source"))
    return lambda sources: sources.withColumn(
        "weight", coalesce(weight, lit(float(default)))
    )


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, with the null source last."""
    if not cycle or min(cycle) < 0:
        raise ValueError("there must be a weight, and none can be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = lit([float(weight) for weight in cycle])[
            (col("turn") % len(cycle)).cast("int")
        ]
        return (
            add_global_row_number(sources, [asc_nulls_last("source")], "turn")
            .withColumn("weight", weight)
            .drop("turn")
        )

    return assign_weights


def compute_source_targets(
    sources: DataFrame, budget: float = 1.0, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Add a ``target`` to materialized ``source_size, weight`` rows: a weighted share of ``budget`` times total size.

    Each target is capped at ``max_epochs`` times its source's size. The excess is redistributed until no target
    exceeds its cap, and is left unallocated once every source with a positive weight is capped.
    """
    capacity = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = capacity <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * budget - F.sum(
            when(is_capped, capacity).otherwise(0.0)
        )
        uncapped_weight = F.sum(when(~is_capped, weight))
        n_capped, next_words_per_weight = sources.agg(
            count_if(is_capped), try_divide(remaining_budget, uncapped_weight)
        ).first()
        if n_capped == prev_n_capped or next_words_per_weight is None:
            return sources.withColumn(
                "target", least(capacity, weight * words_per_weight)
            )
        words_per_weight = max(next_words_per_weight, words_per_weight)
        prev_n_capped = n_capped


def _source_key() -> Column:
    return struct(col("source").cast("string").alias("source"))


def _sample_copy_count(doc_hash: Column, seed: Column) -> Column:
    base_copies = floor("rate")
    return base_copies + (
        uniform_draw(doc_hash, seed.cast("long")) < col("rate") - base_copies
    ).cast("long")


def _select_seeds(doc_sizes: DataFrame, rates: DataFrame, first_seed: int) -> DataFrame:
    """Add a ``seed`` per source to ``rates``: the first within tolerance of the target, or else the closest."""

    def evaluate_seed(seed: Column) -> Column:
        error = F.abs(
            F.sum(col("size") * _sample_copy_count(col("ticket"), seed)) - col("target")
        )
        return struct(
            greatest(error, TOLERANCE * col("target")).alias("miss"), seed.alias("seed")
        )

    best = array_min(
        array(
            *(evaluate_seed(lit(first_seed + i).cast("long")) for i in range(N_SEEDS))
        )
    )
    per_source = left_join_lookup(doc_sizes, _source_key(), rates).groupBy(
        _source_key().alias("key"), *rates.columns[1:]
    )
    return per_source.agg(best["seed"].alias("seed"))


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Resample ``docs``, emitting each document ``n_copies`` times (at most ``max_epochs``) with a 1-based ``copy``.

    Also adds the document's ``size`` in words and its source's ``source_size``, ``target``, ``rate`` and ``seed``.
    With ``keep_unused``, a document that is not sampled yields one row with ``copy`` 0.

    A null ``source`` is treated as its own source. A null or empty text has size 0, and a source with no words is
    excluded. Draws depend only on id, text and seed, so reruns are deterministic; duplicate rows each count and get
    the same draw. Empty input gives empty output. Other columns pass through unless they share a name with an
    output column.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget cannot be negative, and a source can be read at least once"
        )
    doc_hash = xxhash64(document_key())
    doc_sizes = materialize(
        docs.select(
            col("source").cast("string"),
            word_count().alias("size"),
            doc_hash.alias("ticket"),
        )
    )
    sources = materialize(
        weight_fn(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0)).alias("rate")
    targets = compute_source_targets(sources, budget, max_epochs)
    rates = materialize_for_join(
        targets.select(_source_key().alias("key"), "source_size", "target", rate)
    )
    rates = materialize_for_join(_select_seeds(doc_sizes, rates, seed))

    docs_with_rates = left_join_lookup(
        docs.withColumn("size", word_count()), _source_key(), rates
    )
    n_copies = col("n_copies")
    copies = when(n_copies > 0, sequence(lit(1), n_copies)).when(
        lit(keep_unused), array(n_copies)
    )
    return docs_with_rates.withColumn(
        "n_copies", _sample_copy_count(doc_hash, col("seed"))
    ).withColumn("copy", explode(copies))
