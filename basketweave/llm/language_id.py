"""Language identification: pick the language whose character model has the lowest cross-entropy per symbol.

Rejection is calibrated on a held-out fraction of the training texts, scored by trial models trained without them.
This yields the mean and spread of each language's cross-entropy, and the temperature that converts code length
differences into calibrated odds. A text is rejected if its cross-entropy is far above the mean even for its best
language, or if that language is no more likely than all the others combined.

Small models are broadcast in full. For larger models, only the costs of the most frequent n-grams are broadcast, and
the remaining n-grams are joined to the stored models. Both paths give an n-gram the same cost, so nothing is pruned.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import inf, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    explode,
    get,
    greatest,
    inline,
    lit,
    log2,
    struct,
    try_divide,
    when,
)

from basketweave.cluster import materialize
from basketweave.llm import kneser_ney
from basketweave.llm.batches import (
    count_units,
    group_by_parent,
    apply_text_udf,
    make_struct_array,
)
from basketweave.llm.columns import unique_column_name, uniform_draw, document_text
from basketweave.llm.content import content_digest
from basketweave.llm.joins import (
    left_join_lookup,
    collect_top_by_weight,
    materialize_for_join,
)
from basketweave.operators.skew import lookup

UNDETERMINED = "und"
# Each broadcast n-gram takes at most 32 bytes.
MAX_NGRAMS = 1_000_000
MODELS_PER_PASS = 8
CALIBRATION_FRACTION = 0.1
MIN_CALIBRATION_TEXTS = 10
TEMPERATURES = (1.0, 1.5, 2.0, 3.0, 5.0, 10.0, 30.0, 100.0)
# Caps the log loss a mislabelled text can contribute to temperature selection, regardless of its length.
MAX_LOSS_BITS = 20.0
# Beyond this many symbols, cross-entropy variance comes more from a text's topic than from sampling noise.
VARIANCE_PLATEAU_SYMBOLS = 500
FALSE_REJECTION_RATE = 0.001
MIN_CONFIDENCE = 0.5


@dataclass(frozen=True)
class StoredModels:
    """Full models as a ``terms`` table, plus the ``costs`` of their ``frequent`` n-grams, one row per language."""

    terms: DataFrame
    frequent: np.ndarray
    costs: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """The ``models`` sorted by language, their cross-entropy mean and spread (``usual``), and the ``temperature``.

    If the models do not fit in memory, ``models`` holds only the most frequent n-grams and scoring uses ``stored``.
    """

    models: Mapping[str, kneser_ney.Model]
    usual: Mapping[str, tuple[float, float]]
    temperature: float
    stored: StoredModels | None = None


def _fit(spark: SparkSession, models: Mapping[str, kneser_ney.Model]) -> Column:
    """Compute each text's ``n_symbols`` and its code length in ``bits`` under each model."""
    broadcast_models = spark.sparkContext.broadcast(list(models.values()))

    def score_batch(texts: pa.Array) -> pa.StructArray:
        n_symbols = np.zeros(len(texts), np.int64)
        bits = np.zeros((len(texts), len(broadcast_models.value)))
        for ngrams, text_indices in kneser_ney.character_grams(texts):
            encoded = ngrams.dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            ngram_indices = encoded.indices.to_numpy().astype(np.intp)
            text_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
            n_symbols[text_indices[text_starts]] += np.diff(
                text_starts, append=len(text_indices)
            )
            for start in range(0, len(broadcast_models.value), MODELS_PER_PASS):
                costs = -np.log2(
                    kneser_ney.compute_probabilities(
                        broadcast_models.value[start : start + MODELS_PER_PASS],
                        unique_ngrams,
                    )
                )
                for model_idx, cost in enumerate(costs, start):
                    bits[text_indices[text_starts], model_idx] += np.add.reduceat(
                        cost[ngram_indices], text_starts
                    )
        offsets = np.arange(len(texts) + 1) * len(broadcast_models.value)
        return make_struct_array(
            n_symbols=n_symbols, bits=pa.ListArray.from_arrays(offsets, bits.ravel())
        )

    return apply_text_udf(score_batch, "n_symbols bigint, bits array<double>")


def _score_frequent_ngrams(stored: StoredModels) -> Column:
    """Compute each text's ``n_symbols``, frequent n-gram ``bits``, and ``rare`` n-grams with counts (``times``)."""
    # Missing n-grams get index -1, which selects the appended zero cost.
    cost_table = pd.Index(stored.frequent), np.pad(stored.costs, ((0, 0), (0, 1)))
    broadcast_costs = stored.terms.sparkSession.sparkContext.broadcast(cost_table)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        index, costs = broadcast_costs.value
        n_symbols = np.zeros(len(texts), np.int64)
        bits = np.zeros((len(texts), len(costs)))
        rare_chunks = []
        for ngrams, text_indices in kneser_ney.character_grams(texts):
            encoded = ngrams.dictionary_encode()
            positions = index.get_indexer(encoded.dictionary.to_numpy())[
                encoded.indices.to_numpy()
            ]
            text_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
            n_symbols[text_indices[text_starts]] += np.diff(
                text_starts, append=len(text_indices)
            )
            for model_idx, cost in enumerate(costs):
                bits[text_indices[text_starts], model_idx] += np.add.reduceat(
                    cost[positions], text_starts
                )
            missing = np.flatnonzero(positions < 0)
            rare_chunks.append(
                pa.table({"owner": text_indices[missing], "unit": ngrams.take(missing)})
            )
        rare = (
            pa.concat_tables(rare_chunks)
            .group_by(["owner", "unit"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        rare = rare.sort_by("owner")
        parent_indices, units, counts = (
            rare[name].combine_chunks() for name in ("owner", "unit", "count_all")
        )
        return make_struct_array(
            n_symbols=n_symbols,
            bits=pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * len(costs), bits.ravel()
            ),
            rare=group_by_parent(
                make_struct_array(unit=units, times=counts),
                parent_indices.to_numpy(),
                len(texts),
            ),
        )

    return apply_text_udf(
        score_batch,
        "n_symbols bigint, bits array<double>, rare array<struct<unit: bigint, times: bigint>>",
    )


def _with_model_scores(
    docs: DataFrame,
    output_col: str,
    models: Mapping[str, kneser_ney.Model],
    stored: StoredModels | None,
) -> DataFrame:
    """Add the struct ``output_col`` with each text's ``n_symbols`` and ``bits`` under the full models."""
    if stored is None:
        return docs.withColumn(output_col, _fit(docs.sparkSession, models))
    digest = content_digest(document_text())
    partial_sums = docs.select(
        digest.alias("digest"), _score_frequent_ngrams(stored).alias("fit")
    ).select("digest", "fit.*")
    partial_sums = materialize(partial_sums.dropDuplicates(["digest"]))
    rare_ngrams = partial_sums.select("digest", inline("rare"))
    rare_costs = kneser_ney.compute_code_lengths(
        rare_ngrams.select("unit").distinct(), stored.terms, list(models)
    )
    frequent_scores = partial_sums.select(
        "digest", "n_symbols", "bits", lit(1).alias("times")
    )
    contributions = frequent_scores.unionByName(
        lookup(rare_ngrams, rare_costs, "unit"), allowMissingColumns=True
    )
    bits = array(*(F.sum(col("times") * col("bits")[i]) for i in range(len(models))))
    scores = struct(F.sum("n_symbols").alias("n_symbols"), bits.alias("bits"))
    return left_join_lookup(
        docs,
        digest,
        materialize_for_join(
            contributions.groupBy("digest").agg(scores.alias(output_col))
        ),
    )


def _posterior(lang_bits: Column, all_bits: Column, temperature: float) -> Column:
    normalizer = aggregate(
        all_bits,
        lit(0.0),
        lambda acc, bits: acc + F.pow(2.0, (lang_bits - bits) / temperature),
    )
    return try_divide(lit(1.0), normalizer)


def _inverse_variance(n_symbols: Column) -> Column:
    """Return the relative inverse variance of the cross-entropy for a text of this length."""
    return n_symbols / (n_symbols + VARIANCE_PLATEAU_SYMBOLS)


def _calibrate(
    docs: DataFrame, models: Mapping[str, kneser_ney.Model], stored: StoredModels | None
) -> tuple[dict[str, tuple[float, float]], float]:
    """Return cross-entropy mean and spread by language and the temperature of lowest log loss. Duplicates count once."""
    if not models:
        return {}, TEMPERATURES[0]
    known_lang_docs = docs.where(col("lang").isin(list(models)))
    scores = _with_model_scores(known_lang_docs, "fit", models, stored).select(
        "lang", "fit.*"
    )
    lang_bits = element_at(
        "bits", array_position(lit(list(models)), col("lang")).cast("int")
    )
    entropy = lang_bits / col("n_symbols")
    weight = _inverse_variance(col("n_symbols"))
    posteriors = (
        greatest(_posterior(lang_bits, col("bits"), t), lit(2**-MAX_LOSS_BITS))
        for t in TEMPERATURES
    )
    mean = F.sum(weight * entropy) / F.sum(weight)
    lang_stats = (
        scores.where(col("n_symbols") > 0)
        .distinct()
        .groupBy("lang")
        .agg(
            count("*").alias("n"),
            mean.alias("mean"),
            (F.sum(weight * entropy * entropy) - mean * mean * F.sum(weight)).alias(
                "scatter"
            ),
            array(*(F.sum(-log2(posterior)) for posterior in posteriors)).alias(
                "losses"
            ),
        )
    )
    rows = lang_stats.collect()
    valid_rows = (
        row for row in rows if row.n >= MIN_CALIBRATION_TEXTS and row.scatter > 0
    )
    entropy_stats = {
        row.lang: (row.mean, sqrt(row.scatter / (row.n - 1))) for row in valid_rows
    }
    losses = sum((np.array(row.losses) for row in rows), np.zeros(len(TEMPERATURES)))
    return entropy_stats, TEMPERATURES[losses.argmin()]


def _build_models(
    discounted_probs: DataFrame, languages: list[str], n_grams: int, max_grams: int
) -> tuple[dict[str, kneser_ney.Model], StoredModels | None]:
    """Build in-memory models from the top ``max_grams`` n-grams, and stored full models if ``n_grams`` is larger."""
    top_ngrams = collect_top_by_weight(
        discounted_probs.drop("weight"), "frequency", max_grams
    ).to_pandas()
    indices_by_lang = top_ngrams.groupby("lang").indices
    models = {
        lang: kneser_ney.build_model(top_ngrams.take(indices_by_lang.get(lang, [])))
        for lang in languages
    }
    if n_grams <= max_grams:
        return models, None
    terms = materialize(kneser_ney.build_term_table(discounted_probs, "lang"))
    highest_order = discounted_probs.where(col("order") == kneser_ney.ORDER).groupBy(
        col("gram").alias("unit")
    )
    units = materialize(highest_order.agg(F.sum("frequency").alias("frequency")))
    frequent = discounted_probs.sparkSession.createDataFrame(
        collect_top_by_weight(units, "frequency", max_grams // len(languages))
    )
    code_lengths = kneser_ney.compute_code_lengths(frequent, terms, languages).toArrow()
    costs = (
        code_lengths["bits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(languages))
    )
    return models, StoredModels(
        terms, code_lengths["unit"].to_numpy(), np.ascontiguousarray(costs.T)
    )


def train_identifier(
    docs: DataFrame, max_grams: int = MAX_NGRAMS
) -> LanguageIdentifier:
    """Train one model per ``lang`` on the n-gram counts of all of ``docs``, and calibrate rejection.

    ``max_grams`` limits the size of each broadcast and does not affect results. Models with more n-grams than that
    are stored in the shared folder and remain usable only while its scratch data exists.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows each count. A language with fewer than
    ``MIN_CALIBRATION_TEXTS`` calibration texts never rejects a text for high cross-entropy.
    """
    is_holdout = (uniform_draw(document_text()) < CALIBRATION_FRACTION).alias(
        "is_reserved"
    )
    labelled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text", is_holdout
    )
    counts = count_units(
        labelled, kneser_ney.character_grams, "bigint", per=["lang", "is_reserved"]
    )
    trial_flags = when(col("is_reserved"), lit([False])).otherwise(lit([False, True]))
    model_keys = ["lang", "is_trial"]
    discounted_probs = materialize(
        kneser_ney.compute_discounted_probs(
            counts.withColumn("is_trial", explode(trial_flags)), model_keys
        )
    )

    n_symbols = F.sum(when(col("order") == 1, col("n")))
    sizes = materialize(
        discounted_probs.groupBy(*model_keys).agg(
            n_symbols.alias("n_symbols"), count("*").alias("n_grams")
        )
    )
    with_frequency = lookup(discounted_probs, sizes, model_keys).withColumn(
        "frequency", col("n") / col("n_symbols")
    )

    def build_models_where(
        condition: Column,
    ) -> tuple[dict[str, kneser_ney.Model], StoredModels | None]:
        ngram_counts = dict(sizes.where(condition).select("lang", "n_grams").collect())
        selected_probs = with_frequency.where(condition).drop(
            "is_trial", "n", "n_symbols", "n_grams"
        )
        return _build_models(
            selected_probs, sorted(ngram_counts), sum(ngram_counts.values()), max_grams
        )

    calibration = _calibrate(
        labelled.where("is_reserved"), *build_models_where(col("is_trial"))
    )
    models, stored = build_models_where(~col("is_trial"))
    return LanguageIdentifier(models, *calibration, stored)


def identify_languages(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Add language prediction columns to ``docs``, based only on each document's full text.

    ``nearest_language`` has the lowest ``cross_entropy``, in bits per symbol; ties are broken by code point order.
    ``confidence`` is its posterior. ``language`` equals ``nearest_language``, or ``und`` if the text is ``rejected``.
    About ``false_rejection_rate`` of in-distribution texts are rejected.

    A null text or one without letters gets ``und`` in both columns, confidence 0 and a null cross-entropy, as does
    every text if no language was trained. Each input row yields one output row, duplicate rows get the same result,
    and empty input gives empty output. Other columns pass through unless they share a name with an output column.
    """
    scores_col = unique_column_name(docs, "_fit")
    languages = list(identifier.models)
    bits = col(scores_col)["bits"]
    n_symbols = col(scores_col)["n_symbols"]
    # Check for letters before any join so the text column can be pruned from it, unless the caller selects it.
    flag_col = unique_column_name(docs, "_judged")
    flagged = docs.withColumn(
        flag_col, document_text().rlike(r"\p{L}") & lit(bool(languages))
    )
    is_scorable = col(flag_col)

    def select_for_nearest(values: list, data_type: str) -> Column:
        return get(
            lit(values).cast(f"array<{data_type}>"),
            array_position(bits, array_min(bits)).cast("int") - 1,
        )

    entropy_stats = [
        identifier.usual.get(language, (0.0, inf)) for language in languages
    ]
    mean, spread = (
        select_for_nearest([stats[i] for stats in entropy_stats], "double")
        for i in range(2)
    )
    entropy = try_divide(array_min(bits), n_symbols)
    z_score = (entropy - mean) * F.sqrt(_inverse_variance(n_symbols)) / spread
    confidence = _posterior(array_min(bits), bits, identifier.temperature)
    meets_thresholds = (z_score <= NormalDist().inv_cdf(1 - false_rejection_rate)) & (
        confidence >= min_confidence
    )
    is_accepted = is_scorable & coalesce(meets_thresholds, lit(False))
    nearest = select_for_nearest(languages, "string")
    output_cols = {
        "language": when(is_accepted, nearest).otherwise(UNDETERMINED),
        "nearest_language": when(is_scorable, nearest).otherwise(UNDETERMINED),
        "confidence": when(is_scorable, confidence).otherwise(0.0),
        "cross_entropy": when(is_scorable, entropy),
        "rejected": ~is_accepted,
    }
    return (
        _with_model_scores(flagged, scores_col, identifier.models, identifier.stored)
        .withColumns(output_cols)
        .drop(scores_col, flag_col)
    )
