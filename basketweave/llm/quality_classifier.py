"""An NBSVM text classifier: a support vector machine with Naive Bayes features (Wang and Manning, 2012).

Each text is represented by the set of hashed unigrams and bigrams of its tokens and token shapes. Each indicator is
scaled by its log-count ratio between the two classes, the vector is L2-normalized, and a linear hinge-loss model is
fitted by dual coordinate descent (Hsieh et al., 2008). A sigmoid fitted on held-out rows converts margins to
probabilities (Platt scaling).

The counts and the sigmoid use their full splits. Only coordinate descent, which is sequential, uses a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, count_if, explode, signum, when

from basketweave.cluster import materialize
from basketweave.llm.batches import flatten_bytes, group_by_parent, apply_text_udf
from basketweave.llm.columns import WHITESPACE, uniform_draw, document_text
from basketweave.llm.joins import likely_members

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
# About 5,000 web pages, or 20 MB, per class.
MAX_SAMPLE_NONZEROS = 5_000_000
# Pseudo-count added to each feature, split between the classes in proportion to their size.
SMOOTHING = 10
CALIBRATION_FRACTION = 0.1
MAX_EPOCHS = 50
TOLERANCE = 0.05
# With few calibration rows, the sigmoid stays near this slope and offset, where a margin of 1 scores 0.98.
PRIOR_SIGMOID = (4.0, 0.0)
MARGIN_RANGE = 10.0

SPACE, LETTER, MARK = range(3)
BYTE_KINDS = np.full(256, LETTER, np.uint8)
BYTE_KINDS[list(WHITESPACE.encode())], BYTE_KINDS[list(punctuation.encode())] = (
    SPACE,
    MARK,
)
# Token shapes keep punctuation as is, and map uppercase letters to "A", digits to "0" and everything else to "a".
BYTE_SHAPES = np.where(BYTE_KINDS == MARK, np.arange(256), ord("a"))
BYTE_SHAPES[list(ascii_uppercase.encode())], BYTE_SHAPES[list(digits.encode())] = ord(
    "A"
), ord("0")
MAX_SHAPE_LENGTH = 16
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def indicators(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hashed feature indices of each text.

    A token is a run of ASCII punctuation or of other visible characters. Its shape is its length and the classes
    of its first and last bytes or, if it repeats the previous token, the number of consecutive repeats so far.
    Shapes capture layout, all-caps text and keyword stuffing even for out-of-vocabulary words.
    """
    data, offsets = flatten_bytes(texts)
    kinds = BYTE_KINDS[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    is_token = kinds[boundaries[:-1]] != SPACE
    tokens = runs.filter(is_token).dictionary_encode()
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    text_indices = np.searchsorted(offsets, starts, side="right") - 1

    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    shapes = (
        BYTE_SHAPES[data[starts]] << 16
        | BYTE_SHAPES[data[ends - 1]] << 8
        | (ends - starts).clip(0, MAX_SHAPE_LENGTH)
    )
    token_ids = tokens.indices.to_numpy()
    positions = np.arange(len(text_indices))
    is_new = (np.diff(token_ids, prepend=-1) != 0) | (
        np.diff(text_indices, prepend=-1) != 0
    )
    repeat_counts = (positions - np.maximum.accumulate(positions * is_new)).clip(
        0, MAX_SHAPE_LENGTH
    )
    unigrams = np.stack(
        [
            hashes[token_ids],
            np.where(is_new, shapes, repeat_counts).astype(np.uint64) * HASH_MULTIPLIER,
        ]
    )
    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    ngrams = np.hstack(
        [
            unigrams,
            unigrams[:, bigram_starts] * HASH_MULTIPLIER
            + unigrams[:, bigram_starts + 1],
        ]
    )
    features = (ngrams >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    flat_indices = np.sort(
        np.concatenate([text_indices, text_indices[bigram_starts]]) * N_FEATURES
        + features,
        axis=None,
    )
    flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
    return group_by_parent(
        pa.array(flat_indices & (N_FEATURES - 1), pa.int32()),
        flat_indices >> FEATURE_BITS,
        len(texts),
    )


def _iter_normalized_vectors(
    rows: pa.ListArray, ratios: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each row's feature indices and their L2-normalized log-count ratios."""
    all_features = rows.values.to_numpy()
    for start, end in pairwise(rows.offsets.to_pylist()):
        features = all_features[start:end]
        values = ratios[features]
        yield features, values / (np.sqrt(values @ values) or 1.0)


def _margins(rows: pa.ListArray, ratios: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (
        np.array(
            [
                weights[features] @ values
                for features, values in _iter_normalized_vectors(rows, ratios)
            ]
        )
        + weights[-1]
    )


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    signs: list[int],
    n_features: int,
    cost: float,
) -> np.ndarray:
    """Return the weights (bias last) that minimise half their squared norm plus ``cost`` times the total hinge loss."""
    weights = np.zeros(n_features + 1)
    duals = [0.0] * len(vectors)
    hessian_diag = [values @ values + 1.0 for _, values in vectors]
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_update = 0.0
        for row in rng.permutation(len(vectors)).tolist():
            features, values = vectors[row]
            gradient = signs[row] * (weights[features] @ values + weights[-1]) - 1.0
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[features] += step * signs[row] * values
                weights[-1] += step * signs[row]
                max_update = max(max_update, abs(step) * hessian_diag[row])
        if max_update < TOLERANCE:
            break
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class QualityModel:
    """The log-count ``ratios``, the linear ``weights`` with the bias last, and the sigmoid's slope and offset."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str
) -> DataFrame:
    """Return ``sign, draw, features`` per labelled row. The draw depends only on text, so duplicates share a split."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    vote = col(label_col).cast("double")
    signs = (
        labels.filter(vote.isin(0, 1))
        .groupBy(doc_id)
        .agg(signum(avg(vote) - 0.5).cast("int").alias("sign"))
    )
    signs = materialize(signs.filter(col("sign") != 0))
    labelled = likely_members(docs.select(doc_id, "text"), signs, "doc_id").join(
        signs, "doc_id"
    )
    features = apply_text_udf(indicators, "array<int>")
    return materialize(
        labelled.select(
            "sign",
            uniform_draw(document_text()).alias("draw"),
            features.alias("features"),
        )
    )


def _class_counts(examples: DataFrame) -> np.ndarray:
    """Count the positive (row 0) and negative (row 1) examples containing each of the ``N_FEATURES`` features."""
    by_feature = examples.select("sign", explode("features").alias("feature")).groupBy(
        "feature"
    )
    feature_counts = by_feature.agg(
        count_if(col("sign") > 0), count_if(col("sign") < 0)
    ).toArrow()
    counts = np.zeros((2, N_FEATURES))
    counts[:, feature_counts[0].to_numpy()] = (
        feature_counts[1].to_numpy(),
        feature_counts[2].to_numpy(),
    )
    return counts


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute log-count ratios. Equal smoothing of both frequencies keeps unseen features neutral under class imbalance."""
    positive, negative = counts / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    ) + SMOOTHING / max(counts.sum(), 1)
    return np.log(positive / negative).astype(np.float32)


def _fit_weights(sample: DataFrame, ratios: np.ndarray, cost: float) -> np.ndarray:
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, signs = [], []
        for batch in batches:
            vectors += _iter_normalized_vectors(batch["features"], ratios)
            signs += batch["sign"].to_pylist()
        yield pa.record_batch(
            {"weight": dual_coordinate_descent(vectors, signs, N_FEATURES, cost)}
        )

    sorted_sample = (
        sample.dropDuplicates(["draw", "sign"])
        .repartition(1)
        .sortWithinPartitions("draw", "sign")
    )
    weights = (
        sorted_sample.mapInArrow(fit_partition, "weight double")
        .toArrow()["weight"]
        .to_numpy()
    )
    return weights if len(weights) else np.zeros(N_FEATURES + 1)


def _fit_sigmoid(
    examples: DataFrame, ratios: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the maximum a posteriori slope and offset from a margin histogram, which has at most 4,002 rows."""

    def compute_binned_margins(rows: pa.Array) -> pa.Array:
        return pa.array(
            np.clip(_margins(rows, ratios, weights), -MARGIN_RANGE, MARGIN_RANGE).round(
                2
            )
        )

    scored = examples.select(
        arrow_udf(compute_binned_margins, "double")("features").alias("margin"), "sign"
    )
    histogram = (
        scored.groupBy("margin", "sign")
        .count()
        .toArrow()
        .sort_by("sign")
        .sort_by("margin")
    )
    inputs = np.column_stack([histogram["margin"].to_numpy(), np.ones(len(histogram))])
    is_positive = pc.greater(histogram["sign"], 0).to_numpy()
    counts = histogram["count"].to_numpy()
    prior = params = np.array(PRIOR_SIGMOID)
    for _ in range(100):
        probs = _sigmoid(inputs @ params)
        gradient = inputs.T @ (counts * (probs - is_positive)) + params - prior
        step = np.linalg.solve(
            (inputs.T * (counts * probs * (1 - probs))) @ inputs + np.eye(2), gradient
        )
        params = params - step / (1 + np.abs(step).max())
    return params


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 1.0,
    max_sample_nonzeros: int = MAX_SAMPLE_NONZEROS,
) -> QualityModel:
    """Train a binary classifier to predict ``label_col`` of ``labels`` from the texts in ``docs``, joined on ``doc_id``.

    ``max_sample_nonzeros`` bounds the coordinate descent sample: distinct, complete texts are sampled by hash from
    each class, totalling about that many nonzero features per class.

    Null ids and labels that are null or neither 0 nor 1 are ignored. Multiple labels for one id are resolved by
    majority vote, and a tie leaves it unlabelled. With only one class, every score is biased towards that class;
    with no labels, every text scores 0.5.
    """
    examples = _build_training_examples(docs, labels, label_col)
    is_train = col("draw") < 1 - CALIBRATION_FRACTION
    counts = _class_counts(examples.filter(is_train))
    ratios = _log_count_ratios(counts)
    fractions = (
        (1 - CALIBRATION_FRACTION)
        * max_sample_nonzeros
        / np.maximum(counts.sum(axis=1), max_sample_nonzeros)
    )
    sample = examples.filter(
        col("draw")
        < when(col("sign") > 0, float(fractions[0])).otherwise(float(fractions[1]))
    )
    weights = _fit_weights(sample, ratios, cost)
    return QualityModel(
        ratios,
        weights,
        *_fit_sigmoid(examples.filter(~is_train), ratios, weights).tolist(),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 to ``docs``: the probability of label 1, based only on the document's full text.

    A null or empty text has no features and is scored by the bias alone. Rows are scored independently, without a
    shuffle, so duplicate rows get the same score and empty input gives empty output. Other columns pass through,
    but an existing ``score`` is replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights)
    )
    slope, offset = model.slope, model.offset

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                slope * _margins(indicators(texts), *broadcast_model.value) + offset
            )
        )

    return docs.withColumn("score", apply_text_udf(score_batch, "double"))
