"""Unigram word model with add-one (Laplace) smoothing, used as a baseline for richer language models."""

from __future__ import annotations

from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from basketweave.cluster import materialize_with_metrics
from basketweave.llm.batches import count_units, split_words
from basketweave.llm.scoring import LanguageModel

# Words are never empty, so the end token cannot collide with one.
END_TOKEN = b""


def _tokens(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    words, text_indices = split_words(pc.ascii_lower(texts))
    yield words.cast(pa.binary()), text_indices
    yield pa.repeat(END_TOKEN, len(texts)), np.arange(len(texts))


def train_unigrams(docs: DataFrame) -> tuple[LanguageModel, int]:
    """Train a unigram model on ``docs`` and return it with the total token count N.

    Tokens are ASCII-lowercased words plus one end token per text. A token seen c times has probability
    (c + 1) / (N + V + 1), where V is the vocabulary size.
    """
    counts, metrics = materialize_with_metrics(
        count_units(docs, _tokens, "binary"),
        n_tokens=coalesce(F.sum("n"), lit(0)),
        n_different=count("*"),
    )
    unseen_log_prob = -log10(metrics["n_tokens"] + metrics["n_different"] + 1)
    log_probs = counts.withColumn("log_prob", F.log10(col("n") + 1) + unseen_log_prob)
    return (
        LanguageModel(
            _tokens,
            log_probs,
            lambda units: units.withColumn("log_prob", lit(unseen_log_prob)),
        ),
        metrics["n_tokens"],
    )
