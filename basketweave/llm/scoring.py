"""Document scoring with language models stored as DataFrames, which may be far too large to broadcast.

A model splits a text into units and assigns each a log probability. The most frequent units, a bounded set that
covers nearly all text and every hot key, are broadcast and summed map-side. The remaining units are joined to the
full model. Both paths give a unit the same value, so the model is not pruned.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from basketweave.cluster import materialize
from basketweave.llm.batches import (
    Extractor,
    group_by_parent,
    apply_text_udf,
    make_struct_array,
)
from basketweave.llm.columns import quoted
from basketweave.llm.joins import collect_top_by_weight
from basketweave.operators.skew import lookup

MAX_BROADCAST_UNITS = 400_000
MAX_BROADCAST_UNIT_BYTES = 32


@dataclass(frozen=True)
class LanguageModel:
    """A language model. ``extract`` splits texts into units; ``seen`` holds ``unit, n, log_prob`` from training.

    ``price_unseen`` maps a DataFrame of distinct out-of-vocabulary ``unit`` values to ``unit, log_prob``.
    """

    extract: Extractor
    seen: DataFrame
    price_unseen: Callable[[DataFrame], DataFrame]

    def price(self, units: DataFrame) -> DataFrame:
        """Return ``unit, log_prob, is_seen`` for a DataFrame of distinct units."""
        joined = materialize(
            units.join(self.seen.select("unit", "log_prob"), "unit", "left")
        )
        is_seen = col("log_prob").isNotNull()
        unseen = self.price_unseen(joined.where(~is_seen).select("unit")).withColumn(
            "is_seen", lit(False)
        )
        return (
            joined.where(is_seen).withColumn("is_seen", lit(True)).unionByName(unseen)
        )


def _score_frequent_units(model: LanguageModel, max_units: int) -> Column:
    """Return each text's ``n_units``, the ``log_prob`` of its frequent units, and its ``rare`` units with counts."""
    is_short = octet_length(col("unit").cast("string")) <= MAX_BROADCAST_UNIT_BYTES
    frequent = collect_top_by_weight(model.seen.where(is_short), "n", max_units)
    # A lookup miss returns position -1, which selects the appended zero.
    lookup_table = pd.Index(frequent["unit"].to_numpy()), np.append(
        frequent["log_prob"].to_numpy(), 0.0
    )
    broadcast_table = model.seen.sparkSession.sparkContext.broadcast(lookup_table)
    extract = model.extract

    def score_batch(texts: pa.Array) -> pa.StructArray:
        index, log_probs = broadcast_table.value
        n_units = np.zeros(len(texts), np.int64)
        log_prob = np.zeros(len(texts))
        rare_chunks = []
        for units, text_indices in extract(texts):
            encoded = units.dictionary_encode()
            positions = index.get_indexer(
                encoded.dictionary.to_numpy(zero_copy_only=False)
            )[encoded.indices.to_numpy()]
            n_units += np.bincount(text_indices, minlength=len(texts))
            log_prob += np.bincount(text_indices, log_probs[positions], len(texts))
            missing = np.flatnonzero(positions < 0)
            rare_chunks.append(
                pa.table({"owner": text_indices[missing], "unit": units.take(missing)})
            )
        rare = (
            pa.concat_tables(rare_chunks)
            .group_by(["owner", "unit"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        text_index, unit, count = (
            rare.sort_by("owner")[name].combine_chunks()
            for name in ("owner", "unit", "count_all")
        )
        rare = group_by_parent(
            make_struct_array(unit=unit, times=count), text_index.to_numpy(), len(texts)
        )
        return make_struct_array(n_units=n_units, log_prob=log_prob, rare=rare)

    unit_type = dict(model.seen.dtypes)["unit"]
    return apply_text_udf(
        score_batch,
        f"n_units bigint, log_prob double, rare array<struct<unit: {unit_type}, times: bigint>>",
    )


def score_documents(
    docs: DataFrame,
    models: Mapping[str, LanguageModel],
    max_broadcast_units: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """Replace ``text`` in ``docs`` with one score struct per named model, reading the text once for all models.

    Each struct holds the text's ``n_units``, how many of them occurred in training (``n_seen``), and its base-10
    ``log_prob``. A null or empty text is scored as just an end token, and long texts are not truncated. Each input
    row produces one output row regardless of its id, and empty input returns no rows. Other columns pass through
    unless their name collides with a model name.
    """
    passthrough_columns = docs.drop("text", *models).columns
    partial_sums = materialize(
        docs.select(
            *(
                quoted(name).alias(f"carried_{n}")
                for n, name in enumerate(passthrough_columns)
            ),
            *(
                _score_frequent_units(model, max_broadcast_units).alias(f"sums_{n}")
                for n, model in enumerate(models.values())
            ),
        ).withColumn("row", monotonically_increasing_id())
    )
    joined, scores = partial_sums, []
    for n, (name, model) in enumerate(models.items()):
        sums = col(f"sums_{n}")
        unit_count = col("times")
        rare_units = partial_sums.select("row", inline(sums["rare"]))
        rare_sums = (
            lookup(
                rare_units, model.price(rare_units.select("unit").distinct()), "unit"
            )
            .groupBy("row")
            .agg(
                F.sum(when(~col("is_seen"), unit_count)).alias(f"n_unseen_{n}"),
                F.sum(unit_count * col("log_prob")).alias(f"rest_{n}"),
            )
        )
        joined = joined.join(rare_sums, "row", "left")
        n_seen = sums["n_units"] - coalesce(f"n_unseen_{n}", lit(0))
        log_prob = sums["log_prob"] + coalesce(f"rest_{n}", lit(0.0))
        fields = (
            sums["n_units"].alias("n_units"),
            n_seen.alias("n_seen"),
            log_prob.alias("log_prob"),
        )
        scores.append(struct(*fields).alias(name))
    return joined.select(
        *(
            col(f"carried_{n}").alias(name)
            for n, name in enumerate(passthrough_columns)
        ),
        *scores,
    )
