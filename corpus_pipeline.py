"""A five-stage pipeline that builds a training mix from raw documents.

Each stage takes the session, the previous stage's output and the corpus folder. Its result is materialized as
Parquet in the shared folder, so losing an executor never requires recomputing more than one stage.

All stages but the last preserve the input columns and modify only ``text`` and ``n_chars``.
Null ids, null sources, duplicate rows, extra columns and empty tables are all supported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from basketweave.cluster import materialize
from basketweave.llm.columns import quoted
from basketweave.llm.decontamination import drop_contaminated
from basketweave.llm.line_dedup import dedup_lines
from basketweave.llm.mixing import cyclic_weights, mix_sources
from basketweave.llm.quality_rules import drop_low_quality
from basketweave.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from basketweave.llm.simhash import drop_near_duplicates

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive, including those with null or empty text."""
    return drop_low_quality(docs)


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by at least three documents and recompute ``n_chars`` where changed. Keeps all rows."""
    metadata = struct(*map(quoted, docs.drop("text").columns)).alias("details")
    deduped = dedup_lines(docs.select("doc_id", "text", metadata))
    columns = {name: col("details").getField(name) for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_dropped") > 0, n_chars).otherwise(
            columns["n_chars"]
        )
    return deduped.select(*(column.alias(name) for name, column in columns.items()))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table, even with different parameters."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights, returning one row per sampled ``copy``."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", strip_shared_lines),
    ("simhash_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
