"""Content addressing for texts, so that expensive work runs once per distinct text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, unhex

from basketweave.llm.joins import likely_members


def content_digest(content: Column) -> Column:
    """Return the SHA-256 digest of a text as 32 bytes."""
    return unhex(sha2(content, 256))


def join_text_by_digest(
    digests: DataFrame, docs: DataFrame, content: Column
) -> DataFrame:
    """Join each row of ``digests`` to its ``text``, computed from ``docs`` by the ``content`` expression.

    ``digests`` must be materialized and have one row per ``digest``. Texts are Bloom-filtered and deduplicated
    map-side, so a small increment shuffles little data and a text with millions of copies is not a hot key.
    """
    texts = docs.select(content.alias("text")).withColumn(
        "digest", content_digest(col("text"))
    )
    return (
        likely_members(texts, digests, "digest")
        .dropDuplicates(["digest"])
        .join(digests, "digest")
    )
