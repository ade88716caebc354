"""Column expressions for documents, and helpers for adding columns without name collisions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    split,
    struct,
    translate,
    xxhash64,
)

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_text() -> Column:
    """Return the document text as valid UTF-8, with null replaced by an empty string."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_lines() -> Column:
    """Split the text on line feeds. An empty text yields one empty line."""
    return split(document_text(), "\n")


def word_count() -> Column:
    """Count the words in the text, using ASCII whitespace as the delimiter."""
    return regexp_count(document_text(), lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> Column:
    """Return a compact, non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def uniform_draw(*cols: Column) -> Column:
    """Hash ``cols`` to a pseudo-random number in [0, 1) that is deterministic across reruns and retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` assigns the document to ``fold``. Returns null for a null id."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def quoted(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str = "_working") -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``df`` as a top-level column."""
    name = unique_column_name(df)
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
