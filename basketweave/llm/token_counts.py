"""Cached token counting, so that each distinct text is encoded only once per tokenizer.

The cache is keyed by the digest of the normalised content and the digest of the tokenizer. A run joins its
digests to the stored counts, encodes only the distinct cache misses, and appends them in a single write. The cache
is bucketed by content digest, so lookups do not shuffle it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from importlib import metadata
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, octet_length

from basketweave.cluster import materialize, materialize_with_metrics
from basketweave.llm.batches import configure_arrow_batch_size
from basketweave.llm.columns import document_text
from basketweave.llm.content import content_digest, join_text_by_digest
from basketweave.llm.joins import left_join_lookup
from basketweave.sources.tables import Table

LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
MAX_TOKENIZER_BYTES = 128 << 20
# Maximum entry count and piece length for the per-task piece cache, which keep it under 100 MB.
REMEMBERED_PIECES = 400_000
LONGEST_REMEMBERED = 32
# Positions where byte-level pre-tokenization always splits: a space after a visible character, and a full stop or
# comma after a letter. No token spans these boundaries.
PIECE_BOUNDARY_PATTERN = re.compile(r"(?=[ .,])(?:(?<=[A-Za-z])|(?= )(?<=[^\s\u180e]))")


def _has_additive_counts(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return whether a text's token count equals the sum over its pieces when split on ``PIECE_BOUNDARY_PATTERN``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            t.lstrip
            or t.rstrip
            or t.single_word
            or PIECE_BOUNDARY_PATTERN.search(t.content)
            for t in added_tokens
        )
    )


class _PieceCountCache(dict):
    """Memoized token counts per piece. Common pieces appear early, so the cache fills once and never evicts."""

    def __init__(self, count: Callable[[str], int]) -> None:
        self.count = count

    def __missing__(self, piece: str) -> int:
        n_tokens = self.count(piece)
        if len(self) < REMEMBERED_PIECES and len(piece) <= LONGEST_REMEMBERED:
            self[piece] = n_tokens
        return n_tokens


def load_counter(library: str, definition: bytes) -> Callable[[str], int]:
    """Return a function that counts a text's tokens, without added special tokens, truncation or padding."""
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False))

    if not _has_additive_counts(tokenizer):
        return count
    piece_cache = _PieceCountCache(count)
    return lambda text: sum(
        map(piece_cache.__getitem__, PIECE_BOUNDARY_PATTERN.split(text))
    )


class TokenizerFile:
    """A ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file on the driver.

    A relative ``path`` is resolved against ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    ``version`` is a digest of the file and the library version, so changing either invalidates cached counts.
    """

    def __init__(self, path: str, folder: str | None = None) -> None:
        file = Path(folder or os.environ.get("TOKENIZER_DIR", ""), path)
        if (
            file.suffix not in LIBRARY_BY_EXTENSION
            or file.stat().st_size > MAX_TOKENIZER_BYTES
        ):
            raise ValueError(
                f"{file} is not a {' or '.join(LIBRARY_BY_EXTENSION)} file of at most {MAX_TOKENIZER_BYTES} bytes"
            )
        self.library = LIBRARY_BY_EXTENSION[file.suffix]
        self.definition = file.read_bytes()
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        self.version = hashlib.sha256(
            library_version.encode() + self.definition
        ).hexdigest()

    def n_tokens(self, spark: SparkSession, text: Column) -> Column:
        """Return the token count of ``text``, which must not be null."""
        configure_arrow_batch_size(spark)
        broadcast_tokenizer = spark.sparkContext.broadcast(
            (self.library, self.definition)
        )

        def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count = load_counter(*broadcast_tokenizer.value)
            for texts in batches:
                yield pa.array([count(text.as_py()) for text in texts], pa.int64())

        return arrow_udf(count_batches, "bigint")(text)


class TokenCache(Table):
    """Cached ``n_tokens``, with one row per content ``digest`` and ``tokenizer`` version."""

    KIND = "token counts"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, bucket_by=["digest"])

    def hits(self, digests: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
        """Return ``digest, n_tokens`` for the ``digests`` that are cached for ``tokenizer``."""
        return (
            self.read_matching(digests)
            .filter(col("tokenizer") == tokenizer.version)
            .select("digest", "n_tokens")
        )

    def misses(self, digests: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
        """Return the ``digests`` that are not cached for ``tokenizer``."""
        return (
            digests.join(self.hits(digests, tokenizer), "digest", "left_anti")
            if self.exists
            else digests
        )


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache: TokenCache,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Replace each ``text`` in ``docs`` with its ``digest``, ``n_bytes`` and ``n_tokens``.

    The content is the text as valid UTF-8 (empty if null) after the optional ``normalise`` step, such as normalising
    line endings. The same content is hashed and encoded, so a cached count is always exact. Special tokens in a text
    follow the library's default handling, and long texts are not truncated.

    Each input row produces one output row regardless of its id, and empty input returns no rows. Other columns pass
    through unless their name collides with an output column. A run without cache misses reads the texts once and
    leaves the cache unchanged.
    """
    content = normalise(document_text()) if normalise else document_text()
    content_columns = {
        "digest": content_digest(content),
        "n_bytes": octet_length(content).cast("long"),
    }
    hashed_docs = materialize(docs.withColumns(content_columns).drop("text"))
    digests = hashed_docs.select("digest").distinct()
    misses, metrics = materialize_with_metrics(
        cache.misses(digests, tokenizer), n_misses=F.count("*")
    )
    if metrics["n_misses"] or not cache.exists:
        n_tokens = tokenizer.n_tokens(docs.sparkSession, col("text")).alias("n_tokens")
        version = lit(tokenizer.version).alias("tokenizer")
        cache.append(
            join_text_by_digest(misses, docs, content).select(
                "digest", version, n_tokens
            )
        )
    return left_join_lookup(
        hashed_docs, col("digest"), materialize(cache.hits(digests, tokenizer))
    )
