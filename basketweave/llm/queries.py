"""Predefined reports on a corpus directory containing ``documents``, ``labels`` and ``benchmark`` Parquet tables.

Each report applies one operator to all documents and returns one row per document. Reports that train a model hold
out one fold of the documents and flag it, so that the model can be evaluated from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from basketweave.cluster import new_scratch_path
from basketweave.llm.columns import in_fold, document_text
from basketweave.llm.decontamination import flag_contamination
from basketweave.llm.language_id import identify_languages, train_identifier
from basketweave.llm.line_dedup import dedup_lines
from basketweave.llm.mixing import cyclic_weights, mix_sources
from basketweave.llm.ppm import bits_per_byte, train_ppm
from basketweave.llm.quality_classifier import score_quality, train_quality_model
from basketweave.llm.quality_rules import evaluate_quality
from basketweave.llm.scoring import score_documents
from basketweave.llm.secret_rules import BASE_RULES
from basketweave.llm.secret_scan import BlobScanCache, scan_for_secrets
from basketweave.llm.simhash import near_duplicate_groups
from basketweave.llm.token_counts import TokenCache, TokenizerFile, count_tokens
from basketweave.llm.unigrams import train_unigrams
from basketweave.sources.warehouse import table_path

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE_NAME = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from the corpus directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate lines dropped from each document and the digest of the remaining text."""
    deduplicated = dedup_lines(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(document_text(), 256).alias("kept_sha256"),
    )


LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT row_no, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
keyed AS (
    SELECT *, coalesce(doc_id::HUGEINT, -9223372036854775808) AS holder,
        translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
judged AS (
    SELECT *, length(line_key) >= 20 AND count(DISTINCT holder) OVER same >= 3
        AND holder < max(holder) OVER same AS goes
    FROM keyed WINDOW same AS (PARTITION BY line_key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id"""


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on the labels of four of five folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's log10 probability under a byte model and a word model, trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    held_out = in_fold(7, 2)
    unigrams, n_train_tokens = train_unigrams(docs.filter(~held_out))
    return score_documents(
        docs, {"words": unigrams, "bytes": train_ppm(docs.filter(~held_out))}
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("words.n_units").alias("n_tokens"),
        col("words.n_seen").alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        col("words.log_prob").alias("base_score"),
        col("bytes.log_prob").alias("score"),
        bits_per_byte(col("bytes")).alias("bits_per_byte"),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's length and repetition metrics, and whether it passes the quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_corpus_table(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "repeated_fraction",
        "longest_repeat",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a mix the same size as the corpus."""
    mix = mix_sources(
        read_corpus_table(spark, data_dir),
        cyclic_weights(SOURCE_WEIGHTS),
        keep_unused=True,
    )
    last_copies = mix.filter(col("copy") == col("n_copies"))
    return last_copies.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copy")).alias("taken"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different numbers, names and units."""
    flagged = flag_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id", "contaminated", "n_items", "n_leaked_tokens", "reparameterised"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag unreliable predictions, training on three of four folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(4, 2)
    return identify_languages(docs, train_identifier(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest_language").alias("lang_pred"),
        col("confidence").alias("score"),
        "cross_entropy",
        "rejected",
    )


def _format_findings(findings: Column) -> Column:
    return array_join(
        transform(findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])),
        ",",
    )


def _filter_findings_by_kind(*kinds: str) -> Column:
    return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))


def secret_scans(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Locate the secrets in each document. Without an existing cache at ``ledger_path``, every text is scanned."""
    cache = BlobScanCache(spark, ledger_path or new_scratch_path(spark, "blob-ledger"))
    kinds = [rule.kind for rule in BASE_RULES]
    return scan_for_secrets(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), cache
    ).select(
        "doc_id",
        *(
            size(_filter_findings_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(_format_findings(_filter_findings_by_kind(*kinds)), 256).alias(
            "base_sha256"
        ),
        _format_findings(col("findings")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_path: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. Without an existing cache at ``cache_path``, every text is a miss."""
    cache = TokenCache(spark, cache_path or new_scratch_path(spark, "token-cache"))
    counts = count_tokens(
        read_corpus_table(spark, data_dir).select("doc_id", "text"),
        TokenizerFile(TOKENIZER_FILE_NAME),
        cache,
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
