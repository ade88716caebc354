"""Incremental secret scanning across every historical version of every file.

Each version's text is a *blob*, addressed by its SHA-256. A cache records which rule versions each blob was
scanned with and what they matched. A run scans only the (blob, rule version) pairs missing from the cache, appends
the results in a single write, and joins the findings back to all paths. The cache stores offsets, never the secrets
themselves, and is bucketed by blob digest, so lookups do not shuffle it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from basketweave.cluster import materialize, materialize_with_metrics
from basketweave.llm.batches import configure_arrow_batch_size
from basketweave.llm.columns import document_text
from basketweave.llm.content import content_digest, join_text_by_digest
from basketweave.llm.joins import left_join_lookup, materialize_for_join
from basketweave.llm.secret_rules import DEFAULT_RULES, Rule
from basketweave.sources.tables import Table

MATCHES_SCHEMA = "array<struct<rule: string, start: bigint, end: bigint>>"
FINDINGS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"


def _match_rules(rules: Sequence[Rule]) -> Column:
    """Return the matches in the ``text`` column for the rule versions listed in the ``rules`` column."""
    compiled = {
        rule.version: (re.compile(rule.pattern, re.ASCII), rule.group, rule.min_length)
        for rule in rules
    }

    def find_spans(text: str, version: str) -> list[tuple[str, int, int]]:
        pattern, group, min_length = compiled[version]
        return [
            (version, *match.span())
            for match in pattern.finditer(text)
            if len(match[group] or "") >= min_length
        ]

    def scan_batch(texts: pa.Array, pending_versions: pa.Array) -> pa.Array:
        rows = zip((text.as_py() for text in texts), pending_versions.to_pylist())
        matches = [
            [span for version in versions for span in find_spans(text, version)]
            for text, versions in rows
        ]
        return pa.array(
            matches,
            pa.list_(
                pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
            ),
        )

    return arrow_udf(scan_batch, MATCHES_SCHEMA)("text", "rules")


class BlobScanCache(Table):
    """Scan results, one row per blob and scan: ``digest``, the versions of the ``rules`` applied, and ``matches``."""

    KIND = "secret scans"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, bucket_by=["digest"])

    def unseen(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return ``digest, rules``: the distinct ``blobs`` that still need scanning and their pending rule versions."""
        required_versions = lit([rule.version for rule in rules])
        if not self.exists:
            return blobs.select("digest", required_versions.alias("rules"))
        scanned = (
            self.read_matching(blobs)
            .groupBy("digest")
            .agg(flatten(collect_list("rules")).alias("done"))
        )
        pending_versions = coalesce(
            array_except(required_versions, "done"), required_versions
        ).alias("rules")
        return (
            blobs.join(scanned, "digest", "left")
            .select("digest", pending_versions)
            .filter(size("rules") > 0)
        )

    def findings(self, blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        """Return ``digest, findings`` for ``blobs`` that match ``rules``, with findings sorted by start, then rule."""
        rule_position = array_position(
            lit([rule.version for rule in rules]), col("rule")
        ).cast("int")
        kind = get(lit([rule.kind for rule in rules]), rule_position - 1).alias("kind")
        sorted_matches = sort_array(
            collect_list(
                struct(
                    "start",
                    rule_position,
                    struct(kind, "start", "end").alias("finding"),
                )
            )
        )
        matches = (
            self.read_matching(blobs)
            .select("digest", inline("matches"))
            .filter(rule_position > 0)
        )
        return matches.groupBy("digest").agg(
            sorted_matches["finding"].alias("findings")
        )


def scan_for_secrets(
    file_versions: DataFrame,
    cache: BlobScanCache,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Scan ``file_versions`` for secrets, replacing each ``text`` with its ``digest`` and ``findings``.

    The other columns, such as a path and a commit, identify the text's location. They may be null or duplicated,
    and pass through unless their name collides with an output column. A finding is the ``kind, start, end`` of a
    full match, in code points with the end exclusive. Findings from different rules may overlap; ties on the start
    offset follow the order of ``rules``.

    A null text is treated as the empty blob, which has no findings. Long texts are not truncated. Each input row
    produces one output row, and empty input returns no rows. A run without cache misses reads the texts once and
    leaves the cache unchanged.
    """
    rules = list(dict.fromkeys(rules))
    if not rules:
        raise ValueError("there must be a rule to scan with")
    locations = materialize(
        file_versions.withColumn("digest", content_digest(document_text())).drop("text")
    )
    blobs = locations.select("digest").distinct()
    pending_blobs, metrics = materialize_with_metrics(
        cache.unseen(blobs, rules), n_blobs=count("*")
    )
    if metrics["n_blobs"] or not cache.exists:
        configure_arrow_batch_size(file_versions.sparkSession)
        texts = join_text_by_digest(pending_blobs, file_versions, document_text())
        cache.append(
            texts.select("digest", "rules", _match_rules(rules).alias("matches"))
        )
    with_findings = left_join_lookup(
        locations, col("digest"), materialize_for_join(cache.findings(blobs, rules))
    )
    return with_findings.withColumn(
        "findings", coalesce("findings", array().cast(FINDINGS_SCHEMA))
    )
