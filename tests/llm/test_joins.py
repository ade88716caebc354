from __future__ import annotations

from pyspark.sql.functions import col, explode, lit, unhex

from basketweave.llm import joins
from basketweave.llm.quality_rules import evaluate_quality
from tests.helpers import configured, physical_plan, collect_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates = joins.likely_members(spark.range(200_000), spark.range(100_000), "id")
    assert (
        candidates.filter("id < 100000").count() == 100_000
        and candidates.count() < 100_100
    )


def test_lookup_is_broadcast_only_within_size_limit_and_results_match(
    spark, monkeypatch
):
    lookup_df = spark.range(2).select("id", lit("fact").alias("note"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_df = joins.left_join_lookup(
            spark.range(3), col("id"), joins.materialize_for_join(lookup_df)
        )
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
        shuffled_df = joins.left_join_lookup(
            spark.range(3), col("id"), joins.materialize_for_join(lookup_df)
        )
        assert "Broadcast" in physical_plan(
            broadcast_df
        ) and "Broadcast" not in physical_plan(shuffled_df)
    assert (
        collect_rows(broadcast_df)
        == collect_rows(shuffled_df)
        == [(0, "fact"), (1, "fact"), (2, None)]
    )


def test_top_by_weight_respects_limit_and_keeps_or_drops_ties_together(spark):
    df = spark.range(1).select(explode(lit([100, 50, 7, 7, 7, 1])).alias("n"))
    top_by_limit = {
        limit: sorted(joins.collect_top_by_weight(df, "n", limit)["n"].to_pylist())
        for limit in (0, 4, 5)
    }
    assert top_by_limit == {0: [], 4: [50, 100], 5: [7, 7, 7, 50, 100]}


def test_invalid_utf8_bytes_are_read_as_replacement_characters(spark):
    # This text is deliberately corrupted.
    docs = spark.range(1).select(unhex(lit("61FF2062")).cast("string").alias("text"))
    assert collect_rows(evaluate_quality(docs).select("n_words", "word_chars")) == [
        (2, 3)
    ]
