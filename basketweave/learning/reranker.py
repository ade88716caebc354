"""Rerank each item's neighbors with a model trained on shoppers' picks."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    stack,
    when,
)

from basketweave.cluster import materialize
from basketweave.learning.logistic import fit_logistic
from basketweave.learning.reports import write_report
from basketweave.operators.baskets import item_support
from basketweave.operators.counts import PAIR_KEY, count_together
from basketweave.operators.estimates import uniform_draw
from basketweave.operators.evaluation import get_distinct_picks
from basketweave.operators.measures import jaccard, with_both_items
from basketweave.operators.pairs import canonical_pairs
from basketweave.operators.recommend import (
    LIST_LENGTH,
    top_k_neighbors,
    recommend_batch,
)
from basketweave.operators.skew import lookup
from basketweave.sources import folders

HOLDOUT_FRACTION = 0.2
# Columns that a pair has for each of its items, suffixed with _a and _b.
PER_ITEM_COLUMNS = ("item", "n", "active", "n_asked", "n_taken")


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions for an item (``_a``) and a candidate neighbor (``_b``)."""
    features = {
        "log_count": log("cnt"),
        "log_item_support": log("n_a"),
        "log_partner_support": log("n_b"),
        "jaccard": jaccard(),
        "same_category": col("same_category").cast("double"),
        "same_brand": col("same_brand").cast("double"),
        "partner_on_sale": col("active_b").cast("double"),
        "price_gap": col("price_gap"),
    }
    return {
        name: coalesce(feature, lit(0.0)).cast("float")
        for name, feature in features.items()
    }


def enrich_pairs(
    counts: DataFrame, supports: DataFrame, products: DataFrame, picks: DataFrame
) -> DataFrame:
    """Return one row per pair, with the columns needed to derive features and labels in both directions.

    Pairs far outnumber items and picks, so they are shuffled only to join their two items, and are never sorted.
    """
    attributes = products.select(
        "item", "category", "brand", "active", log("unit_price").alias("log_price")
    )
    request_counts = picks.groupBy("item").agg(count("*").alias("n_asked"))
    item_counts = supports.withColumnRenamed("support", "n")
    items = materialize(
        item_counts.join(attributes, "item", "left").join(
            request_counts, "item", "left"
        )
    )
    pick_counts = (
        canonical_pairs(picks, "item", "neighbor")
        .groupBy(*PAIR_KEY)
        .agg(
            count_if(~col("swapped")).alias("n_taken_a"),
            count_if("swapped").alias("n_taken_b"),
        )
    )
    return with_both_items(
        counts.join(pick_counts.hint("shuffle_hash"), PAIR_KEY, "left"), items
    ).select(
        *(f"{name}_{side}" for name in PER_ITEM_COLUMNS for side in "ab"),
        "cnt",
        *(
            (col(f"{name}_a") == col(f"{name}_b")).alias(f"same_{name}")
            for name in ("category", "brand")
        ),
        F.abs(col("log_price_a") - col("log_price_b")).cast("float").alias("price_gap"),
    )


def build_candidates(pairs: DataFrame) -> DataFrame:
    """Expand ``enrich_pairs`` output to both directions, as ``item, neighbor, cnt, n_asked, n_taken`` and features."""
    directed_cols = {
        f"{name}_{side}": when(col("is_turned"), col(f"{name}_{other}")).otherwise(
            col(f"{name}_{side}")
        )
        for name in PER_ITEM_COLUMNS
        for side, other in ("ab", "ba")
    }
    return (
        pairs.withColumn("is_turned", explode(lit([False, True])))
        .withColumns(directed_cols)
        .select(
            col("item_a").alias("item"),
            col("item_b").alias("neighbor"),
            "cnt",
            col("n_asked_a").alias("n_asked"),
            coalesce("n_taken_a", lit(0)).alias("n_taken"),
            *(feature.alias(name) for name, feature in _feature_columns().items()),
        )
    )


def _build_training_examples(candidates: DataFrame) -> DataFrame:
    """Build positive and negative examples for requested items, weighted by times picked and times not picked."""
    n_asked = col("n_asked")
    n_taken = col("n_taken")
    outcomes = stack(lit(2), lit(True), n_taken, lit(False), n_asked - n_taken)
    requested = candidates.filter(n_asked.isNotNull())
    return requested.select(
        *_feature_columns(), outcomes.alias("label", "weight")
    ).filter(col("weight") > 0)


def _mean_reciprocal_rank(recommendations: DataFrame, picks: DataFrame) -> float | None:
    ranked_picks = lookup(picks, recommendations, ["item", "neighbor"], "left")
    return ranked_picks.agg(avg(coalesce(1 / col("rank"), lit(0.0)))).first()[0]


def rerank_advice(
    requests: DataFrame,
    baskets: DataFrame,
    products: DataFrame,
    folder: str,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return ``item, rank, neighbor, cnt, score`` for each item's top ``k`` neighbors by pick probability.

    Every neighbor is scored, so one with a low count can still reach the top ``k``. The model is saved to
    ``folder``, along with its mean reciprocal rank on the holdout picks and that of the raw count baseline.
    """
    spark = baskets.sparkSession
    picks = get_distinct_picks(requests).withColumnRenamed("picked_item", "neighbor")
    is_holdout = uniform_draw("request_id") < HOLDOUT_FRACTION
    train_picks = picks.filter(~is_holdout)
    pairs = materialize(
        enrich_pairs(
            count_together(baskets), item_support(baskets), products, train_picks
        )
    )
    candidates = build_candidates(pairs)

    model = fit_logistic(_build_training_examples(candidates), list(_feature_columns()))
    folders.write_json(spark, f"{folder}/model.json", asdict(model))
    scored = candidates.select(
        "item", "neighbor", "cnt", model.probability().alias("score")
    )
    recommendations = materialize(top_k_neighbors(scored, "score", k))

    holdout_picks = picks.filter(is_holdout)
    write_report(
        spark,
        folder,
        model_reciprocal_rank=_mean_reciprocal_rank(recommendations, holdout_picks),
        count_reciprocal_rank=_mean_reciprocal_rank(
            recommend_batch(pairs, holdout_picks, k), holdout_picks
        ),
    )
    return recommendations
