"""Predict which item pairs will be purchased together again."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    floor,
    lit,
    percentile_approx,
    size,
    unix_seconds,
    when,
)

from basketweave.cluster import materialize
from basketweave.functions.nulls import all_not_null
from basketweave.learning.logistic import area_under_roc, fit_logistic
from basketweave.learning.reports import write_report
from basketweave.operators.baskets import item_support
from basketweave.operators.counts import PAIR_KEY
from basketweave.operators.measures import with_both_items
from basketweave.operators.pairs import item_pairs
from basketweave.sources import folders

FEATURES = {
    "log_count": "ln(cnt)",
    "log_closeness": "ln(closeness)",
    "log_rarer_support": "ln(least(n_a, n_b))",
    "log_commoner_support": "ln(greatest(n_a, n_b))",
    "root_cosine": "sqrt(cnt / sqrt(double(n_a) * n_b))",
}
# Fraction of past baskets used to compute training features; the remainder provides the labels.
FEATURE_PERIOD_FRACTION = 2 / 3


def build_pair_features(baskets: DataFrame, is_past: Column) -> DataFrame:
    """Compute ``past_cnt``, the ``FEATURES`` and the ``recurs`` label for each pair in the past baskets.

    ``recurs`` is true if the pair also appears in a basket outside that period. Closeness weights each basket by
    1 / size, since co-occurrence in a wholesale order says little about two items.
    """
    past = col("past")
    flagged_baskets = baskets.select(
        is_past.alias("past"), size("items").alias("size"), "items"
    )
    pairs = (
        item_pairs(flagged_baskets)
        .groupBy(*PAIR_KEY)
        .agg(
            count_if(past).alias("cnt"),
            F.sum(when(past, 1 / col("size"))).alias("closeness"),
            bool_or(~past).alias("recurs"),
        )
    )
    supports = materialize(
        item_support(flagged_baskets.filter(past)).withColumnRenamed("support", "n")
    )
    return with_both_items(pairs.filter(col("cnt") > 0), supports).select(
        *PAIR_KEY,
        col("cnt").alias("past_cnt"),
        "recurs",
        *(
            expr(formula).cast("float").alias(name)
            for name, formula in FEATURES.items()
        ),
    )


def predict_recurrence(baskets: DataFrame, cutoff: datetime, folder: str) -> DataFrame:
    """Return ``item_a, item_b, past_cnt, recurs, probability`` for every pair purchased before ``cutoff``.

    The model is trained on a temporal split of the baskets before ``cutoff``, so no later data leaks into training.
    It is saved to ``folder``, along with its ROC AUC and that of the raw count baseline.
    """
    spark = baskets.sparkSession
    order_time = unix_seconds("ordered_at").alias("moment")
    past_baskets = baskets.filter(col("ordered_at") < cutoff)
    split_time = past_baskets.agg(
        percentile_approx(order_time, FEATURE_PERIOD_FRACTION)
    ).first()[0]
    train_features = build_pair_features(past_baskets, order_time <= lit(split_time))
    examples = train_features.select(
        *FEATURES, col("recurs").alias("label"), lit(1.0).alias("weight")
    )
    model = fit_logistic(materialize(examples), list(FEATURES))
    folders.write_json(spark, f"{folder}/model.json", asdict(model))

    features = build_pair_features(
        baskets.filter(all_not_null("ordered_at")), col("ordered_at") < cutoff
    )
    scored = materialize(
        features.select(
            *PAIR_KEY, "past_cnt", "recurs", model.probability().alias("probability")
        )
    )
    write_report(
        spark,
        folder,
        model_auc=area_under_roc(scored, floor(col("probability") * 10_000), "recurs"),
        count_auc=area_under_roc(scored, col("past_cnt"), "recurs"),
    )
    return scored
