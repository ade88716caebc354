"""Predict an item's category from the categories of co-purchased items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    desc,
    lit,
    struct,
)

from basketweave.cluster import materialize, materialize_with_metrics
from basketweave.functions.nulls import all_not_null
from basketweave.learning.reports import write_report
from basketweave.operators.baskets import item_support
from basketweave.operators.counts import count_together
from basketweave.operators.pairs import symmetrize_pairs
from basketweave.operators.skew import lookup


def _leave_one_out_mode(products: DataFrame) -> Column:
    """Return the most frequent ``category`` with the current row left out. It is always one of the overall top two."""
    category_counts = (
        products.filter(all_not_null("category")).groupBy("category").count()
    )
    candidates = [
        struct(
            (col("category").eqNullSafe(name).cast("long") - count).alias("deficit"),
            lit(name).alias("name"),
        )
        for name, count in category_counts.orderBy(desc("count"), "category").take(2)
    ]
    return (
        array_min(array(*candidates))["name"]
        if candidates
        else lit(None).cast("string")
    )


def predict_categories(
    baskets: DataFrame, products: DataFrame, folder: str, min_support: int = 5
) -> DataFrame:
    """Return ``item, category, predicted, confidence`` for each product in at least ``min_support`` baskets.

    Implements the weighted-vote relational neighbor classifier (Macskassy and Provost, 2003). Each neighbor votes
    for its own category, weighted by its squared cosine similarity to the item so that best sellers do not dominate.
    ``confidence`` is the winning category's vote share. An item never votes for itself, so a high-confidence
    mismatch suggests a mislabelled item, and the accuracy reported in ``folder`` is a held-out estimate.
    """
    sold_products = materialize(
        item_support(baskets).join(products.select("item", "category"), "item")
    )
    neighbor_labels = sold_products.filter(all_not_null("category")).toDF(
        "neighbor", "support", "predicted"
    )
    # The item's own support scales all of its votes equally, so it is omitted.
    weight = col("cnt") * (col("cnt") / col("support"))
    labelled_pairs = lookup(
        symmetrize_pairs(count_together(baskets)), neighbor_labels, "neighbor"
    )
    votes = labelled_pairs.groupBy("item", "predicted").agg(
        F.sum(weight).alias("votes")
    )
    top_category = F.min(struct(-F.round("votes", 9), "predicted"))["predicted"]
    vote_share = F.max("votes") / F.sum("votes")
    vote_results = votes.groupBy("item").agg(
        top_category.alias("predicted"), vote_share.alias("confidence")
    )

    predictions, metrics = materialize_with_metrics(
        sold_products.filter(col("support") >= min_support)
        .join(vote_results, "item", "left")
        .select(
            "item",
            "category",
            coalesce("predicted", _leave_one_out_mode(products)).alias("predicted"),
            coalesce("confidence", lit(0.0)).alias("confidence"),
        ),
        accuracy=avg((col("predicted") == col("category")).cast("double")),
    )
    category_counts = (
        predictions.filter(all_not_null("category")).groupBy("category").count()
    )
    baseline_accuracy = category_counts.agg(F.max("count") / F.sum("count")).first()[0]
    write_report(
        baskets.sparkSession,
        folder,
        accuracy=metrics["accuracy"],
        commonest_category_accuracy=baseline_accuracy,
    )
    return predictions
