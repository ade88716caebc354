"""Logistic regression, trained with MLlib and scored as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, lit, try_divide


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression weights, keyed by feature column name, and an intercept."""

    weights: dict[str, float]
    intercept: float = 0.0

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        margin = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-margin))


def fit_logistic(
    examples: DataFrame, features: Sequence[str], max_iterations: int = 20
) -> LogisticModel:
    """Fit a model on materialized ``examples`` with the ``features``, a boolean ``label`` and a positive ``weight``.

    If either class is missing, fall back to a model that ranks by the first feature alone.
    """
    if examples.select("label").distinct().count() < 2:
        return LogisticModel({features[0]: 1.0})
    feature_vector = array_to_vector(
        array(*(col(name).cast("double") for name in features))
    )
    train_df = examples.select(
        feature_vector.alias("features"), col("label").cast("double"), "weight"
    )
    model = LogisticRegression(
        weightCol="weight", maxIter=max_iterations, regParam=1e-6, tol=1e-4
    ).fit(train_df)
    return LogisticModel(
        dict(zip(features, map(float, model.coefficients), strict=True)),
        model.intercept,
    )


def area_under_roc(df: DataFrame, score: Column, label: str) -> float | None:
    """Compute ROC AUC, giving tied scores half credit. Return None if either class is missing.

    Rows are aggregated to one per distinct score, so ``score`` should be a count or rounded to a few decimals.
    """
    counts_by_score = df.groupBy(score.alias("score")).agg(
        count_if(label).alias("yes"), count_if(~col(label)).alias("no")
    )
    negatives_below = F.sum("no").over(Window.orderBy("score")) - col("no") / 2
    concordant_pairs = counts_by_score.withColumn("wins", col("yes") * negatives_below)
    return concordant_pairs.agg(
        try_divide(F.sum("wins"), F.sum("yes").cast("double") * F.sum("no"))
    ).first()[0]
