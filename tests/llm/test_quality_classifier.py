from __future__ import annotations

import numpy as np
import pyarrow as pa

from basketweave.llm import queries
from basketweave.llm.quality_classifier import dual_coordinate_descent, indicators

REPORT = queries.quality_classifier


def test_features_are_indicators_of_tokens_shapes_and_bigrams():
    features = indicators(pa.array(["a b", "", "a b  a\nb", "a!!", "b a"])).to_pylist()
    assert list(map(len, features)) == [5, 0, 6, 6, 5]
    assert set(features[2]) == set(features[0]) | set(features[4])


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 2))
    labels = np.where(points @ [1, -2] + rng.normal(size=60) > 0.5, 1, -1)

    def objective(weights):
        margins = labels * (weights[..., :2] @ points.T + weights[..., 2:])
        return (weights**2).sum(axis=-1) / 2 + 0.5 * np.maximum(1 - margins, 0).sum(
            axis=-1
        )

    fitted_weights = dual_coordinate_descent(
        [(np.arange(2), point) for point in points], labels.tolist(), 2, cost=0.5
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 41)] * 3), axis=-1)
    assert objective(fitted_weights) <= 1.01 * objective(grid).min()
