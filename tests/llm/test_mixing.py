from __future__ import annotations
from fractions import Fraction
from math import ceil, floor

import pytest

from basketweave.llm import queries
from basketweave.llm.mixing import fixed_weights

REPORT = queries.source_mixing


def brute_force_targets(sizes):
    weights = {
        name: 1 + n % 3
        for n, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    targets = {}
    while weights:
        budget_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            name
            for name in weights
            if budget_per_weight * weights[name] > 3 * sizes[name]
        ]
        for name in capped_sources or list(weights):
            targets[name] = min(budget_per_weight * weights.pop(name), 3 * sizes[name])
    return targets


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        fixed_weights({"a": -1})
