"""Helpers that prevent repeated evaluation of expensive expressions.

The optimizer inlines a derived column's expression into every filter and lambda that references it. That is
harmless for arithmetic, but it re-evaluates a regular expression per predicate and a sort per array element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for use in a ``select`` so that downstream filters reuse the result instead of recomputing it."""
    return explode(array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` and its lambdas reference it."""
    return transform(array(value), func)[0]
