"""Weighting schemes that define how much a basket contributes to a pair count."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    raise_error,
    try_multiply,
    try_sum,
)

# The pairs weighting counts ordered pairs of positions, so each unordered pair is counted twice.
POSITION_PAIR_WEIGHT = 2


class Weighting(StrEnum):
    """For items ``a < b`` that occur ``m_a`` and ``m_b`` times in a basket, the basket contributes:

    * ``PAIRS``: ``2 * m_a * m_b``, the number of ordered pairs of their positions.
    * ``STRIPES``: ``m_b``; item ``a`` is counted once and item ``b`` once per occurrence.
    * ``BASKETS``: 1, so the total is the number of baskets containing both items.
    """

    PAIRS = "pairs"
    STRIPES = "stripes"
    BASKETS = "baskets"

    @property
    def unit(self) -> int:
        """The weight of a basket that contains each of the two items exactly once."""
        return POSITION_PAIR_WEIGHT if self is Weighting.PAIRS else 1

    def weight(self) -> Column:
        """Return the per-row weight from the ``m_a`` and ``m_b`` columns. ``BASKETS`` requires neither."""
        if self is Weighting.BASKETS:
            return lit(1).cast("long")
        if self is Weighting.STRIPES:
            return col("m_b")
        return _raise_on_overflow(
            try_multiply(try_multiply("m_a", "m_b"), lit(POSITION_PAIR_WEIGHT))
        )

    def total(self) -> Column:
        """Return the aggregate expression that sums ``weight``."""
        return count("*") if self is Weighting.BASKETS else checked_sum(self.weight())


def checked_sum(values: Column | str) -> Column:
    """Sum non-null 64-bit values, raising an error on overflow regardless of ANSI mode."""
    return _raise_on_overflow(try_sum(values))


def _raise_on_overflow(result: Column) -> Column:
    return coalesce(result, raise_error(lit("a count overflows 64 bits")))
