"""A count-min sketch of item pairs (Cormode and Muthukrishnan, 2005), stored as a ``cell, cnt`` table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, lit, pmod, xxhash64

from basketweave.operators.counts import PAIR_KEY
from basketweave.operators.pairs import item_pairs


@dataclass(frozen=True)
class PairSketch:
    """Count-min sketch dimensions. A summary has at most ``depth * width`` rows, regardless of the number of pairs.

    The sketch never underestimates. It overestimates by more than a fraction ``e`` of the total count with
    probability at most ``(e * width) ** -depth``: under 0.7% for ``e = 1e-5`` with the default dimensions.
    """

    width: int = 2**19
    depth: int = 3

    def summarize(self, baskets: DataFrame) -> DataFrame:
        """Build a sketch summary of the number of baskets containing each pair."""
        cells = item_pairs(baskets.select("items")).select(self._cells())
        return cells.groupBy("cell").agg(count("*").alias("cnt"))

    @staticmethod
    def merge(*summaries: DataFrame) -> DataFrame:
        """Merge summaries by summing their counters. All must have the same width and depth."""
        return (
            reduce(DataFrame.unionByName, summaries)
            .groupBy("cell")
            .agg(F.sum("cnt").alias("cnt"))
        )

    def estimate(self, summary: DataFrame, pairs: DataFrame) -> DataFrame:
        """Return ``item_a, item_b, est_cnt`` for each distinct pair in ``pairs``."""
        pair_cells = pairs.select(*PAIR_KEY).distinct().select(*PAIR_KEY, self._cells())
        counters = pair_cells.join(summary.hint("shuffle_hash"), "cell", "left")
        return counters.groupBy(*PAIR_KEY).agg(
            F.min(coalesce("cnt", lit(0))).alias("est_cnt")
        )

    def _cells(self) -> Column:
        buckets = (
            pmod(xxhash64(lit(row), *PAIR_KEY), lit(self.width))
            for row in range(self.depth)
        )
        cells = [row * self.width + bucket for row, bucket in enumerate(buckets)]
        return explode(array(*cells)).alias("cell")
