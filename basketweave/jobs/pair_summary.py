"""A persisted, fixed-size sketch that estimates how often two items were bought together."""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from basketweave.operators.pair_sketch import PairSketch
from basketweave.sources.tables import Table


class PairSummary(Table):
    """A table of per-batch ``PairSketch`` summaries, merged on read. The first batch fixes the sketch dimensions."""

    KIND = "pair summaries"

    def __init__(self, spark: SparkSession, path: str, **shape: int) -> None:
        super().__init__(spark, path)
        self.sketch = PairSketch(**{**self.properties.get("shape", {}), **shape})
        if self.exists and asdict(self.sketch) != self.properties["shape"]:
            raise ValueError(f"{path} has the shape {self.properties['shape']}")

    def add(self, baskets: DataFrame, **properties: Any) -> None:
        """Append the sketch of a batch of baskets to the table."""
        self.append(
            self.sketch.summarize(baskets), shape=asdict(self.sketch), **properties
        )

    def estimate(self, pairs: DataFrame) -> DataFrame:
        """Return ``item_a, item_b, est_cnt`` for each distinct pair. Estimates are never below the true count."""
        return self.sketch.estimate(self.read(), pairs)

    def _resolve(self, df: DataFrame) -> DataFrame:
        return self.sketch.merge(df)
