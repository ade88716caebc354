from __future__ import annotations

import pytest

from basketweave.functions.items import distinct_items, item_frequencies


@pytest.mark.parametrize(
    ("kind", "low", "high"), [("string", "a", "b"), ("bigint", 2, 10)]
)
def test_distinct_items_and_frequencies_preserve_element_type(spark, kind, low, high):
    values_sql = (
        f"VALUES (array({high!r}, NULL, {low!r}, {high!r})), (NULL) AS lists(items)"
    )
    df = spark.sql(f"SELECT cast(items AS array<{kind}>) AS items FROM {values_sql}")
    result = df.select(
        distinct_items().alias("different"), item_frequencies().alias("tallied")
    )
    populated_row, null_row = result.collect()
    assert result.dtypes[0] == ("different", f"array<{kind}>")
    assert (populated_row.different, populated_row.tallied, null_row.different) == (
        [high, low],
        [(low, 1), (high, 2)],
        [],
    )
