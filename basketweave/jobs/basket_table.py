"""Jobs that create and append to basket tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basketweave.functions.items import non_null_items
from basketweave.operators.baskets import to_baskets
from basketweave.sources.tables import Table
from basketweave.sources.versions import SideOutputs
from basketweave.sources.warehouse import require_columns

ID_TYPES = ("bigint", "int", "string")
REJECTED_OUTPUT = "rejected"


def create_basket_table(
    baskets: DataFrame, table_path: str, side_outputs: SideOutputs | None = None
) -> Table:
    """Write baskets to a new table with a string ``basket_id`` and an array of non-null ``items``."""
    table = Table(baskets.sparkSession, table_path)
    table.create(
        baskets.select(
            col("basket_id").cast("string"), non_null_items().alias("items")
        ),
        side_outputs,
    )
    return table


def validate_order_lines(
    order_lines: DataFrame, basket_col: str, item_col: str, entry_col: str | None
) -> None:
    """Raise an error if an ID or item column is missing or has an unexpected type."""
    id_column_types = {name: ID_TYPES for name in (basket_col, entry_col) if name}
    require_columns(order_lines, {**id_column_types, item_col: ("string",)})


def ingest_baskets(
    order_lines: DataFrame,
    table_path: str,
    basket_col: str = "order_id",
    item_col: str = "item",
    entry_col: str | None = "entry_id",
) -> Table:
    """Load order lines into a new basket table, one basket per order. Fails if the table exists.

    Lines are deduplicated by ``entry_col``. Lines with a null order ID or item go to the ``rejected`` side output.
    """
    validate_order_lines(order_lines, basket_col, item_col, entry_col)
    rejected_df = order_lines.filter(col(basket_col).isNull() | col(item_col).isNull())
    side_outputs = {
        REJECTED_OUTPUT: rejected_df.distinct() if entry_col else rejected_df
    }
    return create_basket_table(
        to_baskets(order_lines, basket_col, item_col, entry_col),
        table_path,
        side_outputs,
    )


def append_baskets(baskets: DataFrame, table_path: str) -> Table:
    """Append a whole batch to an existing basket table with the same columns, without merging or deduplicating."""
    table = Table(baskets.sparkSession, table_path)
    table.require_exists()
    table.append(baskets)
    return table
