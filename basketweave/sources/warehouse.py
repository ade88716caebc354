"""Read warehouse tables, each stored in the data directory as a file or folder named ``NAME.parquet``."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

# The columns that the library reads from each table.
SCHEMAS = {
    "advice_requests": "request_id bigint, shopper_id bigint, item string, picked_item string, "
    "requested_at timestamp, received_at timestamp",
    "basket_changes": "change_id bigint, basket_id bigint, change_kind string, changed_at timestamp, "
    "received_at timestamp, items array<string>",
    "basket_lines": "line_id bigint, file_name string, line_no bigint, landed_at timestamp, line_text string",
    "baskets": "basket_id bigint, shopper_id bigint, store_id bigint, ordered_at timestamp, "
    "received_at timestamp, items array<string>",
    "count_lines": "line_id bigint, folder string, file_name string, line_no bigint, line_text string",
    "erasure_requests": "shopper_id bigint",
    "events": "user_id bigint, event_type string",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "open_carts": "cart_id bigint, shopper_id bigint, items array<string>",
    "order_entries": "entry_id bigint, order_id bigint, shopper_id bigint, store_id bigint, item string, "
    "quantity int, ordered_at timestamp, received_at timestamp",
    "part": "p_partkey bigint, p_brand string",
    "products": "item string, product_name string, category string, brand string, "
    "unit_price decimal(10,2), active boolean, replaced_by string",
    "stores": "store_id bigint, store_name string, territory string, channel string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a warehouse table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def require_columns(
    df: DataFrame, allowed_types: Mapping[str, Collection[str]]
) -> None:
    """Raise ``ValueError`` if a required column is missing or has a type that is not allowed."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {' or '.join(types)}"
        for name, types in allowed_types.items()
        if actual_types.get(name) not in types
    ]
    if errors:
        raise ValueError("unusable source: " + "; ".join(errors))
