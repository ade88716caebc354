"""Null checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def all_not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this predicate is pushed down to Parquet scans."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))
