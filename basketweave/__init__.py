"""Market-basket co-occurrence counts and recommendations on PySpark.

This module exports the core API for counting item pairs and generating recommendations.
The subpackages contain the higher-level functionality built on it.
"""

from basketweave.cluster import build_session
from basketweave.functions.weights import Weighting
from basketweave.jobs.basket_files import audit_duplicates
from basketweave.jobs.basket_table import append_baskets, ingest_baskets
from basketweave.operators.baskets import filter_baskets, parse_baskets, to_baskets
from basketweave.operators.counts import (
    count_pairs,
    count_stripes,
    count_together,
    merge_counts,
    pairs_with_item,
)
from basketweave.operators.pairs import canonical_pairs, expand_pairs
from basketweave.operators.quality import duplicate_baskets
from basketweave.operators.recommend import (
    compare_recommendations,
    recommend,
    recommend_batch,
    recommend_per_group,
    validate_items,
)
from basketweave.operators.stripes import basket_stripes, flatten_stripes, merge_stripes
from basketweave.sources.basket_files import read_baskets, write_baskets
from basketweave.sources.count_files import read_counts, write_counts
from basketweave.sources.generator import generate_baskets

__all__ = [
    "Weighting",
    "append_baskets",
    "audit_duplicates",
    "basket_stripes",
    "build_session",
    "canonical_pairs",
    "count_pairs",
    "count_stripes",
    "count_together",
    "duplicate_baskets",
    "expand_pairs",
    "filter_baskets",
    "flatten_stripes",
    "generate_baskets",
    "ingest_baskets",
    "merge_counts",
    "merge_stripes",
    "pairs_with_item",
    "parse_baskets",
    "read_baskets",
    "read_counts",
    "to_baskets",
    "write_baskets",
    "write_counts",
]
