"""Test recommendation ranking and item name validation."""

import pytest

from basketweave.functions.items import require_valid_item
from basketweave.operators import recommend as ranking
from tests.helpers import make_counts, final_plan, collect_rows

VALID_ITEMS = ["item0", "item999", "item007", "item0999", "item" + "0" * 5000]
INVALID_ITEMS = [
    "item1000",
    "item",
    "item-1",
    "item+1",
    "item1.0",
    "Item1",
    " item1",
    "item1 ",
    "item1\n",
    "",
]
INVALID_ITEMS += ["item٣", "item²", "item" + "9" * 5000]


@pytest.fixture
def counts(spark):
    return make_counts(
        spark,
        ("item1", "item2", 6),
        ("item10", "item2", 4),
        ("item2", "item3", 4),
        ("item1", "item20", 9),
    )


def test_top_k_breaks_ties_by_ascending_pair(counts):
    assert collect_rows(ranking.recommend(counts, "item2", k=2)) == [
        (1, "item1", "item2", 6),
        (2, "item10", "item2", 4),
    ]
    assert collect_rows(ranking.recommend(counts, "item")) == []


def test_recommend_batch_matches_single_item_lookup(spark, counts):
    requests = spark.createDataFrame(
        [("item2",), ("item2",), ("unknown",), (None,)], "item string"
    )
    assert collect_rows(ranking.recommend_batch(counts, requests, k=2)) == [
        ("item2", 1, "item1", 6),
        ("item2", 2, "item10", 4),
    ]


def test_compare_recommendations_matches_pairs_across_models(spark, counts):
    other_counts = make_counts(spark, ("item2", "item3", 5), ("item1", "item2", 1))
    assert collect_rows(
        ranking.compare_recommendations({"x": counts, "y": other_counts}, "item2", k=2)
    ) == [
        ("x", 1, "item1", "item2", 6, 2),
        ("x", 2, "item10", "item2", 4, None),
        ("y", 1, "item2", "item3", 5, None),
        ("y", 2, "item1", "item2", 1, 1),
    ]


def test_recommend_pushes_filter_down_to_parquet_scan(spark, counts, tmp_path):
    counts.write.parquet(str(tmp_path / "counts"))
    plan = final_plan(
        ranking.recommend(spark.read.parquet(str(tmp_path / "counts")), "item2")
    )
    assert "PushedFilters: [Or(EqualTo(item_a,item2),EqualTo(item_b,item2))]" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_recommend_batch_applies_group_limit_before_shuffle(counts):
    pre_shuffle_plan = final_plan(ranking.recommend_batch(counts)).split(
        "Exchange hashpartitioning(item"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_validate_items_flags_invalid_names(spark):
    names_df = spark.createDataFrame(
        [(name,) for name in [*VALID_ITEMS, *INVALID_ITEMS, None]], "typed string"
    )
    assert dict(ranking.validate_items(names_df, "typed").collect()) == {
        name: name in VALID_ITEMS for name in [*VALID_ITEMS, *INVALID_ITEMS, None]
    }


def test_validate_items_supports_custom_prefix_and_max_id(spark):
    names_df = spark.createDataFrame(
        [("s.k-12",), ("sxk-12",), ("s.k-13",)], "item string"
    )
    assert collect_rows(
        ranking.validate_items(names_df, prefix="s.k-", max_id=12).filter("is_valid")
    ) == [("s.k-12", True)]


def test_require_valid_item_rejects_invalid_names():
    for name in VALID_ITEMS:
        require_valid_item(name)
    for name in INVALID_ITEMS:
        with pytest.raises(ValueError, match="not an item name"):
            require_valid_item(name)
