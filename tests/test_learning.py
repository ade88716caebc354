"""Test models against held-out data or brute-force search, on both sample and edge-case datasets."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from basketweave.learning.categories import predict_categories
from basketweave.learning.missions import cluster_basket_missions
from basketweave.plans import sql_parts as sql
from basketweave.sources.tables import Table
from basketweave.sources.warehouse import read_table
from tests.helpers import make_baskets, collect_rows, sql_rows


@pytest.fixture(params=["odd_warehouse", "medium_warehouse"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def parse_ranked_lists(rows):
    """Group sorted ``key, rank, entry, ..., score`` rows into ``{key: [entry]}``, validating ranks and score order."""
    ranked_lists = defaultdict(list)
    scores = defaultdict(list)
    for key, rank, entry, *_, score in rows:
        assert (
            rank == len(ranked_lists[key]) + 1
            and entry not in ranked_lists[key]
            and np.isfinite(score)
        )
        ranked_lists[key].append(entry)
        scores[key].append(score)
    assert all(values == sorted(values, reverse=True) for values in scores.values())
    return ranked_lists


def assert_knn_precision(vectors, neighbor_rows, k=10, min_precision=0.9):
    item_index = {item: n for n, (item, _) in enumerate(vectors)}
    matrix = np.array([vector for _, vector in vectors])
    assert np.allclose(np.linalg.norm(matrix, axis=1), 1)
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, -2)
    kth_best = np.sort(cosines, axis=1)[:, -k]
    assert {
        item: len(neighbors)
        for item, neighbors in parse_ranked_lists(neighbor_rows).items()
    } == dict.fromkeys(item_index, k)
    assert np.allclose(
        [row[3] for row in neighbor_rows],
        [
            cosines[item_index[item], item_index[neighbor]]
            for item, _, neighbor, _ in neighbor_rows
        ],
    )
    assert (
        np.mean(
            [
                similarity >= kth_best[item_index[item]] - 1e-9
                for item, _, _, similarity in neighbor_rows
            ]
        )
        >= min_precision
    )


def test_missions_form_compact_clusters_of_category_profiles(spark, data_dir, tmp_path):
    tables = (read_table(spark, data_dir, name) for name in ("baskets", "products"))
    assignments = pd.DataFrame(
        collect_rows(cluster_basket_missions(*tables, str(tmp_path))),
        columns=["id", "mission", "distance"],
    )
    categorized_items_sql = f"SELECT DISTINCT basket_id, category, item FROM ({sql.BASKET_ITEMS}) JOIN products USING (item)"
    categorized_items = pd.DataFrame(sql_rows(data_dir, categorized_items_sql)).dropna()
    profiles = pd.crosstab(
        categorized_items[0], categorized_items[1], normalize="index"
    )
    assert list(profiles.index) == list(assignments["id"]) and set(
        assignments["mission"]
    ) == set(range(8))

    centroids = profiles.groupby(assignments["mission"].to_numpy()).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(
        assignments["distance"], distances[assignments.index, assignments["mission"]]
    )
    assert np.mean(assignments["distance"] <= distances.min(axis=1) + 1e-9) >= 0.9
    assert (
        assignments["distance"].sum()
        <= 0.85 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    assert (
        assignments.groupby(pd.Series(map(tuple, profiles.to_numpy())))["mission"]
        .nunique()
        .max()
        == 1
    )
    stored_missions = (
        Table(spark, f"{tmp_path}/missions").read().orderBy("mission").collect()
    )
    assert [row.n_baskets for row in stored_missions] == list(
        assignments.groupby("mission").size()
    )
    assert np.allclose(
        [
            [row.profile.get(category, 0) for category in profiles]
            for row in stored_missions
        ],
        centroids,
    )


def test_category_prediction_has_no_label_leakage(spark, tmp_path):
    baskets = make_baskets(spark, *["ab", "c"] * 5)
    for item in "ac":
        predictions = set()
        for category in ("dairy", "fruit"):
            product_rows = [(item, category), ("b", "fruit"), ("z", "dairy")]
            products = spark.createDataFrame(
                product_rows, "item string, category string"
            )
            result = predict_categories(
                baskets, products, f"{tmp_path}/{item}-{category}"
            )
            predictions.add(
                result.where(col("item") == item)
                .select("predicted", "confidence")
                .first()
            )
        assert len(predictions) == 1


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank()
    n_positive = sum(labels)
    return (ranks[list(labels)].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(labels) - n_positive)
    )
