"""Shopping missions (trip types), found by k-means clustering of baskets on their category shares."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructField, StructType

from basketweave.cluster import materialize, new_scratch_path, repartition_evenly
from basketweave.functions.items import item_frequencies
from basketweave.functions.nulls import all_not_null
from basketweave.operators.baskets import explode_distinct_items
from basketweave.operators.skew import lookup, add_global_row_number
from basketweave.sources.tables import Table


def _build_feature_vectors(df: DataFrame, n_categories: int) -> DataFrame:
    """Materialize ``df`` with ``features``, a sparse vector of category shares built from the indices in ``numbers``.

    The vectors are written as the struct underlying Spark ML's ``VectorUDT``, so no row passes through Python.
    """
    spark, entries = df.sparkSession, col("entries")
    sparse_vector = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(n_categories).alias("size"),
        entries["item"].alias("indices"),
        transform(entries["n"], lambda n: n / size("numbers")).alias("values"),
    )
    path = new_scratch_path(spark, "profiles")
    df.withColumn("entries", item_frequencies("numbers")).select(
        *df.columns, sparse_vector.alias("features")
    ).write.parquet(path)
    return spark.read.schema(
        StructType([*df.schema, StructField("features", VectorUDT())])
    ).parquet(path)


def _cluster_profiles(profiles: DataFrame, n_missions: int, seed: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("mission", lit(0))
    model = KMeans(
        k=n_missions, seed=seed, maxIter=30, tol=1e-3, predictionCol="mission"
    ).fit(profiles)
    return model.transform(profiles)


def cluster_basket_missions(
    baskets: DataFrame,
    products: DataFrame,
    folder: str,
    n_missions: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Return ``basket_id, mission, distance`` for each basket with at least one categorised item.

    ``distance`` is the squared Euclidean distance to the mission's centroid. The ``missions`` table in ``folder``
    stores each mission's ``n_baskets`` and its centroid as ``profile``, a map from category to mean share.
    """
    item_categories = products.filter(all_not_null("category")).select(
        "item", "category"
    )
    categories = materialize(
        add_global_row_number(
            item_categories.select("category").distinct(), ["category"], "number"
        )
    )
    category_indices = collect_list(col("number").cast("int")).alias("numbers")
    basket_categories = (
        lookup(
            explode_distinct_items(baskets, "basket_id"),
            lookup(item_categories, categories, "category"),
            "item",
        )
        .groupBy("basket_id")
        .agg(sort_array(collect_list("category")).alias("categories"), category_indices)
    )
    shares = transform(
        item_frequencies("categories"),
        lambda entry: struct(
            entry["item"].alias("category"),
            (entry["n"] / size("categories")).alias("share"),
        ),
    )
    clustered = _cluster_profiles(
        _build_feature_vectors(
            repartition_evenly(basket_categories), categories.count()
        ),
        n_missions,
        seed,
    )
    assignments = materialize(
        clustered.select(
            "basket_id", col("mission").cast("long"), shares.alias("shares")
        )
    )

    cluster_sizes = assignments.groupBy("mission").agg(count("*").alias("n_baskets"))
    centroid_entry = struct("category", col("total") / col("n_baskets"))
    missions = Table(baskets.sparkSession, f"{folder}/missions")
    missions.replace(
        assignments.select("mission", inline("shares"))
        .groupBy("mission", "category")
        .agg(F.sum("share").alias("total"))
        .join(cluster_sizes, "mission")
        .groupBy("mission", "n_baskets")
        .agg(map_from_entries(collect_list(centroid_entry)).alias("profile"))
    )

    residuals = map_zip_with(
        "profile",
        map_from_entries("shares"),
        lambda _, mean_share, share: coalesce(share, lit(0.0)) - mean_share,
    )
    distance = aggregate(map_values(residuals), lit(0.0), lambda acc, x: acc + x * x)
    return lookup(assignments, missions.read(), "mission").select(
        "basket_id", "mission", distance.alias("distance")
    )
