"""The end-to-end pipeline as one restartable job: orders, basket files, audit, result folders, recommendations.

Each stage atomically publishes one folder under the work folder and reads only published output. A rerun on the
same source skips the completed stages and redoes the rest.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketweave.functions.lines import SEPARATOR, is_unsafe_item
from basketweave.functions.weights import Weighting
from basketweave.jobs.basket_files import audit_duplicates, count_files
from basketweave.jobs.basket_table import validate_order_lines
from basketweave.operators.baskets import to_baskets
from basketweave.operators.pairs import symmetrize_pairs
from basketweave.operators.recommend import LIST_LENGTH, top_k_neighbors, contenders
from basketweave.sources import folders
from basketweave.sources.basket_files import write_baskets
from basketweave.sources.count_files import read_counts

log = logging.getLogger(__name__)

MODELS = (Weighting.PAIRS, Weighting.STRIPES)
ADVICE_SCHEMA = "model string, item string, rank bigint, neighbor string, cnt bigint"


def orders_to_advice(
    spark: SparkSession, source: str, work_folder: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Run or resume the pipeline on the order lines at ``source``; return ``model, item, rank, neighbor, cnt``."""
    settings = {"source": source, "k": k}
    order_lines = spark.read.parquet(source)
    validate_order_lines(order_lines, "order_id", "item", "entry_id")
    item = col("item")
    is_rejected = (
        col("order_id").isNull()
        | item.isNull()
        | is_unsafe_item(item)
        | item.contains(SEPARATOR)
    )

    def run_stage(name: str, publish: Callable[[str], None]) -> str:
        path = f"{work_folder}/{name}"
        if folders.is_complete(spark, path):
            log.info("skipping the finished stage %s", name)
        else:
            folders.move_to_backup(spark, path)
            publish(path)
        return path

    def publish_table(df: DataFrame, path: str) -> None:
        with folders.new_folder(spark, path) as staging_path:
            df.write.parquet(staging_path)

    def publish_settings(path: str) -> None:
        with folders.new_folder(spark, path) as staging_path:
            folders.write_json(spark, f"{staging_path}/settings.json", settings)

    stored_settings = folders.read_json(
        spark, run_stage("settings", publish_settings) + "/settings.json"
    )
    if stored_settings != settings:
        raise ValueError(f"{work_folder} belongs to a run with {stored_settings}")

    run_stage(
        "rejected", partial(publish_table, order_lines.filter(is_rejected).distinct())
    )
    baskets = to_baskets(
        order_lines.filter(~is_rejected), "order_id", "item", "entry_id"
    )
    baskets_path = run_stage("baskets", partial(write_baskets, baskets))
    run_stage("audit", partial(publish_table, audit_duplicates(spark, baskets_path)))

    result_folders = {
        model: run_stage(
            model, partial(count_files, spark, baskets_path, weighting=model)
        )
        for model in MODELS
    }

    def publish_recommendations(path: str) -> None:
        candidates = (
            contenders(
                symmetrize_pairs(read_counts(spark, folder)), model, k
            ).withColumn("model", lit(model.value))
            for model, folder in result_folders.items()
        )
        publish_table(
            top_k_neighbors(
                reduce(DataFrame.unionByName, candidates), k=k, per=["model"]
            ),
            path,
        )

    return spark.read.schema(ADVICE_SCHEMA).parquet(
        run_stage("advice", publish_recommendations)
    )
