"""Helpers for Spark session setup, shared scratch storage, materialization and partitioning."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from basketweave.sources.folders import size_in_bytes, workspace

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with a hot key compress well, so skewed partitions rarely reach the default threshold of 5x the median size.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Each task sees far more pairs than fit in the small first-level hash map, so probing it only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Capturing each column expression's call site slows plan construction, which streaming repeats every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each basket expands to dozens of pairs, so even a small split justifies its own task.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}

# Target input size per task. This much basket data expands to about four million pairs, which a task can
# aggregate in a few hundred megabytes of memory.
PORTION_BYTES = 6 << 20
# Maximum number of files to sample when estimating the input size.
MAX_FILES_MEASURED = 64

_temp_dir: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def build_session(
    app_name: str = "basketweave",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with ``SESSION_DEFAULTS``. Configure resources via ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder until the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="basketweave-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/basketweave-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under this application's subdirectory of the shared directory."""
    return f"{_temp_dir.get() or _get_application_dir(spark)}/{label}-{uuid.uuid4().hex[:16]}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created in this context on exit, invalidating any DataFrames backed by it.

    Scratch data created outside this context is retained, because a lazy result may read it at any later time.
    """
    with workspace(spark, _get_application_dir(spark)) as scratch_dir:
        token = _temp_dir.set(scratch_dir)
        try:
            yield
        finally:
            _temp_dir.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory as Parquet and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer size statistics for join planning.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_small_splits(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and read it back in splits of at most about ``PORTION_BYTES``.

    Intended for narrow rows that will be sorted: a default-sized split holds tens of millions of counts, so the
    sort would spill. The split size is a session-level setting, so the data is read through a copy of the session
    to leave the caller's configuration unchanged.
    """
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, "rows")
    split_bytes = math.ceil(PORTION_BYTES)
    df.write.option("parquet.block.size", split_bytes).parquet(path, compression="zstd")
    read_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        "spark.sql.files.maxPartitionBytes": split_bytes,
    }.items():
        if read_session.conf.isModifiable(key):
            read_session.conf.set(key, value)
    # A union inherits the session of its left side, so downstream operations run in the caller's session.
    return (
        spark.createDataFrame([], df.schema)
        .limit(0)
        .union(read_session.read.schema(df.schema).parquet(path))
    )


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it along with the named aggregates, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(c.alias(name) for name, c in aggregates.items()))
    )
    return materialized_df, observation.get


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count needed to saturate the cluster. An autoscaling cluster may not have all its cores yet."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_evenly(df: DataFrame, min_partitions: int = 0) -> DataFrame:
    """Repartition ``df`` round-robin, in preparation for a transformation with high fan-out."""
    return df.repartition(max(get_parallelism(df.sparkSession), min_partitions))


def _estimate_input_bytes(df: DataFrame) -> float:
    files = sorted(df.inputFiles())
    sample = files[:: len(files) // MAX_FILES_MEASURED + 1]
    return (
        sum(size_in_bytes(df.sparkSession, unquote(uri)) for uri in sample)
        * len(files)
        / max(len(sample), 1)
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate one partition per ``PORTION_BYTES`` of input files, rounded up to a multiple of the core count."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        0
        if df.isStreaming
        else math.ceil(_estimate_input_bytes(df) / PORTION_BYTES / cores) * cores
    )


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df``, round-robin or by ``keys``, into one partition per ``PORTION_BYTES`` of input files.

    Spark sizes tasks by compressed input bytes, which is a poor estimate for a stage that explodes rows and holds
    them in a hash table. The shuffle is skipped if the partition count does not exceed the core count, because
    Spark's default tasks are then small enough.
    """
    n_partitions = estimate_partition_count(df)
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions > df.sparkSession.sparkContext.defaultParallelism
        else df
    )
