"""Versioned folders that let a job update stored data atomically.

Each ``version=N`` folder is committed atomically by ``folders.new_folder`` and is never modified or deleted. Existing
DataFrames therefore stay valid, and if two writers race to commit the same version, one fails. Versions are stored
under ``_versions`` so that plain Parquet readers skip them instead of mixing current and superseded rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from basketweave.sources import folders
from basketweave.sources.buckets import read_bucketed, write_bucketed

SideOutputs = Mapping[str, DataFrame]

VERSIONS_DIR = "_versions"


def _version_folder(path: str, version: int) -> str:
    return f"{path}/{VERSIONS_DIR}/version={version:010d}"


def get_latest_version(spark: SparkSession, path: str) -> tuple[int, dict[str, Any]]:
    """Return the latest version number at ``path`` and its properties, or ``(-1, {})`` if there are no versions."""
    latest_dirs = folders.glob_names(
        spark, f"{path}/{VERSIONS_DIR}/version=*", last_only=True
    )
    if not latest_dirs:
        return -1, {}
    version = int(latest_dirs[0].removeprefix("version="))
    return version, folders.read_json(
        spark, f"{_version_folder(path, version)}/_properties.json"
    )


class VersionedFolder:
    """A view of the versions that existed when the folder was opened, plus those committed through this instance.

    A version contains Parquet data, optional side outputs (additional named DataFrames) and small ``properties``
    that later versions inherit. ``KIND`` identifies the merge semantics and prevents reading as the wrong table type.

    With ``bucket_by``, a new folder is bucketed by those columns, with one bucket per shuffle partition of the
    session. Versions that are read together must have the same bucket count.
    """

    KIND = "versions"
    SORTS_BUCKETS = True

    def __init__(
        self, spark: SparkSession, path: str, bucket_by: Sequence[str] = ()
    ) -> None:
        self.spark, self.path = spark, path
        self.version, self.properties = get_latest_version(spark, path)
        if not self.exists:
            self.properties = {
                "kind": self.KIND,
                "bucket_by": list(bucket_by),
                "n_buckets": self._session_buckets(),
            }
        elif self.properties["kind"] != self.KIND:
            raise ValueError(f"{path} holds {self.properties['kind']}, not {self.KIND}")

    @property
    def exists(self) -> bool:
        """Whether at least one version has been committed."""
        return self.version >= 0

    @property
    def schema(self) -> StructType:
        """The schema of the stored data."""
        self.require_exists()
        return StructType.fromJson(self.properties["schema"])

    def require_exists(self) -> None:
        """Raise ``FileNotFoundError`` if no version has been committed."""
        if not self.exists:
            raise FileNotFoundError(f"there is no table at {self.path}")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Return the union of the raw rows in ``versions``, with an added ``version`` column."""
        version_dfs = (
            self._read_version(v).withColumn("version", lit(v).cast("long"))
            for v in versions
        )
        return reduce(DataFrame.unionByName, version_dfs)

    def last_added(self) -> DataFrame:
        """Read the rows written by the latest version."""
        return self._read_version(self.version)

    def read_side(self, name: str, version: int | None = None) -> DataFrame:
        """Read the latest side output called ``name``, optionally as of ``version``."""
        metadata = (
            self.properties if version is None else self._properties_of(version)
        )["sides"][name]
        path = folders.side_output_path(self._folder(metadata["version"]), name)
        return self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            path
        )

    def versions_with_side(self, name: str, after: int) -> list[int]:
        """Return the versions later than ``after`` that wrote a side output called ``name``."""
        later_versions = range(after + 1, self.version + 1)
        return [
            v
            for v in later_versions
            if self._properties_of(v)["sides"].get(name, {}).get("version") == v
        ]

    def _publish(
        self,
        df: DataFrame,
        side_outputs: SideOutputs | None,
        property_updates: Mapping[str, Any],
        partition_by: str | None = None,
    ) -> None:
        version, side_outputs = self.version + 1, side_outputs or {}
        side_metadata = {
            name: {"version": version, "schema": side_df.schema.jsonValue()}
            for name, side_df in side_outputs.items()
        }
        properties = {
            **self.properties,
            **property_updates,
            "schema": df.schema.jsonValue(),
        }
        properties["sides"] = {**self.properties.get("sides", {}), **side_metadata}
        with folders.new_folder(self.spark, self._folder(version)) as staging_dir:
            if properties["bucket_by"]:
                write_bucketed(
                    df,
                    staging_dir,
                    properties["bucket_by"],
                    properties["n_buckets"],
                    self.SORTS_BUCKETS,
                )
            else:
                df.write.parquet(
                    staging_dir, partitionBy=partition_by, compression="zstd"
                )
            for name, side_df in side_outputs.items():
                side_df.write.parquet(folders.side_output_path(staging_dir, name))
            folders.write_json(
                self.spark, f"{staging_dir}/_properties.json", properties
            )
        self.version, self.properties = version, properties

    def _read_version(self, version: int) -> DataFrame:
        folder = folders.qualified_path(self.spark, self._folder(version))
        if bucket_cols := self.properties["bucket_by"]:
            return read_bucketed(
                self.spark,
                folder,
                self.schema,
                bucket_cols,
                self.properties["n_buckets"],
            )
        return self.spark.read.schema(self.schema).parquet(folder)

    def _session_buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _folder(self, version: int) -> str:
        return _version_folder(self.path, version)

    def _properties_of(self, version: int) -> dict[str, Any]:
        return folders.read_json(
            self.spark, f"{self._folder(version)}/_properties.json"
        )
