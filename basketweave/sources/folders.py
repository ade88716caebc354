"""Helpers for publishing output directories atomically on any file system that Spark supports.

Output is written to a hidden staging directory next to its target and then renamed. The commit is atomic
wherever a directory rename is, such as on HDFS, POSIX file systems and hierarchical object stores.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def side_output_path(folder: str, name: str) -> str:
    """Return the path of a side output in ``folder``. Readers of ``folder`` skip names starting with ``_``."""
    return f"{folder}/_side/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a ``_SUCCESS`` marker, meaning the job that wrote it finished."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def glob_names(spark: SparkSession, pattern: str, last_only: bool = False) -> list[str]:
    """Return the base names of a glob's matches in ascending order, or only the last if ``last_only`` is set."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    indices = range(len(statuses))
    return [
        statuses[i].getPath().getName()
        for i in (indices[-1:] if last_only else indices)
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist."""
    require_absent(spark, target)
    fs, source_path = _get_filesystem_and_path(spark, source)
    target_path = _get_filesystem_and_path(spark, target)[1]
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as a validation result or table properties, to a new file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, sort_keys=True).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by ``write_json``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def parent_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified parent directory of ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString().rstrip("/")


def move_to_backup(spark: SparkSession, path: str) -> None:
    """If ``path`` exists, rename it to a hidden ``.replaced-NAME-ID`` backup in the same directory."""
    if exists(spark, path):
        move(
            spark,
            path,
            f"{parent_path(spark, path)}/.replaced-{PurePosixPath(path).name}-{uuid.uuid4().hex}",
        )


@contextmanager
def workspace(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique, hidden temporary path under ``parent`` and delete it on exit."""
    path = f"{parent}/_work-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def new_folder(
    spark: SparkSession, path: str, overwrite: bool = False
) -> Iterator[str]:
    """Yield a staging path to write to, then add a ``_SUCCESS`` marker and publish it as ``path``.

    If ``path`` exists, this fails before any work is done. With ``overwrite``, the existing directory stays in
    place until the new one is complete, and is then backed up by ``move_to_backup``.
    """
    if not overwrite:
        require_absent(spark, path)
    with workspace(spark, parent_path(spark, path)) as staging_dir:
        yield staging_dir
        fs, marker_path = _get_filesystem_and_path(
            spark, f"{staging_dir}/{SUCCESS_MARKER}"
        )
        fs.createNewFile(marker_path)
        if overwrite:
            move_to_backup(spark, path)
        move(spark, staging_dir, path)
    # If a concurrent writer published first, the rename nests the staging directory in its output, where readers skip it.
    if exists(spark, f"{path}/{PurePosixPath(staging_dir).name}"):
        raise FileExistsError(f"another writer published {path} first")
