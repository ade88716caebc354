"""Read and write text files as DataFrames of lines.

A logical file is either a plain file or, when it may be too large for one task to write, a ``file_name=NAME`` folder
split into ``piece=N`` partitions. ``read_lines`` supports both layouts.

Readers interpret U+FEFF at the start of a file or piece as a byte-order mark (BOM). The writers in this module
therefore prepend a BOM when the first line's data begins with that character.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    substring_index,
    to_json,
    url_decode,
    when,
)

from basketweave.sources import folders

BYTE_ORDER_MARK = "\ufeff"
PIECE_BITS = 20


def _scan_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    prefix: str = "",
    **options: str,
) -> DataFrame:
    """Read files with ``schema``, adding ``file_name`` (relative to the base folder) and ``piece`` columns."""
    reader = spark.read.format(file_format).options(**options)
    if folders.glob_names(spark, f"{path}/file_name=*", last_only=True):
        pieces = reader.schema(f"{schema}, file_name string, piece bigint").load(path)
        return (
            pieces.filter(substring_index("file_name", "/", -1).startswith(prefix))
            if prefix
            else pieces
        )
    if prefix:
        # Use a glob filter, since filtering on file_name would decode the file path again for every row.
        reader = reader.option(
            "pathGlobFilter", re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", prefix) + "*"
        )
    literal_prefix, *glob_suffix = re.split(
        r"(?<!\\)[*?\[{]", folders.qualified_path(spark, path), maxsplit=1
    )
    base_depth = len(re.findall("/+", literal_prefix)) + (
        not glob_suffix and folders.is_folder(spark, path)
    )
    relative_path = regexp_replace(
        "_metadata.file_path", f"^(?:[^/]*/++){{{base_depth}}}", ""
    )
    # Spark returns the path as a URI, where "+" is literal. Escape it so that url_decode does not turn it into a space.
    file_name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return (
        reader.schema(schema)
        .load(path)
        .withColumns({"file_name": file_name, "piece": lit(0).cast("long")})
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_name, n_bytes, modified_at`` without opening any file, using the time of each file's oldest piece."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    pieces_by_file = _scan_files(spark, path, "binaryFile", schema).groupBy("file_name")
    return pieces_by_file.agg(
        F.sum("length").alias("n_bytes"), F.min("modificationTime").alias("modified_at")
    )


def read_lines(
    spark: SparkSession,
    path: str,
    name_prefix: str = "",
    modified_since: Column | None = None,
    **options: str,
) -> DataFrame:
    """Read a file, folder or glob as ``file_name, position, line_text, piece_bytes`` (the size of the line's piece).

    ``file_name`` is relative to the folder or the glob's base, so files with the same base name stay distinct.
    ``position`` is a sort key that preserves line order within a file across input splits. Files whose base name does
    not start with ``name_prefix``, or that were last modified before ``modified_since``, are never opened.
    """
    lines = _scan_files(spark, path, "text", "value string", name_prefix, **options)
    if modified_since is not None:
        lines = lines.filter(col("_metadata.file_modification_time") >= modified_since)
    position = struct(
        "piece",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
    )
    piece_bytes = col("_metadata.file_size").alias("piece_bytes")
    return lines.select(
        "file_name",
        position.alias("position"),
        col("value").alias("line_text"),
        piece_bytes,
    )


def _escape_leading_bom(line: Column, is_first: Column) -> Column:
    return when(
        is_first & line.startswith(BYTE_ORDER_MARK), concat(lit(BYTE_ORDER_MARK), line)
    ).otherwise(line)


def _is_first_in_partition() -> Column:
    return monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("long"), 33
    )


def _write_text(
    df: DataFrame, path: str, levels: Sequence[str] = (), mode: str = "error"
) -> None:
    """Write one file per task and ``levels`` partition, so that the first line of each file is predictable."""
    df.write.mode(mode).option("maxRecordsPerFile", 0).partitionBy(*levels).text(path)


def write_lines(
    df: DataFrame,
    path: str,
    line: Column,
    reject_condition: Column,
    side_name: str,
    order: Sequence[str] = (),
    overwrite: bool = False,
) -> None:
    """Write ``line`` for each row to a folder of ``part-*`` files, each sorted by ``order``.

    Rows for which ``reject_condition`` is true or null are written in full, as JSON lines, to the side output
    ``side_name``. Both outputs are produced in a single pass over ``df`` and committed atomically.
    """
    spark = df.sparkSession
    text = when(col("set_aside"), to_json(struct(*df.columns))).otherwise(line)
    flagged = df.withColumn(
        "set_aside", coalesce(reject_condition, lit(True))
    ).sortWithinPartitions("set_aside", *order)
    parent_dir = folders.parent_path(spark, path)
    with folders.new_folder(spark, path, overwrite) as staging_dir, folders.workspace(
        spark, parent_dir
    ) as temp_dir:
        text_df = flagged.select("set_aside", text.alias("value"))
        _write_text(
            text_df.withColumn(
                "value", _escape_leading_bom(col("value"), _is_first_in_partition())
            ),
            temp_dir,
            ["set_aside"],
        )
        for partition_value, target_dir in (
            ("false", staging_dir),
            ("true", folders.side_output_path(staging_dir, side_name)),
        ):
            folders.make_folder(spark, f"{temp_dir}/set_aside={partition_value}")
            folders.move(spark, f"{temp_dir}/set_aside={partition_value}", target_dir)


def read_side_output(
    spark: SparkSession, path: str, side_name: str, schema: str
) -> DataFrame:
    """Read the rejected rows that ``write_lines`` wrote to a side output."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .json(folders.side_output_path(path, side_name))
    )


def unpack_lines(lines: DataFrame, path: str) -> str:
    """Write archived lines as text files at ``path``, without preserving file boundaries or line order."""
    _write_text(
        lines.select(
            _escape_leading_bom(col("line_text"), _is_first_in_partition()).alias(
                "value"
            )
        ),
        path,
    )
    return path


def restore_files(
    lines: DataFrame,
    path: str,
    levels: Sequence[str] = ("file_name",),
    instalment: int = 0,
) -> str:
    """Restore archived lines (``file_name, line_no, line_text``) to their original files under ``path``.

    Large files are written in parallel as pieces of up to ``2 ** PIECE_BITS`` lines. A later
    ``instalment`` appends its lines to the files written by earlier ones.
    """
    levels = [*levels, "piece"]
    is_first = row_number().over(Window.partitionBy(*levels).orderBy("line_no")) == 1
    pieces = lines.withColumn(
        "piece", shiftright("line_no", PIECE_BITS) + (instalment << 64 - PIECE_BITS)
    )
    text_df = pieces.withColumn(
        "value", _escape_leading_bom(col("line_text"), is_first)
    ).sortWithinPartitions(*levels, "line_no")
    _write_text(
        text_df.select(*levels, "value"),
        path,
        levels,
        "append" if instalment else "error",
    )
    return path


def restore_folders(lines: DataFrame, path: str) -> dict[str, str]:
    """Run ``restore_files`` on an archive that also has a ``folder`` column, and return each folder's path."""
    restore_files(lines, path, ("folder", "file_name"))
    partition_dirs = folders.glob_names(lines.sparkSession, f"{path}/folder=*")
    return {
        unquote(name.removeprefix("folder=")): f"{path}/{name}"
        for name in partition_dirs
    }
