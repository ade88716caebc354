"""Plans that run the text-file jobs on the files archived in the ``basket_lines`` and ``count_lines`` tables.

Each plan restores the job's input files, runs the job and returns its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from basketweave.cluster import new_scratch_path
from basketweave.functions.lines import SEPARATOR
from basketweave.functions.weights import Weighting
from basketweave.jobs import basket_files as file_jobs
from basketweave.jobs.orders_to_advice import MODELS, orders_to_advice
from basketweave.jobs.result_folders import advise, import_counts
from basketweave.operators.baskets import flatten_baskets
from basketweave.operators.counts import count_pairs
from basketweave.plans import sql_parts as sql
from basketweave.plans.settings import ASKED_ITEM
from basketweave.sources import basket_files, count_files, generator
from basketweave.sources.text_files import restore_files, restore_folders, unpack_lines
from basketweave.sources.warehouse import read_table, table_path


def _unpack_basket_text(spark: SparkSession, data_dir: str) -> str:
    return unpack_lines(
        read_table(spark, data_dir, "basket_lines"),
        new_scratch_path(spark, "basket-files"),
    )


def _restore_basket_files(spark: SparkSession, data_dir: str) -> str:
    return restore_files(
        read_table(spark, data_dir, "basket_lines"),
        new_scratch_path(spark, "basket-files"),
    )


def _count_basket_text(
    spark: SparkSession, data_dir: str, weighting: Weighting
) -> DataFrame:
    output_path = new_scratch_path(spark, weighting)
    file_jobs.count_files(
        spark, _unpack_basket_text(spark, data_dir), output_path, weighting
    )
    written = count_files.read_counts(spark, output_path).withColumn(
        "quarantined", lit(False)
    )
    quarantined = count_files.read_quarantined_pairs(spark, output_path).withColumn(
        "quarantined", lit(True)
    )
    return written.unionByName(quarantined)


def pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs in the basket files using the pairs weighting and write them to a result folder."""
    return _count_basket_text(spark, data_dir, Weighting.PAIRS)


_QUARANTINED = (
    f"{sql.is_unsafe_item('item_a')} OR {sql.is_unsafe_item('item_b')} AS quarantined"
)

PAIRS_JOB_SQL = (
    f"SELECT *, {_QUARANTINED} FROM ({sql.counts(sql.LINE_ITEMS, 'pairs_cnt')})"
)


def stripes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs in the basket files using the stripes weighting and write them to a result folder."""
    return _count_basket_text(spark, data_dir, Weighting.STRIPES)


STRIPES_JOB_SQL = (
    f"SELECT *, {_QUARANTINED} FROM ({sql.counts(sql.LINE_ITEMS, 'stripes_cnt')})"
)


def advisor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up one item in both result folders and return each file's top ten pairs, merged per folder."""
    archive = read_table(spark, data_dir, "count_lines").filter(
        col("folder").isin(*map(str, MODELS))
    )
    result_folders = restore_folders(archive, new_scratch_path(spark, "results"))
    return advise(
        spark,
        ASKED_ITEM,
        result_folders,
        report_path=new_scratch_path(spark, "unusable-lines"),
    )


_MATCHES = f"""
    SELECT * FROM ({sql.STORED_COUNTS}) WHERE folder IN ('pairs', 'stripes') AND '{ASKED_ITEM}' IN (item_a, item_b)"""

ADVISOR_JOB_SQL = f"""
    SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY cnt DESC, file_name, line_no) AS rank,
           file_name, item_a, item_b, cnt
    FROM ({sql.top_ten(_MATCHES, "folder, file_name", "cnt DESC, line_no")})"""


def duplicate_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each basket file for baskets with duplicate items and report its first offending line."""
    return file_jobs.audit_files(spark, _restore_basket_files(spark, data_dir))


_AUDITED_LINES = f"""
    SELECT *, regexp_replace(line_text, '^{sql.WHITE_SPACE}+|{sql.WHITE_SPACE}+$', '', 'g') AS trimmed,
           string_split(trimmed, '|')[2:] AS fields, len(list_distinct(fields)) < len(fields) AS offends
    FROM basket_lines"""

DUPLICATE_AUDIT_JOB_SQL = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (offends) AS n_offending,
           bool_or(offends) AS has_duplicates, arg_min(line_text, line_no) FILTER (offends) AS first_line
    FROM ({_AUDITED_LINES}) GROUP BY file_name"""


def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all basket files for baskets with duplicate items and return one row with the first offending line."""
    return file_jobs.audit_duplicates(spark, _restore_basket_files(spark, data_dir))


AUDIT_DUPLICATES_SQL = f"""
    SELECT count(*) > 0 AS has_duplicates, count(*) AS n_offending,
           first(line_text ORDER BY file_name, line_no) AS first_line
    FROM ({_AUDITED_LINES}) WHERE offends"""


def generate_baskets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and audit as many synthetic baskets as there are rows in the ``baskets`` table."""
    path = new_scratch_path(spark, "generated")
    file_jobs.generate_files(
        spark, path, read_table(spark, data_dir, "baskets").count()
    )
    written = basket_files.read_baskets(spark, path).withColumn(
        "basket_id", col("basket_id").cast("long")
    )
    return flatten_baskets(written, "basket_id")


def generate_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic baskets sized to match the ``baskets`` table and the product catalogue."""
    n_baskets, n_products = (
        read_table(spark, data_dir, name).count() for name in ("baskets", "products")
    )
    num_items = max(n_products, generator.MAX_ITEMS)
    return flatten_baskets(
        generator.generate_baskets(spark, n_baskets, num_items), "basket_id"
    )


def read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the basket files into typed baskets, one per line."""
    return flatten_baskets(
        basket_files.read_baskets(spark, _unpack_basket_text(spark, data_dir)),
        "basket_id",
    )


READ_BASKETS_SQL = f"""
    SELECT id AS basket_id, len(p.items) AS n_items, {sql.joined("p.items")} AS items FROM ({sql.PARSED_LINES}) p"""


def write_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ``baskets`` table as text files and return each basket's line or its rejection reason."""
    path = new_scratch_path(spark, "export")
    basket_files.write_baskets(read_table(spark, data_dir, "baskets"), path)
    written = spark.read.text(path).select(
        substring_index("value", SEPARATOR, 1).alias("basket_id"),
        lit("written").alias("status"),
        col("value").alias("line_text"),
    )
    rejected = basket_files.read_rejected_baskets(spark, path).select(
        "basket_id", col("reason").alias("status")
    )
    results = written.unionByName(rejected, allowMissingColumns=True)
    return results.withColumn("basket_id", col("basket_id").cast("long"))


WRITE_BASKETS_SQL = rf"""
    SELECT basket_id,
           CASE WHEN len(list_filter(kept, lambda i: regexp_matches(i, '[|\r\n]'))) > 0 THEN 'separator'
                WHEN kept[-1] = '' THEN 'empty_last' ELSE 'written' END AS status,
           if(status = 'written', array_to_string([basket_id::VARCHAR] || kept, '|'), NULL) AS line_text
    FROM (SELECT basket_id, {sql.NON_NULL_ITEMS} AS kept FROM baskets)"""


def clean_basket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the basket files, removing duplicate lines, duplicate items and empty fields."""
    return file_jobs.clean_files(
        read_table(spark, data_dir, "basket_lines"), new_scratch_path(spark, "clean")
    )


CLEAN_BASKET_FILES_SQL = """
    WITH firsts AS (
        SELECT min(line_id) AS line_id, count(*) AS n_copies, string_split(line_text, '|') AS fields
        FROM basket_lines GROUP BY line_text),
    placed AS (SELECT line_id, unnest(fields) AS item, generate_subscripts(fields, 1) AS place FROM firsts),
    kept AS (SELECT line_id, item, min(place) AS place FROM placed WHERE place > 1 AND item <> '' GROUP BY 1, 2)
    SELECT line_id, fields[1] || '|' || string_agg(item, '|' ORDER BY place) AS clean_text, n_copies,
           len(fields) - 1 - count(*) AS n_removed
    FROM firsts JOIN kept USING (line_id) GROUP BY line_id, fields, n_copies"""


def write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored baskets' pair counts to a result folder and return the written lines."""
    path = new_scratch_path(spark, "results")
    count_files.write_counts(count_pairs(read_table(spark, data_dir, "baskets")), path)
    return spark.read.text(path).toDF("line_text")


WRITE_COUNTS_SQL = f"""
    SELECT item_a || ' ' || item_b || chr(9) || cnt AS line_text
    FROM (SELECT *, {_QUARANTINED} FROM ({sql.PAIRS_COUNTS})) WHERE NOT quarantined"""


def read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the result folders into a typed table, quarantining malformed lines."""
    result_folders = restore_folders(
        read_table(spark, data_dir, "count_lines"), new_scratch_path(spark, "results")
    )
    return import_counts(
        spark, result_folders, new_scratch_path(spark, "counts")
    ).read()


READ_COUNTS_SQL = f"SELECT folder, file_name AS source_file, item_a, item_b, cnt FROM ({sql.STORED_COUNTS})"


def orders_to_advice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from order entries to each item's top ten recommendations for both weightings."""
    return orders_to_advice(
        spark,
        table_path(data_dir, "order_entries"),
        new_scratch_path(spark, "orders-to-advice"),
    )


_WRITABLE_ENTRIES = f"""
    SELECT DISTINCT entry_id, order_id AS basket_id, item FROM order_entries
    WHERE NOT {sql.is_unsafe_item("item")} AND NOT contains(item, '|')"""

_COUNTS_PER_MODEL = f"""
    SELECT unnest(['pairs', 'stripes']) AS model, item_a, item_b, unnest([pairs_cnt, stripes_cnt]) AS cnt
    FROM ({sql.weighted_pair_counts(_WRITABLE_ENTRIES)})"""

ORDERS_TO_ADVICE_JOB_SQL = f"SELECT model, item, rank, neighbor, cnt FROM ({sql.lists(_COUNTS_PER_MODEL, 'model')})"
