"""Tests for bucketed reads and writes."""

from basketweave.sources.buckets import read_bucketed, write_bucketed
from tests.helpers import final_plan, collect_rows


def test_union_of_bucketed_folders_aggregates_correctly_without_shuffle(
    spark, tmp_path
):
    df = spark.range(20)
    paths = [f"{tmp_path}/one", f"{tmp_path}/other"]
    for path in paths:
        write_bucketed(df, path, ["id"], 4)
    left, right = (read_bucketed(spark, path, df.schema, ["id"], 4) for path in paths)
    counts = left.union(right).groupBy("id").count()
    assert collect_rows(counts) == [(n, 2) for n in range(20)]
    assert "Exchange" not in final_plan(counts) and spark.catalog.listTables() == []
