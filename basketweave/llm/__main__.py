"""Run one report on a corpus folder and store its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from basketweave.cluster import build_session, temporary_scratch
from basketweave.llm import queries
from basketweave.sources import folders

INCREMENTAL_REPORTS = (queries.secret_scans, queries.token_counts)
REPORTS = (
    queries.quality_rules,
    queries.quality_classifier,
    queries.lm_scoring,
    queries.language_id,
    queries.line_dedup,
    queries.simhash_dedup,
    queries.decontamination,
    queries.source_mixing,
    *INCREMENTAL_REPORTS,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report named in ``argv``. The output folder is written atomically and must not already exist."""
    parser = argparse.ArgumentParser(
        prog="python -m basketweave.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__.replace("_", "-"), help=report.__doc__
        )
        subparser.set_defaults(report=report, state=None)
        subparser.add_argument("corpus")
        subparser.add_argument("output")
        if report in INCREMENTAL_REPORTS:
            subparser.add_argument(
                "--state", help="a table that remembers the texts of earlier runs"
            )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with folders.new_folder(spark, args.output) as staging_path, temporary_scratch(
        spark
    ):
        args.report(
            spark, args.corpus, *([args.state] if args.state else [])
        ).write.parquet(staging_path)


if __name__ == "__main__":
    main()
