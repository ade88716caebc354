"""Run one job from the command line. The exit status is 0 on success and 1 on failure."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from basketweave.cluster import build_session, temporary_scratch
from basketweave.functions.items import MAX_ITEM_ID, require_valid_item
from basketweave.functions.weights import Weighting
from basketweave.jobs import basket_files, basket_table, result_folders
from basketweave.jobs.catalogue import publish_lists
from basketweave.jobs.corrections import CorrectedBaskets, sync_counts
from basketweave.jobs.count_merge import merge_batch
from basketweave.jobs.count_window import DateRange, move_window, create_window_table
from basketweave.jobs.daily_counts import DailyCounts
from basketweave.jobs.erasure import AdviceSnapshot, erase_shoppers
from basketweave.jobs.growing_files import follow_files
from basketweave.jobs.maintained_advice import maintain_advice
from basketweave.jobs.new_lines import IncrementalCounts, count_new_lines
from basketweave.jobs.orders_to_advice import orders_to_advice
from basketweave.jobs.stored import open_table, read_rows, read_totals
from basketweave.operators.counts import count_text_baskets, count_weighted
from basketweave.operators.recommend import recommend
from basketweave.plans.index import all_plans
from basketweave.sources import folders
from basketweave.sources.basket_files import read_baskets, write_baskets
from basketweave.sources.count_files import write_counts
from basketweave.sources.tables import CountTable
from basketweave.streaming.counts import start_pair_counts

log = logging.getLogger("basketweave")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _read_rows(path: str) -> DataFrame:
    return read_rows(_get_session(), path)


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict(), ensure_ascii=False))


def _generate(args: Namespace) -> None:
    """Generate synthetic basket files and audit them for duplicate items."""
    options = {
        "num_items": args.items,
        "min_items": args.min_items,
        "max_items": args.max_items,
        "seed": args.seed,
    }
    print(
        json.dumps(
            basket_files.generate_files(
                _get_session(), args.output, args.baskets, **options
            )
        )
    )


def _audit(args: Namespace) -> None:
    """Report, for each basket file, whether any basket contains duplicate items."""
    _print_rows(
        basket_files.audit_files(_get_session(), args.input).orderBy("file_name")
    )


def _clean(args: Namespace) -> None:
    """Convert a line archive (Parquet) to basket files, removing re-sent lines, duplicate items and empty fields."""
    with temporary_scratch(_get_session()):
        basket_files.clean_files(_read_rows(args.lines), args.output)


def _count_pairs(args: Namespace) -> None:
    """Count item pairs in basket files with the pairs weighting and write a new result directory."""
    basket_files.count_files(
        _get_session(), args.input, args.output, Weighting.PAIRS, args.files
    )


def _count_stripes(args: Namespace) -> None:
    """Count item pairs in basket files with the stripes weighting and write a new result directory."""
    basket_files.count_files(
        _get_session(), args.input, args.output, Weighting.STRIPES, args.files
    )


def _advise(args: Namespace) -> None:
    """Print an item's top pairs from the pairs and stripes result directories."""
    require_valid_item(args.item, max_id=args.max_id)
    paths_by_label = {"pairs": args.pairs_folder, "stripes": args.stripes_folder}
    with temporary_scratch(_get_session()):
        top_pairs = result_folders.advise(
            _get_session(), args.item, paths_by_label, args.report, max_id=args.max_id
        )
        _print_rows(top_pairs.orderBy("folder", "rank"))


def _ingest(args: Namespace) -> None:
    """Load order entries (Parquet) into a new basket table."""
    basket_table.ingest_baskets(_read_rows(args.entries), args.table)


def _append(args: Namespace) -> None:
    """Append basket files to an existing basket table."""
    basket_table.append_baskets(read_baskets(_get_session(), args.input), args.table)


def _export(args: Namespace) -> None:
    """Export a basket table (Parquet) as basket files."""
    write_baskets(_read_rows(args.table), args.output, args.overwrite)


def _import_counts(args: Namespace) -> None:
    """Load the pairs and stripes result directories into a new typed table."""
    paths_by_label = {"pairs": args.pairs_folder, "stripes": args.stripes_folder}
    result_folders.import_counts(_get_session(), paths_by_label, args.table)


def _publish_lists(args: Namespace) -> None:
    """Overwrite the serving table with each item's top ten recommendations from a count table or result directory."""
    publish_lists(read_totals(_get_session(), args.counts), args.table)


def _query_top_pairs(args: Namespace) -> None:
    """Print an item's top ten pairs from any count table or result directory."""
    _print_rows(
        recommend(read_totals(_get_session(), args.counts), args.item).orderBy("rank")
    )


def _export_counts(args: Namespace) -> None:
    """Export the totals of any count table to a result directory."""
    write_counts(
        read_totals(_get_session(), args.counts),
        args.output,
        args.files,
        args.overwrite,
    )


def _merge_baskets(args: Namespace) -> None:
    """Merge the counts of a named batch of baskets into an existing count table, unless already merged."""
    table = CountTable(_get_session(), args.table)
    table.require_exists()
    weighting = Weighting(table.properties["weighting"])
    if args.parquet:
        counts = count_weighted(_read_rows(args.input), weighting)
    else:
        counts = count_text_baskets(
            _get_session().read.text(args.input), weighting, "value"
        )
    merge_batch(table, counts, weighting, args.batch_name)


def _follow_files(args: Namespace) -> None:
    """Incrementally update a count table from new and appended basket files, then publish its recommendations."""
    with temporary_scratch(_get_session()):
        follow_files(_get_session(), args.folder, args.counts, args.lists)


def _maintain_advice(args: Namespace) -> None:
    """Propagate corrections (Parquet) to a working directory's daily counts, text totals and recommendations."""
    with temporary_scratch(_get_session()):
        maintain_advice(
            _read_rows(args.baskets), _read_rows(args.changes), args.work_folder
        )


def _orders_to_advice(args: Namespace) -> None:
    """Run or resume the end-to-end pipeline from order entries (Parquet) to the recommendation table."""
    orders_to_advice(_get_session(), args.entries, args.work_folder)


def _count_new_lines(args: Namespace) -> None:
    """Update a count table with the unprocessed lines of a line archive (Parquet)."""
    with temporary_scratch(_get_session()):
        n_new = count_new_lines(
            IncrementalCounts(_get_session(), args.table), _read_rows(args.lines)
        )
    print(json.dumps({"new_lines": n_new}))


def _refresh_days(args: Namespace) -> None:
    """Recompute the counts for order dates whose baskets (Parquet) have changed."""
    all_days = args.all_days or isinstance(
        open_table(_get_session(), args.baskets), CorrectedBaskets
    )
    days = DailyCounts(_get_session(), args.table).refresh(
        _read_rows(args.baskets), all_days=all_days
    )
    print(json.dumps({"recounted": days}))


def _move_window(args: Namespace) -> None:
    """Create a pair count table for a range of order dates, or slide an existing table's window to that range."""
    table = CountTable(_get_session(), args.table)
    baskets = _read_rows(args.baskets)
    date_range = DateRange(
        date.fromisoformat(args.first_day), date.fromisoformat(args.last_day)
    )
    with temporary_scratch(_get_session()):
        if table.exists:
            move_window(table, baskets, date_range)
        else:
            create_window_table(baskets, args.table, date_range)


def _apply_changes(args: Namespace) -> None:
    """Apply corrections (Parquet) to a working directory's baskets and pair counts, loading baskets on first run."""
    corrected = CorrectedBaskets(_get_session(), f"{args.work_folder}/baskets")
    if not corrected.exists:
        corrected.load(_read_rows(args.baskets))
    with temporary_scratch(_get_session()):
        n_changed = corrected.apply(_read_rows(args.changes))
    sync_counts(
        CountTable(_get_session(), f"{args.work_folder}/counts"),
        corrected,
        Weighting.PAIRS,
    )
    print(json.dumps({"changed_baskets": n_changed}))


def _store_advice(args: Namespace) -> None:
    """Store baskets (Parquet) with their pair counts and serving lists in a folder that erase-shoppers can read."""
    AdviceSnapshot(_get_session(), args.folder).load(_read_rows(args.baskets))


def _erase_shoppers(args: Namespace) -> None:
    """Rewrite a snapshot to a new directory, excluding the shoppers listed in the erasure requests (Parquet)."""
    old_snapshot = AdviceSnapshot(_get_session(), args.folder)
    erase_shoppers(
        old_snapshot,
        _read_rows(args.requests),
        AdviceSnapshot(_get_session(), args.new_folder),
    )
    print(json.dumps({"still_to_delete": old_snapshot.folder}))


def _stream_counts(args: Namespace) -> None:
    """Stream basket files from a landing directory into a count table."""
    start_pair_counts(
        _get_session(), args.inbox, args.work_folder, args.weighting, args.interval
    ).awaitTermination()


def _list_plans(args: Namespace) -> None:
    """List the built-in plans."""
    for name, plan in all_plans().items():
        print(f"{name:30}{inspect.getdoc(plan)}")


def _run_plan(args: Namespace) -> None:
    """Run a plan on a warehouse directory and write its result as Parquet."""
    plan = all_plans().get(args.plan)
    if plan is None:
        raise ValueError(f"there is no plan named {args.plan!r}")
    with folders.new_folder(
        _get_session(), args.output
    ) as staging_dir, temporary_scratch(_get_session()):
        plan(_get_session(), args.data_dir).write.parquet(staging_dir)


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        raise ValueError(message)


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(prog="basketweave", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    generate_parser = add_command("generate", _generate, "output")
    generate_defaults = {
        "--baskets": 50_000,
        "--items": 1000,
        "--min-items": 1,
        "--max-items": 15,
        "--seed": 42,
    }
    for flag, default in generate_defaults.items():
        generate_parser.add_argument(
            flag, type=int, default=default, help="default: %(default)s"
        )
    add_command("audit", _audit, "input")
    add_command("clean", _clean, "lines", "output")
    for name, handler in (("pairs", _count_pairs), ("stripes", _count_stripes)):
        add_command(name, handler, "input", "output").add_argument(
            "--files", type=int, help="write this many files, sorted as a whole"
        )
    advise_parser = add_command(
        "advise", _advise, "item", "pairs_folder", "stripes_folder"
    )
    advise_parser.add_argument("--report", help="a new folder for the unusable lines")
    advise_parser.add_argument(
        "--max-id",
        type=int,
        default=MAX_ITEM_ID,
        help="the highest item number to accept",
    )
    add_command("ingest", _ingest, "entries", "table")
    add_command("append", _append, "input", "table")
    add_command("export", _export, "table", "output").add_argument(
        "--overwrite", action="store_true"
    )
    add_command(
        "import-counts", _import_counts, "pairs_folder", "stripes_folder", "table"
    )
    add_command("publish-lists", _publish_lists, "counts", "table")
    add_command("ask", _query_top_pairs, "item", "counts")
    export_parser = add_command("export-counts", _export_counts, "counts", "output")
    export_parser.add_argument(
        "--files", type=int, help="write this many files, sorted as a whole"
    )
    export_parser.add_argument("--overwrite", action="store_true")
    merge_parser = add_command(
        "merge-baskets", _merge_baskets, "input", "table", "batch_name"
    )
    merge_parser.add_argument(
        "--parquet",
        action="store_true",
        help="the input is a basket table, not text files",
    )
    add_command("follow-files", _follow_files, "folder", "counts", "lists")
    add_command(
        "maintain-advice", _maintain_advice, "baskets", "changes", "work_folder"
    )
    add_command("orders-to-advice", _orders_to_advice, "entries", "work_folder")
    add_command("count-new-lines", _count_new_lines, "lines", "table")
    add_command("refresh-days", _refresh_days, "baskets", "table").add_argument(
        "--all-days",
        action="store_true",
        help="the input is the whole history: empty the days that it lacks",
    )
    add_command(
        "move-window", _move_window, "baskets", "table", "first_day", "last_day"
    )
    add_command("apply-changes", _apply_changes, "baskets", "changes", "work_folder")
    add_command("store-advice", _store_advice, "baskets", "folder")
    add_command("erase-shoppers", _erase_shoppers, "folder", "requests", "new_folder")
    stream_parser = add_command("stream-counts", _stream_counts, "inbox", "work_folder")
    stream_parser.add_argument(
        "--weighting", type=Weighting, choices=list(Weighting), default=Weighting.PAIRS
    )
    stream_parser.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "1 minute"',
    )
    add_command("plans", _list_plans)
    add_command("run", _run_plan, "plan", "data_dir", "output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` and return the exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args = _build_parser().parse_args(argv)
        args.run(args)
    except (ValueError, OSError) as exc:
        log.error("%s", exc)
        return 1
    except Exception:
        log.exception("the job failed")
        return 1
    return 0
