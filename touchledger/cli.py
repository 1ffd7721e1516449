"""Command-line interface: ``python -m touchledger <command>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchledger.errors import InputError
from touchledger.functions.parsing import MISSING_TOKENS
from touchledger.plans.attribute import run_attribution
from touchledger.plans.clean import run_cleaning
from touchledger.plans.publish import run_publishing
from touchledger.plans.refresh import OutputLayout, run_refresh
from touchledger.queries import (
    attribution,
    audiences,
    audits,
    estimates,
    incremental,
    ingestion,
    journey_models,
    kpis,
    models,
    profiling,
    star,
)
from touchledger.session import build_session
from touchledger.sources.csv_files import ExportFormat
from touchledger.sources.storage import exists
from touchledger.sources.warehouse import FILE_FORMATS, write_data_set
from touchledger.taxonomy import LOCAL_ZONE

_REPORT_MODULES = (
    ingestion,
    profiling,
    attribution,
    journey_models,
    kpis,
    star,
    audits,
    audiences,
    estimates,
    incremental,
    models,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _REPORT_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _export_format(args: argparse.Namespace) -> ExportFormat:
    tokens = () if args.keep_missing_tokens else MISSING_TOKENS
    parsing_flags = args.text_ids, args.float_numbers, args.extra_columns
    return ExportFormat(
        tokens, args.time_format, not args.single_line, args.file_names, *parsing_flags
    )


def _print_report(report: dict) -> None:
    print(json.dumps(report, indent=2, default=str))


def _show_or_save(df: DataFrame, args: argparse.Namespace) -> None:
    if not args.save_to:
        df.show(args.rows, truncate=60)
    elif exists(df.sparkSession, args.save_to):
        raise InputError(f"{args.save_to} exists already; name a new folder")
    else:
        write_data_set(df, args.save_to, args.format)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    reports = run_refresh(
        spark,
        args.raw_dir,
        args.output_dir,
        resume=not args.start_over,
        zone=args.zone,
        style=_export_format(args),
        export_format=args.format,
    )
    _print_report(reports)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    clean_dir = OutputLayout(spark, args.output_dir).clean_dir
    report = run_cleaning(
        spark, args.raw_dir, clean_dir, args.zone, _export_format(args)
    )
    _print_report(asdict(report))


def _attribute(spark: SparkSession, args: argparse.Namespace) -> None:
    layout = OutputLayout(spark, args.output_dir)
    _print_report(
        asdict(run_attribution(layout.clean_dir, layout.warehouse, layout.models_dir))
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    layout = OutputLayout(spark, args.output_dir)
    _print_report(
        asdict(run_publishing(layout.warehouse, layout.export_dir, args.format))
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_or_save(
        OutputLayout(spark, args.output_dir).open_for_sql().sql(args.statement), args
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    report = REPORTS[args.name]
    if args.store_in:
        if "output_dir" not in inspect.signature(report).parameters:
            raise InputError(
                f"{args.name} stores no tables; use --save-to for its result"
            )
        report = partial(report, output_dir=args.store_in)
    _show_or_save(report(spark, args.data_dir), args)


def _build_parser() -> argparse.ArgumentParser:
    raw_opts, output_opts, format_opts, result_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    raw_opts.add_argument("raw_dir", help="the folder with the three raw CSV exports")
    raw_opts.add_argument(
        "--file-names",
        nargs=3,
        default=ExportFormat.file_names,
        metavar=("TOUCHES", "ORDERS", "SPEND"),
        help="the names of the exports in that folder",
    )
    raw_opts.add_argument(
        "--zone", default=LOCAL_ZONE, help="the time zone of the exports"
    )
    raw_opts.add_argument(
        "--time-format", help="a Spark datetime pattern, for times that aren't ISO"
    )
    raw_opts.add_argument(
        "--keep-missing-tokens", action="store_true", help="read NA and null as text"
    )
    raw_opts.add_argument(
        "--single-line", action="store_true", help="no field holds a line break"
    )
    raw_opts.add_argument(
        "--text-ids", action="store_true", help="ids are text, not whole numbers"
    )
    raw_opts.add_argument(
        "--float-numbers", action="store_true", help="accept 19.999 and 450000.0"
    )
    raw_opts.add_argument(
        "--extra-columns", action="store_true", help="keep further columns"
    )
    output_opts.add_argument(
        "output_dir", help="the folder that holds the results of all stages"
    )
    format_opts.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    result_opts.add_argument("--save-to", help="a new folder for the whole result")
    result_opts.add_argument(
        "--rows", type=int, default=50, help="how many rows to show otherwise"
    )

    parser = argparse.ArgumentParser(
        prog="touchledger", description="Marketing attribution."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            parents=parents,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command(
        "refresh", _refresh, "run all three stages", raw_opts, output_opts, format_opts
    )
    refresh.add_argument(
        "--start-over", action="store_true", help="don't resume a stopped run"
    )
    add_command("clean", _clean, "clean the raw exports", raw_opts, output_opts)
    add_command(
        "attribute",
        _attribute,
        "load the clean data and credit the channels",
        output_opts,
    )
    add_command(
        "publish",
        _publish,
        "build and export KPIs and the star schema",
        output_opts,
        format_opts,
    )
    sql = add_command(
        "sql", _sql, "query the stored tables", output_opts, result_opts, format_opts
    )
    sql.add_argument("statement")
    report = add_command(
        "report", _report, "run a report on Parquet tables", result_opts, format_opts
    )
    report.add_argument("name", choices=REPORTS, metavar="name")
    report.add_argument("data_dir", help="the folder with the Parquet tables")
    report.add_argument(
        "--store-in", help="a lasting folder for the tables that the report stores"
    )
    report.epilog = "\n".join(
        f"{name}: {inspect.getdoc(func)}" for name, func in REPORTS.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input, exit with an error message instead of a traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("touchledger").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except InputError as error:
        raise SystemExit(f"touchledger: {error}") from error
