"""CLI entry point: ``python -m touchledger.llm <report> <data folder> <new output folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from touchledger.llm import queries
from touchledger.session import build_session

REPORTS = (
    queries.page_articles,
    queries.archived_pages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.repeated_lines,
    queries.repeated_passages,
    queries.repeated_bytes,
    queries.simhash_groups,
    queries.benchmark_leaks,
    queries.token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus report and save its result as Parquet."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="touchledger.llm",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(report)}" for name, report in reports.items()
        ),
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("report", choices=reports, metavar="report")
    parser.add_argument("data_dir", help="the folder with the Parquet tables")
    parser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    reports[args.report](spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
