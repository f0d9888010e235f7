"""Command-line interface: `python -m deedwatch.llm REPORT --data-dir FOLDER [--output FOLDER]`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from deedwatch.llm import queries
from deedwatch.sources.workspace import passing_stages

REPORTS = (
    queries.benchmark_decontamination,
    queries.language_model_scores,
    queries.minimax_shards,
    queries.near_duplicate_classes,
    queries.quality_verdicts,
    queries.secret_scan,
    queries.sequence_packing,
    queries.substring_dedup,
    queries.suffix_array_dedup,
    queries.toxicity_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report and write or show its result."""
    parser = argparse.ArgumentParser(
        prog="deedwatch.llm", description="Reports on a training corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder of documents.parquet and the other tables",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, rows are shown",
        )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(
        f"deedwatch {args.report.__name__}"
    ).getOrCreate()
    with passing_stages(spark):
        result_df = args.report(spark, args.data_dir)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=40)


if __name__ == "__main__":
    main()
