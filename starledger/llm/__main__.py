"""Run one text job over a folder of tables: ``python -m starledger.llm JOB TABLES OUTPUT``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starledger.llm import jobs
from starledger.sources.scratch import Workspace

JOBS = (
    jobs.license_scan,
    jobs.language_predictions,
    jobs.quality_scores,
    jobs.benchmark_contamination,
    jobs.document_fingerprints,
    jobs.near_duplicate_groups,
    jobs.near_duplicate_links,
    jobs.repeated_passages,
    jobs.token_ids,
    jobs.formatted_conversations,
    jobs.training_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and write its result as Parquet."""
    parser = ArgumentParser(
        prog="starledger.llm", description="Jobs over a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "tables", help="folder with documents.parquet and what else the job reads"
        )
        job_parser.add_argument("output", help="new folder for the result, as Parquet")
    options = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("corpus")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    with Workspace(spark):
        options.job(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
