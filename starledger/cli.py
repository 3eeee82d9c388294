"""Command-line interface for running jobs from a shell or through ``spark-submit``."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starledger import settings
from starledger.operators import evaluation
from starledger.plans import (
    cleaning,
    corrections,
    customers,
    deliveries,
    exports,
    features,
    forecasts,
    full_run,
    intake,
    models,
    quality,
    repairs,
    reports,
    scoring,
    star,
)
from starledger.runtime import create_literal_df, session_setting
from starledger.sources.csv_tables import write_csv
from starledger.sources.scratch import Workspace
from starledger.sources.versioned import VersionedTable
from starledger.streaming import appends, totals
from starledger.streaming.job import StreamJob
from starledger.warehouse import Warehouse

_WAREHOUSE_MODULES = (full_run, deliveries, quality, cleaning, star, exports, reports)
_UPDATE_MODULES = (corrections, intake, repairs)
_MODEL_MODULES = (customers, features, models, scoring, forecasts)

BATCH_JOBS = {
    name: job
    for module in (*_WAREHOUSE_MODULES, *_UPDATE_MODULES, *_MODEL_MODULES)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and not name.startswith("_")
    and job.__module__ == module.__name__
    and list(inspect.signature(job).parameters)[:2] == ["spark", "folder"]
}

STREAM_JOBS = {
    "csv_ingest": appends.CsvIngest,
    "fact_export": appends.FactExport,
    "distinct_fact": appends.DistinctFact,
    "score_sales": appends.ScoreSales,
    "quality_monitor": totals.QualityMonitor,
    "sales_by_income_region": totals.SalesByIncomeRegion,
    "top_product_per_region": totals.TopProductPerRegion,
    "customer_labels": totals.CustomerLabels,
}

METRICS = {
    "auc_exact": evaluation.exact_auc,
    "auc_approx": evaluation.approx_auc,
    "roc_curve": evaluation.roc_curve,
    "threshold_sweep": evaluation.threshold_sweep,
    "confusion_matrix": evaluation.confusion_matrix,
    "weighted_precision_recall": evaluation.precision_recall,
}

# Optional job parameters, mapped to their type and help text.
_JOB_OPTIONS = {
    "output": (
        str,
        "folder for the tables that the job stores; scratch space if not given",
    ),
    "seed": (int, "seed of the random split"),
    "new_from": (str, "the date from which loaded sales count as new"),
    "n_folds": (int, "number of folds"),
    "parallelism": (int, "models to fit at a time"),
    "n_rows": (int, "rows per table"),
    "load": (str, "name of this load; a known name repeats that load"),
    "loaded_from": (str, "the load date from which products and places count as late"),
    "first_purchase_from": (
        str,
        "the first purchase from which customers count as late",
    ),
    "train_year": (int, "the year to learn from; the year after it is the test"),
}

# Flags shared by all jobs, mapped to the session settings they override.
_SETTING_OPTIONS = {
    "--max-categories": settings.MAX_CATEGORIES,
    "--csv-types": settings.CSV_TYPES,
    "--csv-schema": settings.CSV_SCHEMA,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and show or save its result."""
    options = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName("starledger").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    with Workspace(spark), ExitStack() as stack:
        for setting in _SETTING_OPTIONS.values():
            if value := getattr(options, setting.key):
                stack.enter_context(session_setting(spark, setting.key, value))
        _output_result(options.action(spark, options), options)


def _output_result(result: DataFrame, options: Namespace) -> None:
    if not options.save:
        result.show(options.show, truncate=False)
    elif options.save.endswith(".csv"):
        write_csv(result, options.save)
    else:
        result.write.parquet(options.save)


def _run(job: Callable, spark: SparkSession, options: Namespace) -> DataFrame:
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in _JOB_OPTIONS
    }
    return job(spark, options.folder, **job_kwargs)


def _stream(
    job_type: type[StreamJob], spark: SparkSession, options: Namespace
) -> DataFrame:
    job = job_type(Warehouse.open(spark, options.folder), options.output)
    stream_df = job.arrivals(options.landing, maxBytesPerTrigger=options.batch_bytes)
    job.start(stream_df, options.every).awaitTermination()
    return job.result()


def _evaluate(measure: Callable, spark: SparkSession, options: Namespace) -> DataFrame:
    return measure(spark.read.parquet(options.scored).where(options.where))


def _inspect(listing: Callable, spark: SparkSession, options: Namespace) -> DataFrame:
    folders = listing(VersionedTable(spark, options.table))
    return create_literal_df(spark, [[folder] for folder in folders], "folder string")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starledger", description="Jobs over a sales star schema."
    )
    commands = parser.add_subparsers(required=True)

    def add_jobs(command: str, summary: str, jobs: dict, action: Callable) -> dict:
        subparsers = commands.add_parser(command, help=summary).add_subparsers(
            required=True, metavar="JOB"
        )
        parsers = {}
        for name, job in jobs.items():
            description = inspect.getdoc(job).replace("``", "")
            job_parser = subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            )
            job_parser.set_defaults(action=partial(action, job))
            job_parser.add_argument(
                "--save", help="new folder for the result: CSV if *.csv, else Parquet"
            )
            job_parser.add_argument(
                "--show", type=int, default=50, help="rows to print without --save"
            )
            for flag, setting in _SETTING_OPTIONS.items():
                job_parser.add_argument(
                    flag, dest=setting.key, metavar="VALUE", help=setting.purpose
                )
            parsers[job] = job_parser
        return parsers

    for job, job_parser in add_jobs("run", "run a batch job", BATCH_JOBS, _run).items():
        job_parser.add_argument(
            "folder", help="folder of the raw tables, as Parquet or CSV"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type, help_text = _JOB_OPTIONS[parameter.name]
            flag = f"--{parameter.name.replace('_', '-')}"
            job_parser.add_argument(
                flag, type=arg_type, default=parameter.default, help=help_text
            )

    for job_parser in add_jobs(
        "stream", "keep a table current", STREAM_JOBS, _stream
    ).values():
        job_parser.add_argument(
            "folder", help="folder of the raw tables, for the dimensions"
        )
        job_parser.add_argument(
            "landing", help="folder in which new Parquet files arrive"
        )
        job_parser.add_argument(
            "output", help="folder for the job's tables and its checkpoint"
        )
        job_parser.add_argument(
            "--every", help="keep running, e.g. '5 minutes'; else catch up and stop"
        )
        job_parser.add_argument(
            "--batch-bytes", type=int, default=2**36, help="input per batch, at most"
        )

    for job_parser in add_jobs(
        "evaluate", "measure stored predictions", METRICS, _evaluate
    ).values():
        job_parser.add_argument(
            "scored", help="Parquet table with label, probability and prediction"
        )
        job_parser.add_argument(
            "--where", default="true", help="rows to measure, e.g. \"split = 'test'\""
        )

    listings = {"unused_folders": VersionedTable.unused_folders}
    for job_parser in add_jobs(
        "inspect", "look into a stored table", listings, _inspect
    ).values():
        job_parser.add_argument(
            "table", help="folder of an upserted table or of running totals"
        )
    return parser
