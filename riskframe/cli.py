"""Command-line interface for listing and running batch jobs, ingesting deliveries and running streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.plans import (
    application_model,
    audits,
    cleaning,
    dashboard,
    default_model,
    encodings,
    experiments,
    explanations,
    exploration,
    ingest,
    mart,
    profiles,
    resampling,
    scoring,
    screening,
    serving,
)
from riskframe.plans.bureau_refresh import BureauFeatureStore
from riskframe.session import build_session
from riskframe.sources.catalog import Catalog
from riskframe.sources.outputs import Outputs
from riskframe.streaming.follower import read_parquet_stream
from riskframe.streaming.payments import follow_installment_features
from riskframe.streaming.requests import follow_answers, follow_daily_totals

JOB_MODULES = (
    profiles,
    exploration,
    cleaning,
    encodings,
    resampling,
    mart,
    screening,
    experiments,
    application_model,
    default_model,
    scoring,
    audits,
    serving,
    dashboard,
    explanations,
)

_STREAMING_JOBS = {"answers": follow_answers, "daily-totals": follow_daily_totals}


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose only required parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: func
        for module in JOB_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_required_parameters(func) == ["spark", "data_dir"]
    }


def _get_required_parameters(func: Callable) -> list[str]:
    return [
        name
        for name, param in inspect.signature(func).parameters.items()
        if param.default is param.empty
    ]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_batch_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message).500s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    options.action(build_session(options.master), options).show(truncate=40)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_batch_jobs()[options.job]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, options.data, out_dir=options.out)
        if accepts_out_dir
        else job(spark, options.data)
    )
    return Outputs(spark, options.out).write(options.job, result_df)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    ingest_func = (
        ingest.ingest_untyped_delivery
        if options.infer_types
        else ingest.ingest_delivery
    )
    return ingest_func(
        spark,
        options.delivery,
        options.out,
        **({"tables": options.tables} if options.tables else {}),
    )


def _merge_bureau(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = BureauFeatureStore(spark, options.out)
    store.merge(
        options.name, ingest.read_source_table(spark, options.delivery, "bureau")
    )
    return store.read(options.name)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.table in _STREAMING_JOBS:
        if not options.data:
            raise SystemExit(f"Following {options.table} needs --data")
        scored_df = scoring.score_applicants(Catalog(spark, options.data))
        requests_df = read_parquet_stream(spark, "score_requests", options.inbox)
        streaming_job = _STREAMING_JOBS[options.table](
            requests_df, scored_df, options.out
        )
    else:
        payments_df = read_parquet_stream(spark, "installments_payments", options.inbox)
        streaming_job = follow_installment_features(payments_df, options.out)
    if options.every:
        streaming_job.start(processingTime=options.every).awaitTermination()
    return streaming_job.catch_up()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Credit-risk scoring jobs for Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the batch jobs")

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--out", required=True, help="folder for tables, models and reports"
        )
        subparser.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        return subparser

    run_cmd = add_command("run", _run, "run a batch job and store its result")
    run_cmd.add_argument("job", choices=discover_batch_jobs(), metavar="JOB")
    run_cmd.add_argument("--data", required=True, help="folder of input tables")

    ingest_cmd = add_command("ingest", _ingest, "load a delivery of CSV files")
    ingest_cmd.add_argument(
        "--delivery", required=True, help="folder of <table>.csv files"
    )
    ingest_cmd.add_argument("--tables", nargs="+", help="load only these tables")
    ingest_cmd.add_argument(
        "--infer-types",
        action="store_true",
        help="infer types instead of using the declared ones",
    )

    merge_cmd = add_command(
        "merge-bureau",
        _merge_bureau,
        "merge a bureau delivery into the stored debt features",
    )
    merge_cmd.add_argument(
        "name", help="name of the delivery; each name is merged once"
    )
    merge_cmd.add_argument(
        "--delivery", required=True, help="folder that holds bureau.csv"
    )

    follow_cmd = add_command(
        "follow", _run_stream, "keep a table current from arriving Parquet files"
    )
    follow_cmd.add_argument("table", choices=[*_STREAMING_JOBS, "installment-features"])
    follow_cmd.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    follow_cmd.add_argument(
        "--data", help="folder with the applicants and the served model, for requests"
    )
    follow_cmd.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser
