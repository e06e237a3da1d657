"""Command-line interface. See ``python -m tenorbook --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tenorbook.jobs.agreement_load import run_agreement_load
from tenorbook.jobs.change_merge import AgreementTable, RiskScoreTable
from tenorbook.jobs.customer_extracts import CustomerExtracts
from tenorbook.jobs.payment_merge import PaymentTable
from tenorbook.plans.catalogue import (
    discover_plans,
    get_plan_parameters,
    parse_parameters,
    load_reference_sql,
)
from tenorbook.reports.bundle import write_report_bundle
from tenorbook.session import build_session
from tenorbook.sources.book import SCHEMAS, Book
from tenorbook.sources.databases import LOCATION_SETTING, configured_store
from tenorbook.sources.outputs import OutputFolder
from tenorbook.streaming.agreements import ErrorMonitor, ExportCleaner, RiskScorer
from tenorbook.streaming.feeds import open_stream
from tenorbook.streaming.payments import (
    ClosureAlerts,
    DailyCollections,
    DormancyWatch,
    PaymentIngest,
    RollingLateRate,
)

STREAM_JOBS = {
    "clean-exports": ExportCleaner,
    "error-monitor": ErrorMonitor,
    "risk-scores": RiskScorer,
    "payment-ingest": PaymentIngest,
    "daily-collections": DailyCollections,
    "late-rate": RollingLateRate,
    "dormancy": DormancyWatch,
    "closure-alerts": ClosureAlerts,
}

_BOOK_HELP = "folder that holds the book's tables as <table>.parquet"


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(
        arguments.master,
        {LOCATION_SETTING: arguments.store} if arguments.store else None,
    )


def _list_plans(_: argparse.Namespace) -> None:
    """List the available plans."""
    for name, plan in discover_plans().items():
        print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")


def _describe_plan(arguments: argparse.Namespace) -> None:
    """Describe a plan's purpose, parameters and output."""
    plan = discover_plans()[arguments.plan]
    print(inspect.getdoc(plan))
    if parameters := get_plan_parameters(plan):
        print(
            "\nParameters:",
            ", ".join(
                f"{name}={parameter.default}" for name, parameter in parameters.items()
            ),
        )
    if sql := load_reference_sql(arguments.plan):
        print(f"\nIts result, stated as DuckDB SQL:\n\n{sql}")


def _run_plan(arguments: argparse.Namespace) -> None:
    """Run a plan on a loan book."""
    plan = discover_plans()[arguments.plan]
    try:
        parameters = parse_parameters(plan, arguments.set)
    except ValueError as exc:
        raise SystemExit(str(exc)) from None
    spark = _create_session(arguments)
    result_df = plan(spark, arguments.data, **parameters)
    if arguments.output:
        OutputFolder(spark, arguments.output).replace(arguments.plan, result_df)
    else:
        result_df.show(truncate=False)


def _load_exports(arguments: argparse.Namespace) -> None:
    """Load CSV export files, overwriting the outputs of the previous load."""
    run_agreement_load(
        _create_session(arguments), arguments.source, arguments.output, arguments.csv
    )


def _extract_customers(arguments: argparse.Namespace) -> None:
    """Write the three customer balance extracts from tables in the configured store."""
    spark = _create_session(arguments)
    extracts = CustomerExtracts(OutputFolder(spark, arguments.output))
    extracts.replace(
        configured_store(spark), arguments.customers, arguments.accounts, arguments.id
    )


def _merge_changes(arguments: argparse.Namespace) -> None:
    """Merge a batch of changes into the agreement and risk score tables, which are seeded from the loan book."""
    spark = _create_session(arguments)
    outputs = OutputFolder(spark, arguments.output)
    ledger_df = Book(spark, arguments.data).agreements
    changes_df = spark.read.schema(SCHEMAS["agreement_changes"]).parquet(
        arguments.source
    )
    agreement_table = AgreementTable(outputs)
    score_table = RiskScoreTable(outputs)
    agreement_table.create(ledger_df)
    agreement_table.merge(arguments.batch, changes_df)
    score_table.create(ledger_df)
    score_table.apply(arguments.batch, changes_df)
    score_table.log_batch(arguments.batch)


def _merge_payments(arguments: argparse.Namespace) -> None:
    """Merge a payment feed batch into the payment table, which is seeded from the loan book."""
    spark = _create_session(arguments)
    payment_table = PaymentTable(OutputFolder(spark, arguments.output))
    payment_table.create(Book(spark, arguments.data).payments)
    payment_table.merge(
        arguments.batch,
        spark.read.schema(SCHEMAS["payment_feed"]).parquet(arguments.source),
    )


def _run_stream_job(arguments: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job_class = STREAM_JOBS[arguments.job]
    if len(arguments.source) != len(job_class.streams):
        raise SystemExit(
            f"{arguments.job} needs one --source path for each of: {', '.join(job_class.streams)}."
        )
    if job_class.static_tables and not arguments.data:
        raise SystemExit(
            f"{arguments.job} needs --data for: {', '.join(job_class.static_tables)}."
        )
    spark = _create_session(arguments)
    streams = [
        open_stream(spark, name, path)
        for name, path in zip(job_class.streams, arguments.source)
    ]
    static_tables = [
        Book(spark, arguments.data).table(name) for name in job_class.static_tables
    ]
    job = job_class(OutputFolder(spark, arguments.output), *static_tables)
    job.start(*streams, every=arguments.every).awaitTermination()
    job.result().show(truncate=False)


def _write_report(arguments: argparse.Namespace) -> None:
    """Write a Parquet table as HTML, text and CSV."""
    template = arguments.template.read_text("utf-8") if arguments.template else None
    spark = _create_session(arguments)
    outputs = OutputFolder(spark, arguments.output)
    write_report_bundle(
        spark.read.parquet(arguments.table),
        outputs,
        arguments.title,
        arguments.order_by,
        template,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tenorbook", description="Loan-book analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    parser.add_argument(
        "--store",
        help="where named tables live: a folder, catalog:<namespace> or a JDBC URL",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None], **options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option, help_text in options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    add_command("list", _list_plans)
    add_command("describe", _describe_plan).add_argument(
        "plan", choices=discover_plans(), metavar="PLAN"
    )

    run = add_command("run", _run_plan, data=_BOOK_HELP)
    run.add_argument("plan", choices=discover_plans(), metavar="PLAN")
    run.add_argument(
        "--output",
        help="folder to store the result in; without it the first rows are shown",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the plan",
    )

    load = add_command(
        "load",
        _load_exports,
        source="CSV file, or folder of them",
        output="folder for the load's outputs",
    )
    load.add_argument(
        "--csv",
        action="store_true",
        help="write the export by asset type as CSV, for spreadsheets",
    )

    add_command(
        "extract-customers",
        _extract_customers,
        customers="name of the table of customers",
        accounts="name of the table of account rows",
        id="the customer id to look up",
        output="folder for the extracts",
    )

    merge_options = {
        "data": _BOOK_HELP,
        "source": "the batch, as Parquet",
        "batch": "a name for the batch, under which it may be run again, also with more rows",
        "output": "folder of the stored tables",
    }
    add_command("merge-changes", _merge_changes, **merge_options)
    add_command("merge-payments", _merge_payments, **merge_options)

    stream = add_command(
        "stream", _run_stream_job, output="folder for the job's tables and checkpoint"
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--source",
        action="append",
        required=True,
        help="folder in which a stream's files land",
    )
    stream.add_argument("--data", help=_BOOK_HELP)
    stream.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )

    report = add_command(
        "report",
        _write_report,
        table="Parquet file or folder",
        output="folder for the reports",
    )
    report.add_argument("--title", default="Report")
    report.add_argument("--order-by", nargs="*", default=[], metavar="COLUMN")
    report.add_argument(
        "--template", type=Path, help="page template for the HTML report"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tenorbook").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.action(arguments)


if __name__ == "__main__":
    main()
