"""The command line of the corpus plans: ``python -m tenorbook.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tenorbook.llm import plans
from tenorbook.plans.catalogue import (
    discover_plans,
    get_plan_parameters,
    parse_parameters,
)
from tenorbook.session import build_session
from tenorbook.sources.outputs import OutputFolder


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tenorbook.llm",
        description="Prepare a corpus for training language models.",
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in discover_plans([plans]).items():
        command = subparsers.add_parser(
            name, help=plan.__doc__, description=plan.__doc__
        )
        command.set_defaults(plan=plan, set=[])
        command.add_argument(
            "--data",
            required=True,
            help="folder that holds the tables as <table>.parquet",
        )
        command.add_argument(
            "--output",
            help="folder to store the result in; without it the first rows are shown",
        )
        if defaults := ", ".join(
            f"{key}={param.default}" for key, param in get_plan_parameters(plan).items()
        ):
            command.add_argument(
                "--set",
                action="append",
                metavar="NAME=VALUE",
                help=f"a parameter: {defaults}",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the plan selected on the command line."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        parameters = parse_parameters(args.plan, args.set)
    except ValueError as exc:
        parser.error(str(exc))
    spark = build_session(args.master)
    result = args.plan(spark, args.data, **parameters)
    if args.output:
        OutputFolder(spark, args.output).replace(args.plan.__name__, result)
    else:
        result.show(truncate=80)


if __name__ == "__main__":
    main()
