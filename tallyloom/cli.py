"""Run any report or job from the command line. A query's keyword parameters become its options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date

from tallyloom.catalog import QUERIES
from tallyloom.plans.maintenance.layers import layer_reports
from tallyloom.plans.maintenance.load import load_source_files
from tallyloom.plans.maintenance.refresh import refresh_tables
from tallyloom.plans.maintenance.reporting import (
    catch_up,
    ingest_new_rows,
    publish_catalog,
    query_catalog,
    table_freshness,
)
from tallyloom.plans.subscriptions.ledger import run_billing
from tallyloom.plans.web.flow import page_flow
from tallyloom.plans.web.visit_log import store_visit_log
from tallyloom.session import submitted_session

# The steps of the larger jobs, for a scheduler to run one at a time.
STEPS = (
    load_source_files,
    refresh_tables,
    layer_reports,
    publish_catalog,
    ingest_new_rows,
    catch_up,
    table_freshness,
    query_catalog,
    run_billing,
    store_visit_log,
    page_flow,
)
COMMANDS = QUERIES | {step.__name__: step for step in STEPS}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_parser().parse_args(argv))
    name, input_dir, save, show = (
        options.pop(key) for key in ("command", "input_dir", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)

    result = COMMANDS[name](
        submitted_session(f"tallyloom {name}"), input_dir, **options
    )
    if save:
        result.write.parquet(save)
    else:
        result.orderBy(result.columns).show(show, truncate=60)
    if "status" in result.columns and not result.filter("status = 'failed'").isEmpty():
        raise SystemExit("Some tables could not be built.")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyloom", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="QUERY")
    for name, query in COMMANDS.items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.add_argument("input_dir", help="folder that holds the input tables")
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet to this new folder",
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print if not saving",
        )
        for parameter in inspect.signature(query).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                command.add_argument(
                    f"--{parameter.name.replace('_', '-')}", **_option(parameter)
                )
    return parser


def _option(parameter: inspect.Parameter) -> dict:
    kind = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    option = (
        {"action": "store_true"}
        if kind is bool
        else {"type": date.fromisoformat if kind is date else kind}
    )
    if typing.get_origin(parameter.annotation) is tuple:
        option["nargs"] = "+"
    if parameter.default is parameter.empty:
        return option | {"required": True}
    return option | {"default": parameter.default, "help": "default: %(default)s"}
