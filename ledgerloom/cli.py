"""Command-line interface: ``ledgerloom COMMAND ...``, with one subcommand per function in ``commands``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.commands import COMMANDS
from ledgerloom.session import build_session
from ledgerloom.streaming import feeds


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then display its result or start the streaming query it returns."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    interval = options.pop("every", None)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = build_session(master)
    result = command(**options)
    if isinstance(result, DataFrame):
        result.show(truncate=60)
    elif isinstance(result, DataStreamWriter) and interval:
        result.trigger(processingTime=interval).start().awaitTermination()
    elif isinstance(result, DataStreamWriter):
        feeds.run_available_now(result)
    elif result is not None:
        print(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Payment, credit, order and queue jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        _add_command_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            command,
        )
    return parser


def _add_command_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add a positional argument for each required parameter and an option for each parameter with a default."""
    signature = inspect.signature(command)
    for parameter in signature.parameters.values():
        if parameter.name == "spark":
            continue
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=parameter.annotation)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            is_boolean = parameter.annotation is bool
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if is_boolean
                else {"type": parameter.annotation}
            )
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)r", **kwargs
            )
    if signature.return_annotation is DataStreamWriter:
        parser.add_argument(
            "--every",
            help="keep running at this interval, as in '30 seconds', instead of catching up",
        )
    parser.set_defaults(command=command)
