"""Run a job on a folder of input tables."""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from functools import partial
from typing import Any

from spokecast.catalog import Jobs, get_jobs
from spokecast.session import build_session
from spokecast.sources.files import MissingInputError


def _apply_override(default: Any, override: Any) -> Any:
    """Override a default with a parsed JSON value, merging dataclass fields recursively."""
    if dataclasses.is_dataclass(default):
        changes = {
            name: _apply_override(getattr(default, name), value)
            for name, value in override.items()
        }
        return dataclasses.replace(default, **changes)
    return tuple(override) if isinstance(default, tuple) else override


def _parse_option(default: Any, text: str) -> Any:
    try:
        if dataclasses.is_dataclass(default) or isinstance(default, (tuple, bool)):
            return _apply_override(default, json.loads(text))
        if isinstance(default, dt.date):
            return dt.date.fromisoformat(text)
        return text if default is None else type(default)(text)
    except (AttributeError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def build_parser(available: Jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="spokecast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(available.items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("data_dir", help="the folder of the inputs")
        subparser.add_argument(
            "--save", metavar="PATH", help="store the result here as Parquet"
        )
        subparser.add_argument(
            "--show", metavar="N", type=int, default=20, help="rows to print"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            default = parameter.default
            help_default = (
                dataclasses.asdict(default)
                if dataclasses.is_dataclass(default)
                else default
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=partial(_parse_option, default),
                default=default,
                help=f"default: {json.dumps(help_default, default=str)}",
            )
    return parser


def main(argv: Sequence[str] | None = None, available: Jobs | None = None) -> int:
    """Run the selected job, print or save its result, and return the exit code."""
    available = available or get_jobs()
    options = vars(build_parser(available).parse_args(argv))
    job = available[options.pop("job")]
    output_path = options.pop("save")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("spokecast").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), **options)
    except MissingInputError as error:
        print(f"spokecast: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    elif rows_to_show:
        result_df.show(rows_to_show, truncate=False)
    return 0
