"""Command-line interface: `python -m feedgauge <command> <data_dir> [options]`.

Every public function in the plans, jobs and streaming packages whose first parameters are
(spark, data_dir) is exposed as a command. Its remaining parameters become the options.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from feedgauge import jobs, plans, streaming
from feedgauge.operators.experiments.study import ArmPair
from feedgauge.periods import Period, clock_time
from feedgauge.session import build_session
from feedgauge.sources.database import Database
from feedgauge.sources.warehouse import Output
from feedgauge.streaming.runner import Pace

_LEADING_PARAMS = ["spark", "data_dir"]


def arm_pair(text: str) -> ArmPair:
    """Parse a `control,treatment` string into a pair of arm ids."""
    control, treatment = map(int, text.split(","))
    return control, treatment


_PERIOD_OPTION = {"type": Period.parse, "metavar": "FIRST..LAST"}
_TIME_OPTION = {"type": clock_time, "metavar": "TIME"}
_PAIR_OPTION = {"type": arm_pair, "metavar": "CONTROL,TREATMENT"}
_OPTION_TYPES = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    datetime: _TIME_OPTION,
    datetime | str: _TIME_OPTION,
    Period: _PERIOD_OPTION,
    Period | None: _PERIOD_OPTION,
    ArmPair: _PAIR_OPTION,
    Sequence[ArmPair]: {**_PAIR_OPTION, "nargs": "+"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Output: {"metavar": "FOLDER", "required": True},
    Pace: {
        "type": Pace,
        "metavar": "INTERVAL",
        "help": "keep running, as in '15 minutes'",
    },
    Database: {"type": Database, "metavar": "JDBC_URL"},
}


def discover_commands(
    modules: Sequence[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Return the commands in `modules` by name. Defaults to all plan, job and streaming modules."""
    modules = modules or [
        import_module(f"{package.__name__}.{module_info.name}")
        for package in (jobs, streaming, plans)
        for module_info in iter_modules(package.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[: len(_LEADING_PARAMS)]
        == _LEADING_PARAMS
    }


def build_parser(modules: Sequence[ModuleType] = ()) -> argparse.ArgumentParser:
    """Build the parser for all commands. It rejects malformed values before Spark starts."""
    parser = argparse.ArgumentParser(prog="feedgauge")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in discover_commands(modules).items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(function=function)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result as new Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        type_hints = get_type_hints(function)
        for parameter in list(inspect.signature(function).parameters.values())[
            len(_LEADING_PARAMS) :
        ]:
            kwargs = {
                **_required_or_default_kwargs(parameter),
                **_OPTION_TYPES[type_hints[parameter.name]],
            }
            subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Run one command. Exceptions propagate so that a scheduler sees a non-zero exit code."""
    options = vars(build_parser(modules).parse_args(argv))
    function, save_path, num_rows = (
        options.pop(name) for name in ("function", "save", "show")
    )
    result_df = function(SparkSession.getActiveSession() or build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    elif num_rows:
        result_df.show(num_rows, truncate=False)


def _required_or_default_kwargs(parameter: inspect.Parameter) -> dict[str, object]:
    if parameter.default is parameter.empty:
        return {"required": True}
    if parameter.default is None:
        return {}
    return {"default": parameter.default, "help": "default: %(default)s"}
