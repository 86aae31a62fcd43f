"""Run a job: ``python -m sheetmill JOB --data-dir IN --output-dir OUT``."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException

from sheetmill.jobs import JOBS
from sheetmill.operators.reading import ReadingRules
from sheetmill.plans.filling.courses import fill_form
from sheetmill.session import build_session
from sheetmill.sinks.tables import Output

_PREVIEW_ROWS = 20
_PREVIEW_CHARS = 40


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the job named in ``argv``. Return exit code 1 if an input is missing or invalid."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, master, report_dir = (
        options.pop(key, None) for key in ("job", "master", "report_dir")
    )
    spark = build_session(master)
    try:
        result = jobs[name](spark, **options)
    except (FileNotFoundError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(f"missing input: {error}", file=sys.stderr)
        return 1
    except ValueError as error:
        print(f"cannot run {name}: {error}", file=sys.stderr)
        return 1

    if report_dir:
        Output(spark, report_dir).publish(**{name: result})
    if output_dir := options.get("output_dir", report_dir):
        for table in Output(spark, output_dir).tables():
            totals = table.current().totals or {"n_rows": table.read().count()}
            print(
                f"{table.path}:",
                *(f"{metric}={total}" for metric, total in totals.items()),
            )
    else:
        result.show(_PREVIEW_ROWS, _PREVIEW_CHARS)
    return 0


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="sheetmill", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description, parameters = _get_job_interface(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description.replace("``", ""),
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        for parameter in parameters.values():
            _add_option(subparser, parameter)
        if "output_dir" not in parameters:
            subparser.add_argument(
                "--output-dir",
                dest="report_dir",
                help="store the result instead of showing it",
            )
        subparser.add_argument(
            "--master", help="where to run, if spark-submit does not say"
        )
    return parser


def _get_job_interface(job: Callable) -> tuple[str, dict[str, inspect.Parameter]]:
    """Return a job's description and parameters. Course jobs forward options to ``fill_form``."""
    description = inspect.getdoc(job)
    parameters = dict(inspect.signature(job).parameters)
    if "options" in parameters:
        details, parameters = _get_job_interface(fill_form)
        del parameters["form_id"]
        return f"{description}\n\n{details}", parameters
    del parameters["spark"]
    if parameters.pop("rules", None):
        description += f"\n\n{inspect.getdoc(ReadingRules)}"
        parameters |= inspect.signature(ReadingRules).parameters
    return description, parameters


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
        return
    if get_origin(param_type) is Sequence:
        type_kwargs = {"nargs": "+"}
    elif get_origin(param_type) is Mapping:
        type_kwargs = {"type": json.loads, "metavar": "JSON_OBJECT"}
    else:
        type_kwargs = {"type": date.fromisoformat if param_type is date else param_type}
    has_default = parameter.default is not parameter.empty
    parser.add_argument(
        flag,
        required=parameter.name == "output_dir" or not has_default,
        help=(
            f"default: {parameter.default}"
            if has_default and parameter.default
            else None
        ),
        **type_kwargs,
    )
