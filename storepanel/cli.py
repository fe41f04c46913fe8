"""Command-line interface for running jobs."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from storepanel.plans import (
    competition,
    evaluation,
    exploration,
    forecasts,
    ingestion,
    preparation,
    report,
    store_series,
    updates,
)
from storepanel.session import build_session
from storepanel.sources.tables import OutputFolder
from storepanel.streaming import activity, deliveries, monitor, reports
from storepanel.streaming.runner import Pace

BATCH_MODULES = (
    ingestion,
    report,
    preparation,
    exploration,
    store_series,
    competition,
    updates,
)
MODEL_MODULES = (forecasts, evaluation)
STREAM_MODULES = (deliveries, reports, activity, monitor)

# Maps a job parameter's type annotation to the function that parses its command-line value.
OPTION_TYPES = {
    int: int,
    int | None: int,
    str: str,
    datetime.date: datetime.date.fromisoformat,
}

# Job parameters exposed as positional arguments.
SOURCE_OPTIONS = {
    "data_dir": "the folder that holds the inputs",
    "sales_path": "a CSV file of daily sales, or a folder of them",
    "stores_path": "a CSV file of store attributes, or a folder of them",
}
PATH_OPTIONS = (*SOURCE_OPTIONS, "output_dir")


def discover_jobs() -> dict[str, Callable]:
    """Return the job modules' public functions whose first parameter is ``spark``, by name."""
    return {
        name: job
        for module in BATCH_MODULES + MODEL_MODULES + STREAM_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(job).parameters)) == "spark"
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option per parameter of a supported type."""
    parser = argparse.ArgumentParser(
        prog="storepanel", description="Run a store sales job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        parameters = inspect.signature(job).parameters
        for source in (
            parameter for parameter in parameters if parameter in SOURCE_OPTIONS
        ):
            subparser.add_argument(source, help=SOURCE_OPTIONS[source])
        subparser.add_argument(
            "--output",
            required="output_dir" in parameters
            and parameters["output_dir"].default is not None,
            help="the folder to store tables in; without it, nothing is kept",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        if "pace" in parameters:
            subparser.add_argument(
                "--files-per-batch", type=int, default=Pace.files_per_batch
            )
            subparser.add_argument(
                "--interval", help='keep running and poll, e.g. "5 minutes"'
            )
        for parameter in parameters.values():
            if (
                parameter.annotation in OPTION_TYPES
                and parameter.name not in PATH_OPTIONS
            ):
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=OPTION_TYPES[parameter.annotation],
                    default=parameter.default,
                    required=required,
                    help=None if required else "default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, optionally write its result, and print the first rows."""
    options = vars(build_parser().parse_args(argv))
    job_name, output_dir, num_rows = (
        options.pop(option) for option in ("job", "output", "show")
    )
    job = discover_jobs()[job_name]
    parameters = inspect.signature(job).parameters
    if "pace" in parameters:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    if "output_dir" in parameters:
        options["output_dir"] = output_dir

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("storepanel").setLevel(logging.INFO)
    spark = build_session(f"storepanel {job_name}")
    result = job(spark, **options)
    if output_dir and "output_dir" not in parameters:
        result = OutputFolder(spark, output_dir).publish(job_name, result)
    result.show(num_rows, truncate=40)
