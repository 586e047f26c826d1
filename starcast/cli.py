"""Command-line interface: ``python -m starcast JOB INPUT [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starcast.catalog import chain, workflows
from starcast.catalog.study import DEFAULT_SETTINGS, StudySettings
from starcast.models.tuning import PenaltyGrid
from starcast.plans import all_jobs
from starcast.session import build_session
from starcast.sources.feed import DEFAULT_BATCHES
from starcast.sources.table import Output

# Commands whose input is a folder of CSV files rather than a folder of tables.
CSV_COMMANDS = {
    "load": workflows.load,
    "prepare": workflows.prepare,
    "analyse": workflows.analyse,
    "report": workflows.report,
}

# Commands that run a single pipeline step on the previous step's output tables.
STEP_COMMANDS = {
    "clean": chain.clean,
    "split": chain.split,
    "refit": chain.refit,
    "score": chain.score,
    "summarise": chain.summarise_scores,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result if an output folder is given, and show the first rows."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)

    spark = build_session(f"starcast {args.command}")
    result = args.job(spark, args.input, **_get_job_arguments(args))
    if args.output_dir and args.command in all_jobs():
        table = Output(spark, args.output_dir).table(f"results/{args.command}")
        result = table.replace(result)
    result.show(args.show, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starcast")
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in (CSV_COMMANDS | STEP_COMMANDS | all_jobs()).items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        _add_options(subparser, job, reads_csv=name in CSV_COMMANDS)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame], reads_csv: bool
) -> None:
    job_params = inspect.signature(job).parameters
    parser.set_defaults(job=job)
    parser.add_argument(
        "input", help="folder of CSV files" if reads_csv else "folder of tables"
    )
    required = (
        "output_dir" in job_params and job_params["output_dir"].default is not None
    )
    parser.add_argument(
        "--output-dir", required=required, help="folder for the written tables"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    if "settings" in job_params:
        parser.add_argument("--seed", type=int, default=DEFAULT_SETTINGS.seed)
        parser.add_argument(
            "--holdout-share", type=float, default=DEFAULT_SETTINGS.holdout_share
        )
        parser.add_argument(
            "--largest-penalty", type=float, default=DEFAULT_SETTINGS.grid.largest
        )
        parser.add_argument(
            "--penalty-step", type=float, default=DEFAULT_SETTINGS.grid.step
        )
    if "batches" in job_params:
        parser.add_argument("--batches", type=int, default=DEFAULT_BATCHES)
    if "multiline" in job_params:
        parser.add_argument(
            "--multiline", action="store_true", help="allow quoted line breaks"
        )
    if "app" in job_params:
        parser.add_argument("--app", help="name of the app to look up")


def _get_job_arguments(args: argparse.Namespace) -> dict[str, object]:
    job_params = inspect.signature(args.job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in job_params
    }
    if "settings" in job_params:
        grid = PenaltyGrid(args.largest_penalty, args.penalty_step)
        job_kwargs["settings"] = StudySettings(args.seed, args.holdout_share, grid)
    return job_kwargs
