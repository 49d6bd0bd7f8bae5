"""Command-line interface."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tallyboard.analytics import jobs as analytics
from tallyboard.functions.dates import DAY_FIRST
from tallyboard.incremental import jobs as incremental
from tallyboard.ingest import exchange
from tallyboard.ingest import jobs as ingest
from tallyboard.models import jobs as models
from tallyboard.operators.columns import MissingColumnsError
from tallyboard.plans import jobs as plans
from tallyboard.plans.config import ScorecardConfig
from tallyboard.plans.scorecard import FACTS, ROSTER_TABLE
from tallyboard.profiling import jobs as profiling
from tallyboard.quality import jobs as quality
from tallyboard.quality.date_orders import reconcile_date_orders
from tallyboard.session import build_session
from tallyboard.sinks.outputs import RunOutput
from tallyboard.sources.catalog import FLAT_SOURCES, SOURCES, UPLOADS
from tallyboard.streaming import jobs as streaming

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

FAULTS_FOUND, BAD_INPUT = 1, 2


def _discover_jobs(*modules: ModuleType) -> list[Job]:
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


REPORTS = {
    job.__name__: job
    for job in (
        *_discover_jobs(analytics, quality, profiling, models),
        plans.list_report_blocks,
        plans.list_report_cells,
        ingest.profile_workbook_columns,
        ingest.report_header_drift,
        exchange.export_customer_surveys,
        exchange.inspect_evaluation_export,
        incremental.restated_agent_days,
        incremental.dated_team_credit,
        reconcile_date_orders,
    )
}

MERGES = {
    "mail_volume": incremental.merge_mail_deliveries,
    "attendance": incremental.merge_attendance_corrections,
}

# Parsers for ``--set NAME=VALUE`` values, keyed by the type of the parameter's default.
_PARSERS = {
    str: str,
    int: int,
    bool: lambda text: text.lower() == "true",
    dt.date: dt.date.fromisoformat,
}


def _build_config(options: argparse.Namespace) -> ScorecardConfig:
    return ScorecardConfig(date_formats=dict.fromkeys(options.day_first, DAY_FIRST))


def _filter_job_kwargs(
    job: Job, options: argparse.Namespace, **kwargs: object
) -> dict[str, object]:
    """Add ``config`` to ``kwargs`` if ``--day-first`` was given, then return only those the job accepts."""
    if options.day_first:
        kwargs["config"] = _build_config(options)
    return {
        name: value
        for name, value in kwargs.items()
        if name in inspect.signature(job).parameters
    }


def _get_settable_parameters(job: Job) -> dict[str, object]:
    """Return the job parameters that ``--set`` can override, with their defaults."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    return {
        name: default for name, default in defaults.items() if type(default) in _PARSERS
    }


def _parse_job_arguments(job: Job, overrides: Sequence[str]) -> dict[str, object]:
    parameters = _get_settable_parameters(job)
    arguments = {}
    for name, _, text in (override.partition("=") for override in overrides):
        if name not in parameters:
            raise argparse.ArgumentError(
                None,
                f"{job.__name__} has no parameter {name!r}; it has {list(parameters)}",
            )
        arguments[name] = _PARSERS[type(parameters[name])](text)
    return arguments


def _run(output: RunOutput, options: argparse.Namespace) -> None:
    """Stage, merge and publish the scorecard from loaded exports."""
    plans.run_scorecard(
        output.spark,
        options.input,
        output.folder,
        output.run_date,
        _build_config(options),
        options.resume,
        options.single_file,
    )


def _run_workbooks(output: RunOutput, options: argparse.Namespace) -> int:
    """Stage, merge and publish the scorecard from folders of workbooks."""
    ingest.run_scorecard_from_workbooks(
        output.spark,
        options.input,
        output.folder,
        output.run_date,
        options.report_month,
        config=_build_config(options),
        single_file=options.single_file,
    )
    return _delivery_exit_code(output)


def _load_workbooks(output: RunOutput, options: argparse.Namespace) -> int:
    """Load folders of workbooks as Parquet sources, for the other commands to read."""
    ingest.ingest_deliveries(
        output.spark,
        options.input,
        output.folder,
        output.run_date,
        options.report_month,
        config=_build_config(options),
    )
    return _delivery_exit_code(output)


def _check(output: RunOutput, options: argparse.Namespace) -> int:
    """Check that every delivery of workbooks is complete."""
    ingest.run_delivery_check(
        output.spark, options.input, output.folder, output.run_date
    )
    return _delivery_exit_code(output)


def _delivery_exit_code(output: RunOutput) -> int:
    return FAULTS_FOUND if output.record(ingest.DELIVERY_ERRORS_TABLE).row_count else 0


def _stage(output: RunOutput, options: argparse.Namespace) -> None:
    """Stage only the named tables."""
    plans.stage_tables(output, options.input, options.tables, _build_config(options))


def _consolidate(output: RunOutput, options: argparse.Namespace) -> None:
    """Merge and publish facts that are already staged."""
    plans.consolidate_staged(output, options.facts, options.single_file)


def _refresh(output: RunOutput, options: argparse.Namespace) -> None:
    """Update the published scorecard with the files that arrived since the last refresh."""
    incremental.refresh_scorecard(
        output.spark, options.input, output.folder, _build_config(options)
    )


def _merge(output: RunOutput, options: argparse.Namespace) -> None:
    """Merge each month that ended by the run date into a stored table exactly once."""
    job = MERGES[options.table]
    job(
        output.spark,
        options.input,
        output.folder,
        **_filter_job_kwargs(job, options, today=output.run_date),
    )


def _profile(output: RunOutput, options: argparse.Namespace) -> None:
    """Write a profiling report for one loaded source or a folder of raw workbooks."""
    common_args = (output.spark, options.input, output.folder, output.run_date)
    if options.source == UPLOADS.name:
        ingest.profile_workbooks(*common_args)
    else:
        profiling.profile_report(*common_args, SOURCES[options.source])


def _report(output: RunOutput, options: argparse.Namespace) -> None:
    """Write one report, check or model result as a table."""
    job = REPORTS[options.name]
    job_kwargs = _filter_job_kwargs(
        job, options, output_dir=output.folder, run_date=output.run_date
    )
    result_df = job(
        output.spark,
        options.input,
        **job_kwargs,
        **_parse_job_arguments(job, options.set),
    )
    write = output.export if options.csv else output.write
    write(f"reports/{options.name}", result_df)


def _follow(output: RunOutput, options: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive under the input folder."""
    query = streaming.follow(
        output.spark,
        options.job,
        options.input,
        output.folder,
        options.every,
        _build_config(options),
    )
    query.awaitTermination()


def _backfill(output: RunOutput, options: argparse.Namespace) -> None:
    """Backfill a streaming job from stored exports in arrival order, before streaming new ones."""
    streaming.backfill(
        output.spark,
        options.job,
        options.input,
        output.folder,
        config=_build_config(options),
    )


def _month(text: str) -> dt.date:
    return dt.date.fromisoformat(f"{text}-01")


def _report_help(job: Job) -> str:
    settings = "".join(
        f" [{name}={default}]"
        for name, default in _get_settable_parameters(job).items()
    )
    return f"{job.__name__:30} {job.__doc__.splitlines()[0]}{settings}"


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyboard", description="Daily scorecards for customer-service agents."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    flat_sources = [source.name for source in FLAT_SOURCES]
    shared_options = {
        "--input": {"required": True, "help": "folder of the exports"},
        "--run-date": {
            "type": dt.date.fromisoformat,
            "help": "names the snapshots; today by default",
        },
        "--single-file": {
            "action": "store_true",
            "help": "publish one CSV file; for small extracts",
        },
        "--report-month": {
            "type": _month,
            "required": True,
            "metavar": "YYYY-MM",
            "help": "the month that the call reports cover",
        },
        "--day-first": {
            "action": "append",
            "default": [],
            "choices": flat_sources,
            "metavar": "SOURCE",
            "help": "read this source's typed dates as day/month/year",
        },
    }
    input_flags = ("--input", "--run-date", "--day-first")

    def add_command(
        name: str, handler: Callable, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(handler=handler, run_date=None)
        subparser.add_argument("--output", required=True, help="folder of the results")
        for flag in flags:
            subparser.add_argument(flag, **shared_options[flag])
        return subparser

    run_parser = add_command("run", _run, *input_flags, "--single-file")
    run_parser.add_argument(
        "--resume", action="store_true", help="redo only unfinished tasks"
    )
    add_command(
        "run-workbooks", _run_workbooks, *input_flags, "--report-month", "--single-file"
    )
    add_command("load-workbooks", _load_workbooks, *input_flags, "--report-month")
    add_command("check", _check, "--input", "--run-date")
    add_command("stage", _stage, *input_flags).add_argument(
        "tables", nargs="+", choices=[ROSTER_TABLE, *FACTS]
    )
    add_command(
        "consolidate", _consolidate, "--run-date", "--single-file"
    ).add_argument("facts", nargs="+")
    add_command("refresh", _refresh, "--input", "--day-first")
    add_command("merge", _merge, *input_flags).add_argument("table", choices=MERGES)
    add_command("profile", _profile, "--input", "--run-date").add_argument(
        "source", choices=[*flat_sources, UPLOADS.name]
    )

    report_parser = add_command("report", _report, *input_flags)
    report_parser.add_argument("name", choices=REPORTS, metavar="NAME")
    report_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a parameter",
    )
    report_parser.add_argument(
        "--csv", action="store_true", help="write CSV instead of Parquet"
    )
    report_parser.epilog = "\n".join(map(_report_help, REPORTS.values()))

    add_command("backfill", _backfill, "--input", "--day-first").add_argument(
        "job", choices=streaming.JOBS
    )
    follow_parser = add_command("follow", _follow, "--input", "--day-first")
    follow_parser.add_argument("job", choices=streaming.JOBS)
    follow_parser.add_argument(
        "--every", help='an interval such as "5 minutes"; by default, catch up and stop'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI. Return 0 on success, 1 if a workbook delivery fails validation, or 2 for missing or invalid input."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyboard").setLevel(logging.INFO)
    try:
        return (
            options.handler(
                RunOutput(build_session(), options.output, options.run_date), options
            )
            or 0
        )
    except (FileNotFoundError, MissingColumnsError, argparse.ArgumentError) as error:
        log.error("%s", error)
        return BAD_INPUT
