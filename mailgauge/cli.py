"""CLI for reporting on and ingesting raw mail files, and for running jobs on a data directory."""

import argparse
import json
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from mailgauge.plans import ingest, reports
from mailgauge.session import build_session
from mailgauge.sources.bundles import BUNDLE_BYTES

Job = Callable[..., DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. Output paths must not already exist."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    try:
        command(build_session("mailgauge"), **options)
    except (FileExistsError, AnalysisException) as error:
        raise SystemExit(f"mailgauge: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mailgauge", description="Analyse a mail archive."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_file_command(
        name: str, command: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("paths", nargs="+", help="folders, globs or files")
        subparser.add_argument("--output", required=True, help="the folder to create")
        subparser.set_defaults(command=command)
        return subparser

    report_parser = add_file_command(
        "report", reports.generate_mail_report_from_paths, "write the full text report"
    )
    report_parser.add_argument(
        "--messages", dest="messages_path", help="also save the parsed messages"
    )
    for subparser in (
        report_parser,
        add_file_command(
            "word-report",
            reports.generate_word_rule_report_from_paths,
            "report by subject words",
        ),
        add_file_command(
            "ingest", ingest.ingest_from_paths, "save the parsed messages as Parquet"
        ),
    ):
        subparser.add_argument(
            "--day-zone", help="take days in this zone, not on each sender's clock"
        )
    add_file_command(
        "load-archives",
        ingest.load_archives_from_paths,
        "save the messages of .tar.gz files",
    )
    pack_parser = add_file_command(
        "pack", _run_pack, "pack small files into bundles, and save their messages"
    )
    pack_parser.add_argument(
        "--bundles", dest="bundles_path", required=True, help="a folder to create"
    )
    pack_parser.add_argument(
        "--max-bytes", type=int, default=BUNDLE_BYTES, help="the size of a bundle"
    )

    run_parser = subparsers.add_parser("run", help="run a job on a folder of tables")
    run_parser.add_argument(
        "job", type=_find_job, help="a job of mailgauge.plans: counts.daily_counts"
    )
    run_parser.add_argument(
        "data_dir", help="the folder that holds mail_records.parquet and the rest"
    )
    run_parser.add_argument(
        "--output", help="save the result as Parquet instead of showing its top"
    )
    run_parser.add_argument(
        "--set",
        dest="settings",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument of the job, as JSON or plain text: max_lag_ms=60000",
    )
    run_parser.set_defaults(command=_run_job)
    return parser


def _find_job(name: str) -> Job:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"mailgauge.plans.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no job {name!r}") from None


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_pack(spark: SparkSession, **options) -> None:
    ingest.load_packed_from_paths(spark, **options).groupBy().sum().show()


def _run_job(
    spark: SparkSession,
    job: Job,
    data_dir: str,
    output: str | None,
    settings: list[tuple],
) -> None:
    result = job(spark, data_dir, **dict(settings))
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
