"""Command-line interface to list jobs, run a single job or run the pipeline."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from tachoflow.functions.time import HOUR
from tachoflow.plans import discover_jobs
from tachoflow.rules import Rules
from tachoflow.session import build_session
from tachoflow.sources.hub import Hub
from tachoflow.streaming.pipeline import LAYERS, Pipeline


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tachoflow").setLevel(logging.INFO)
    options.command(options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tachoflow", description="Vehicle telemetry on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="such as local[*]; not needed under spark-submit"
    )
    _add_key_value_option(spark_parser, "--conf", "a Spark setting")

    run = subparsers.add_parser(
        "run", parents=[spark_parser], help="run one job on stored tables"
    )
    run.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="job",
        help="a name that `jobs` lists",
    )
    run.add_argument("--data", required=True, help="the folder of the stored tables")
    run.add_argument(
        "--work", help="where the job keeps its tables and checkpoints from run to run"
    )
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    run.set_defaults(command=_run_job)

    pipeline = subparsers.add_parser(
        "pipeline",
        parents=[spark_parser],
        help="take hub messages to the reporting views",
    )
    pipeline.add_argument(
        "--base", required=True, help="the folder for all tables and checkpoints"
    )
    pipeline.add_argument(
        "--layers",
        nargs="+",
        choices=LAYERS,
        default=LAYERS,
        help="run only these layers",
    )
    hub_group = pipeline.add_mutually_exclusive_group()
    hub_group.add_argument(
        "--files", metavar="FOLDER", help="envelopes captured as Parquet files"
    )
    hub_group.add_argument(
        "--kafka",
        nargs=2,
        metavar=("SERVERS", "TOPIC"),
        help="a hub that speaks the Kafka protocol",
    )
    hub_group.add_argument(
        "--source",
        metavar="FORMAT",
        help="any other streaming source that Spark has a connector for",
    )
    _add_key_value_option(pipeline, "--option", "an option of the hub's source")
    _add_key_value_option(
        pipeline,
        "--column",
        "with --source: an envelope column, and what the source calls it",
    )
    pipeline.add_argument(
        "--schema", default="gold", help="the catalog schema for tables and views"
    )
    pipeline.add_argument(
        "--lateness",
        type=_parse_minutes,
        default=Rules.lateness,
        metavar="MINUTES",
        help="10 by default",
    )
    pipeline.add_argument(
        "--max-clock-lead",
        type=_parse_minutes,
        metavar="MINUTES",
        help="keep out readings dated ahead",
    )
    pipeline.add_argument(
        "--gold-period",
        type=_parse_minutes,
        default=HOUR,
        metavar="MINUTES",
        help="what a merge rewrites",
    )
    mode_group = pipeline.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, with a batch this often",
    )
    mode_group.add_argument(
        "--catch-up",
        action="store_true",
        help="also add the readings that were dropped as late",
    )
    mode_group.add_argument(
        "--rebuild",
        action="store_true",
        help="only build silver and gold anew from all of bronze",
    )
    mode_group.add_argument(
        "--publish",
        action="store_true",
        help="only register the gold tables and their views",
    )
    pipeline.set_defaults(command=_run_pipeline)
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _list_jobs(_options: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    if options.work and "work_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} keeps nothing from run to run, so it takes no --work"
        )
    result = job(
        _create_session(options),
        options.data,
        **({"work_dir": options.work} if options.work else {}),
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _create_hub(options: argparse.Namespace) -> Hub | None:
    source_options = dict(options.option)
    if options.files:
        return Hub.files(options.files, source_options)
    if options.kafka:
        return Hub.kafka(*options.kafka, source_options)
    return (
        Hub(options.source, source_options, dict(options.column))
        if options.source
        else None
    )


def _run_pipeline(options: argparse.Namespace) -> None:
    hub = _create_hub(options)
    layers = (
        ["silver", "gold"] if options.publish or options.rebuild else options.layers
    )
    if "bronze" in layers and hub is None:
        raise SystemExit("the bronze layer needs --files, --kafka or --source")
    pipeline = Pipeline(
        _create_session(options),
        hub,
        options.base,
        Rules(lateness=options.lateness),
        options.schema,
        options.gold_period,
        layers=layers,
        max_clock_lead=options.max_clock_lead,
    )
    if options.publish:
        pipeline.publish()
    elif options.rebuild:
        pipeline.rebuild()
    elif options.every is not None:
        pipeline.run_forever(timedelta(seconds=options.every))
    elif options.catch_up:
        pipeline.catch_up()
    else:
        pipeline.run_once()
