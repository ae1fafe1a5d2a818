"""The command line: one command for each batch job and each stream."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fillbook.plans import catalog, streams
from fillbook.plans.inputs import Outputs
from fillbook.session import build_session
from fillbook.streaming.batches import run_periodically, stop_after_batch

log = logging.getLogger(__name__)

# How to read the job parameters that can be given as options.
_OPTION_TYPES = {
    "as_of": datetime.fromisoformat,
    "reported_at": datetime.fromisoformat,
    "train_until": datetime.fromisoformat,
    "since": datetime.fromisoformat,
    "until": datetime.fromisoformat,
    "start": date.fromisoformat,
    "end": date.fromisoformat,
    "template": json.loads,
    "thresholds_cents": json.loads,
}


def build_parser() -> argparse.ArgumentParser:
    """The parser, with each command's help taken from its job."""
    parser = argparse.ArgumentParser("fillbook", description="Trade ledgers on Spark.")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(job: Callable, run: Callable) -> argparse.ArgumentParser:
        about = inspect.getdoc(job)
        sub = commands.add_parser(
            job.__name__, help=about.splitlines()[0], description=about
        )
        sub.add_argument("data_dir", help="folder with the inputs")
        sub.add_argument("out_dir", help="folder for the tables that the job writes")
        sub.add_argument(
            "--every", metavar="INTERVAL", help="keep running, as in '15 minutes'"
        )
        sub.set_defaults(run=partial(run, job))
        return sub

    for job in catalog.jobs().values():
        sub = command(job, _run_batch)
        for name, parameter in inspect.signature(job).parameters.items():
            option = f"--{name.replace('_', '-')}"
            if name in _OPTION_TYPES:
                required = (
                    parameter.default is parameter.empty
                    and name not in _get_time_defaults()
                )
                sub.add_argument(option, type=_OPTION_TYPES[name], required=required)
            elif parameter.default is False:
                sub.add_argument(option, action="store_true")
    for job in streams.STREAMS:
        command(job, _run_stream)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command given on the command line."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fillbook").setLevel(logging.INFO)
    options.run(build_session(options.master), options)


def _get_time_defaults() -> dict[str, date]:
    """The parameters that follow the clock unless an option fixes them."""
    now = datetime.now(UTC)
    return {"as_of": now, "end": now.date()}


def _run_batch(
    job: Callable[..., DataFrame], spark: SparkSession, options: argparse.Namespace
) -> None:
    accepted = inspect.signature(job).parameters
    given = {
        name: value
        for name, value in vars(options).items()
        if name in accepted and value
    }

    def run_once() -> None:
        clock = {
            name: value
            for name, value in _get_time_defaults().items()
            if name in accepted
        }
        result = job(spark, **{**clock, **given})
        if "out_dir" not in accepted:
            Outputs(spark, options.out_dir).publish(job.__name__, result)

    if options.every:
        _await_termination(
            run_periodically(
                spark, run_once, f"{options.out_dir}/runs/{job.__name__}", options.every
            )
        )
    else:
        run_once()


def _run_stream(
    job: Callable[..., StreamingQuery], spark: SparkSession, options: argparse.Namespace
) -> None:
    _await_termination(job(spark, options.data_dir, options.out_dir, options.every))


def _await_termination(query: StreamingQuery) -> None:
    """Block until the query ends, fails, or is stopped by Ctrl-C or SIGTERM."""
    stop_requested = Event()
    handlers = {
        number: signal.signal(number, lambda *_: stop_requested.set())
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(1):
            if stop_requested.is_set():
                log.info("Stopping after the current batch")
                stop_after_batch(query)
                break
    finally:
        for number, handler in handlers.items():
            signal.signal(number, handler)
