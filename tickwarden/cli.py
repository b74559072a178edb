"""Trade surveillance and market analytics on Apache Spark. Each command runs one job and ends."""

from __future__ import annotations

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwarden.jobs import diagnostics, maintenance, reports
from tickwarden.jobs.batch import LAYERS, run_batch
from tickwarden.jobs.corrections import apply_corrections, apply_simple_corrections
from tickwarden.jobs.downloads import land_downloads
from tickwarden.jobs.gates import check_links, check_raw_data
from tickwarden.jobs.incremental import run_increment
from tickwarden.jobs.serving import DATABASE, register_tables
from tickwarden.jobs.warehouse import (
    load_warehouse,
    publish_bucketed,
    refresh_daily_summary,
)
from tickwarden.operators.quality import QualityError
from tickwarden.plans.catalog import QUERIES
from tickwarden.session import LARGE_STATE_CONF, start_session
from tickwarden.settings import DEFAULTS, Settings, parse_value
from tickwarden.sources.lake import CURATED_TABLES, TABLES, Lake
from tickwarden.sources.raw import FORMAT_OPTIONS, RawData
from tickwarden.sources.scratch import NoSharedFolder, ensure_scratch_dir
from tickwarden.sources.tables import MissingTable
from tickwarden.streaming.catalog import AGGREGATE_READERS, STREAM_JOBS
from tickwarden.streaming.inputs import read_stream

logger = logging.getLogger(__name__)

# A command's option: its flag or name, and what ``argparse`` needs to know about it.
Option = tuple[str, dict]

_KEY_VALUE_KWARGS = {"action": "append", "default": []}

RAW_FOLDER_OPTION = ("--raw", {"required": True, "help": "the folder of raw tables"})
RAW_OPTIONS = [
    RAW_FOLDER_OPTION,
    (
        "--format",
        {
            "choices": FORMAT_OPTIONS,
            "default": "parquet",
            "help": "the format of the raw tables",
        },
    ),
    (
        "--input",
        {
            **_KEY_VALUE_KWARGS,
            "metavar": "TABLE=PATH",
            "help": "a raw table that lies elsewhere, or under another name",
        },
    ),
]
LAKE_OPTIONS = [
    ("--lake", {"required": True, "help": "the root folder of the stored tables"}),
    (
        "--layer",
        {
            **_KEY_VALUE_KWARGS,
            "metavar": "LAYER=PATH",
            "help": "a layer, such as gold, that lies elsewhere",
        },
    ),
]
OUTPUT_OPTION = (
    "--output",
    {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
)
SETTINGS_OPTIONS = [
    (
        "--config",
        {
            "type": Path,
            "help": "a TOML file of settings, and of paths under [inputs] and [layers]",
        },
    ),
    (
        "--set",
        {
            **_KEY_VALUE_KWARGS,
            "metavar": "NAME=VALUE",
            "help": "a setting; overrides the file",
        },
    ),
]

MAX_DISPLAY_ROWS = 50


@dataclass(frozen=True)
class Run:
    """What a command works with."""

    spark: SparkSession
    options: argparse.Namespace
    settings: Settings
    inputs: Mapping[str, str]
    layers: Mapping[str, str]

    @cached_property
    def raw(self) -> RawData:
        return RawData(self.spark, self.options.raw, self.options.format, self.inputs)

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.options.lake, self.layers)


class Command(NamedTuple):
    function: Callable[[Run], DataFrame | None]
    options: Sequence[Option]
    epilog: str | None


COMMANDS: dict[str, Command] = {}


def command(*options: Option, epilog: str | None = None) -> Callable:
    """Make a function a command of its name. A DataFrame that it returns is shown or written."""

    def register(function: Callable[[Run], DataFrame | None]) -> Callable:
        COMMANDS[function.__name__] = Command(
            function, [*options, *SETTINGS_OPTIONS], epilog
        )
        return function

    return register


@command(
    *RAW_OPTIONS,
    *LAKE_OPTIONS,
    (
        "--until",
        {"choices": LAYERS, "default": "gold", "help": "the last layer to build"},
    ),
)
def batch(run: Run) -> None:
    """Land raw bars and events, and rebuild silver and gold from every delivery accepted so far."""
    run_batch(run.raw, run.lake, run.settings, run.options.until)


@command(*RAW_OPTIONS, *LAKE_OPTIONS)
def increment(run: Run) -> None:
    """Land a further delivery, and update only what it affects."""
    run_increment(run.raw, run.lake, run.settings)


@command(
    *RAW_OPTIONS,
    (
        "--into",
        {"required": True, "help": "the raw folder whose market bars get the new ones"},
    ),
)
def downloads(run: Run) -> None:
    """Turn downloaded price files into raw bars."""
    land_downloads(
        run.raw.bar_downloads(),
        RawData(run.spark, run.options.into, run.options.format),
    )


@command(
    *RAW_OPTIONS,
    OUTPUT_OPTION,
    ("--links", {"action": "store_true", "help": "check the keys between tables"}),
)
def gates(run: Run) -> DataFrame:
    """Check a delivery before it is landed."""
    return (check_links if run.options.links else check_raw_data)(run.raw, run.settings)


@command(*RAW_OPTIONS, *LAKE_OPTIONS, OUTPUT_OPTION)
def corrections(run: Run) -> DataFrame | None:
    """Merge busts and amendments into the fills, and show what became of those fills."""
    delivered = run.raw.as_delivered("trade_corrections")
    if "batch_no" not in delivered.columns:
        return apply_simple_corrections(run.lake, delivered, run.settings)
    outcome = apply_corrections(run.lake, run.raw.trade_corrections())
    return outcome.corrected() if outcome else None


@command(
    *LAKE_OPTIONS,
    (
        "--keep",
        {
            "type": int,
            "default": 0,
            "help": "how many versions before the current one stay readable",
        },
    ),
    (
        "--tables",
        {
            "nargs": "+",
            "choices": TABLES,
            "default": list(CURATED_TABLES),
            "metavar": "TABLE",
        },
    ),
    (
        "--compact",
        {
            "action": "store_true",
            "help": "write merged tables anew, without their replaced rows",
        },
    ),
)
def purge(run: Run) -> DataFrame:
    """Give up old versions, and list the paths that can now be deleted."""
    outcomes = maintenance.purge(
        run.lake, run.options.keep, run.options.tables, run.options.compact
    )
    for table in outcomes:
        for path in table.unused_paths:
            print(f"unused {path}")
    return maintenance.build_purge_report(run.spark, outcomes)


@command(
    *LAKE_OPTIONS,
    OUTPUT_OPTION,
    ("--database", {"default": DATABASE}),
    ("--sql", {"help": "a query to run on the views"}),
)
def register(run: Run) -> DataFrame | None:
    """Give the served tables SQL names in the session's catalog."""
    register_tables(run.lake, run.options.database)
    return run.spark.sql(run.options.sql) if run.options.sql else None


@command(
    *LAKE_OPTIONS,
    OUTPUT_OPTION,
    (
        "--since",
        {"type": date.fromisoformat, "help": "load only the days from this one on"},
    ),
    (
        "--publish",
        {
            "metavar": "NAME",
            "help": "also give the result this SQL name, bucketed by symbol",
        },
    ),
)
def warehouse(run: Run) -> DataFrame:
    """Load the market analytics into the warehouse tables, and show the rows that do not fit."""
    analytics = run.lake["gold_market_analytics"].read()
    since = run.options.since
    rejected = load_warehouse(
        run.lake, analytics.filter(col("dt") >= since) if since else analytics
    )
    refresh_daily_summary(run.lake, run.lake["warehouse_market_analytics"].read())
    if run.options.publish:
        publish_bucketed(run.lake, run.options.publish)
    return rejected


@command(("name", {"choices": reports.REPORTS}), *LAKE_OPTIONS, OUTPUT_OPTION)
def report(run: Run) -> DataFrame:
    """Answer one of the analysts' questions from the stored tables."""
    return reports.REPORTS[run.options.name](run.lake)


@command(("symbol", {}), *LAKE_OPTIONS, OUTPUT_OPTION)
def trend(run: Run) -> DataFrame:
    """Show one symbol's daily close, VWAP, volatility and spread."""
    return reports.symbol_trend(run.lake, run.options.symbol)


@command(
    ("table", {"choices": TABLES, "metavar": "TABLE"}),
    *LAKE_OPTIONS,
    OUTPUT_OPTION,
    ("--version", {"type": int}),
)
def read(run: Run) -> DataFrame:
    """Read a stored table, as it is or as it stood at an earlier version."""
    if run.options.version is None and run.options.table in AGGREGATE_READERS:
        return AGGREGATE_READERS[run.options.table](run.lake, run.settings)
    return run.lake[run.options.table].read(run.options.version)


@command(
    ("job", {"choices": STREAM_JOBS}),
    ("--feed", {"required": True, "help": "the folder in which Parquet files arrive"}),
    *LAKE_OPTIONS,
    (
        "--files-per-batch",
        {
            "type": int,
            "help": "paces a backlog; only the sliding counts can then miss late rows",
        },
    ),
    ("--every", {"default": "10 seconds", "help": "how often to look for new files"}),
    ("--once", {"action": "store_true", "help": "process what is waiting, then stop"}),
)
def stream(run: Run) -> None:
    """Run a streaming job. It resumes where it last stopped."""
    options = run.options
    chosen = STREAM_JOBS[run.options.job]
    feed = read_stream(run.spark, options.feed, chosen.schema, options.files_per_batch)
    job = chosen.prepare(feed, run.lake, run.settings)
    if options.once:
        job.drain()
    else:
        job.start(processingTime=options.every).awaitTermination()


@command(
    *RAW_OPTIONS,
    ("--explain", {"action": "store_true", "help": "only print both plans"}),
)
def skew(run: Run) -> DataFrame | None:
    """Compare the burst detector with and without spreading hot keys."""
    compare = (
        diagnostics.explain_burst_plans
        if run.options.explain
        else diagnostics.compare_burst_plans
    )
    return compare(run.raw.order_events(), run.settings)


def _get_query_parameters(function: Callable) -> dict[str, object]:
    """What a ready-made query takes besides the session and the folder, with the defaults."""
    return {
        own.name: own.default
        for own in list(inspect.signature(function).parameters.values())[2:]
    }


@command(
    (
        "name",
        {"choices": QUERIES, "metavar": "NAME", "help": "one of the queries below"},
    ),
    RAW_FOLDER_OPTION,
    OUTPUT_OPTION,
    (
        "--param",
        {
            **_KEY_VALUE_KWARGS,
            "metavar": "NAME=VALUE",
            "help": "one of the query's own parameters",
        },
    ),
    epilog="\n".join(
        f"{' '.join([name, *_get_query_parameters(run)])}\n    {run.__doc__}"
        for name, run in QUERIES.items()
    ),
)
def query(run: Run) -> DataFrame:
    """Run a ready-made query straight on a folder of raw Parquet tables."""
    function = QUERIES[run.options.name]
    given = _parse_key_value_pairs(run.options.param)
    defaults = _get_query_parameters(function)
    tuned = {} if run.settings == DEFAULTS else {"settings": run.settings}
    if unknown := (given | tuned).keys() - defaults.keys():
        raise ValueError(
            f"{run.options.name} does not take {', '.join(sorted(unknown))}"
        )
    values = {
        name: parse_value(name, text, type(defaults[name]))
        for name, text in given.items()
    }
    return function(run.spark, run.options.raw, **values, **tuned)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run the command that ``arguments`` name, in a new session unless one is given, and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        configured = _load_config(options)
    except (OSError, ValueError) as problem:
        parser.error(str(problem))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickwarden").setLevel(logging.INFO)
    with (
        nullcontext(spark)
        if spark
        else start_session(f"tickwarden {options.command}", LARGE_STATE_CONF)
    ) as session:
        return _execute(Run(session, options, *configured))


def _execute(run: Run) -> int:
    try:
        ensure_scratch_dir(
            run.spark, run.options.lake and f"{run.options.lake}/scratch"
        )
        result = run.options.function(run)
    except (
        QualityError,
        MissingTable,
        NoSharedFolder,
        ValueError,
        AnalysisException,
    ) as problem:
        logger.error("%s", problem)
        return 1
    if result is not None and run.options.output:
        result.write.parquet(run.options.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tickwarden", description=__doc__)
    parser.set_defaults(lake=None, output=None)
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (function, options, epilog) in COMMANDS.items():
        texts = {
            "help": function.__doc__,
            "description": function.__doc__,
            "epilog": epilog,
        }
        own = commands.add_parser(
            name, formatter_class=argparse.RawDescriptionHelpFormatter, **texts
        )
        own.set_defaults(function=function)
        for flag, details in options:
            own.add_argument(flag, **details)
    return parser


def _load_config(
    options: argparse.Namespace,
) -> tuple[Settings, dict[str, str], dict[str, str]]:
    """The settings, and the paths of raw tables and of layers. The command line overrides the file."""
    from_file = tomllib.loads(options.config.read_text()) if options.config else {}
    inputs = from_file.pop("inputs", {}) | _parse_key_value_pairs(
        getattr(options, "input", [])
    )
    layers = from_file.pop("layers", {}) | _parse_key_value_pairs(
        getattr(options, "layer", [])
    )
    return (
        DEFAULTS.override(from_file | _parse_key_value_pairs(options.set)),
        inputs,
        layers,
    )


def _parse_key_value_pairs(given: Sequence[str]) -> dict[str, str]:
    return {name: value for name, _, value in (pair.partition("=") for pair in given)}
