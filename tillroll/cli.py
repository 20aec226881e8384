"""Command-line interface. Each command's arguments are derived from its function signature."""

import argparse
import datetime
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.catalog import QUERIES
from tillroll.plans import (
    bronze,
    erasure,
    etl,
    lookups,
    maintenance,
    retraction,
    serving,
    silver,
)
from tillroll.plans.reports import StageReport
from tillroll.plans.warehouse import Warehouse, export
from tillroll.session import small_file_settings, start_session
from tillroll.sources.connectors import DELTA_PREFIX, DELTA_SETTINGS, read_table
from tillroll.streaming.jobs import STREAMS, compact_stream_tables, start_stream
from tillroll.synthetic import generator


def _parse_timestamp(text: str) -> datetime.datetime:
    timestamp = datetime.datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or datetime.timezone.utc)


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)


_LOG_FORMAT = "%(asctime)s %(levelname)s %(name)s: %(message)s"
_PARSERS = {
    str: str,
    int: int,
    datetime.date: datetime.date.fromisoformat,
    datetime.datetime: _parse_timestamp,
}
_CHOICES = {"query": QUERIES, "stream": STREAMS}


def _set_up(
    spark: SparkSession, root: str, namespace: str = Warehouse.namespace
) -> DataFrame:
    """Create a warehouse's two serving tables if they do not exist, and describe them."""
    warehouse = Warehouse(root, namespace)
    serving.set_up_serving(spark, warehouse)
    return serving.describe_serving(spark, warehouse)


def _generate(
    spark: SparkSession,
    landing_folder: str,
    batches: int = 5,
    batch_size: int = generator.BATCH_SIZE,
    seed: int = 0,
    landed_at: datetime.datetime | None = None,
    merchants: str = ",".join(generator.MERCHANTS),
) -> DataFrame:
    """Generate one day of deliberately dirty transactions as CSV files in a landing folder.

    The day ends at --landed-at (default: now). The same seed and timestamp produce the same rows.
    """
    batch_specs = generator.create_batches(spark, batches, landed_at or _now())
    merchant_names = merchants.split(",")
    delivery = generator.land_batches(
        batch_specs, landing_folder, seed, batch_size, merchant_names
    )
    return generator.count_records_per_file(spark, delivery)


def _run(
    spark: SparkSession,
    landing_folder: str,
    root: str,
    namespace: str = Warehouse.namespace,
    delta: bool = False,
    cassandra: bool = False,
    retry_seconds: int = 0,
    generate: int = 0,
    batch_size: int = generator.BATCH_SIZE,
    seed: int = 0,
    landed_at: datetime.datetime | None = None,
) -> list[StageReport]:
    """Run the four batch jobs from a landing folder into a warehouse, or resume a stopped run.

    With --generate N, first write N batches of dirty transactions to the landing folder.
    """
    warehouse = Warehouse(root, namespace, delta, cassandra)
    batches = generator.create_batches(spark, generate, landed_at or _now())
    generation_config = (
        etl.GenerationConfig(batches, seed, batch_size) if generate else None
    )
    return etl.run_etl(
        spark, landing_folder, warehouse, retry_seconds, generation_config
    )


def _stream(
    spark: SparkSession,
    stream: str,
    source: str,
    root: str,
    namespace: str = Warehouse.namespace,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Run a stream until all available data is processed, or indefinitely with --every '5 minutes'."""
    warehouse = Warehouse(root, namespace)
    with small_file_settings(spark):
        start_stream(
            spark, stream, source, warehouse, every, max_files
        ).awaitTermination()


def _read(spark: SparkSession, table: str) -> DataFrame:
    """Read a stored table; use --output to export it as plain Parquet files."""
    return read_table(spark, table)


def _merge_increments(
    spark: SparkSession, root: str, namespace: str = Warehouse.namespace
) -> dict:
    """Compact a warehouse's keyed tables and seen ids. Its streams must be stopped first."""
    return compact_stream_tables(spark, Warehouse(root, namespace))


def _retract(
    spark: SparkSession,
    root: str,
    day: datetime.date,
    namespace: str = Warehouse.namespace,
    delta: bool = False,
) -> DataFrame:
    """Retract the rows that landed on a given UTC date from a warehouse's four tables."""
    return retraction.retract_landing_day(spark, Warehouse(root, namespace, delta), day)


def _export(
    spark: SparkSession,
    root: str,
    data_dir: str,
    namespace: str = Warehouse.namespace,
    delta: bool = False,
    cassandra: bool = False,
) -> None:
    """Export a warehouse's four tables to a new data directory for the built-in queries."""
    export(spark, Warehouse(root, namespace, delta, cassandra), data_dir)


def _query(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Run a built-in query on the tables in a data directory."""
    return QUERIES[query](spark, data_dir)


def _list_queries() -> list[str]:
    """List the built-in queries."""
    return [f"{name}: {_summary(query)}" for name, query in QUERIES.items()]


COMMANDS: dict[str, Callable] = {
    "setup": _set_up,
    "cql": serving.serving_cql,
    "generate": _generate,
    "run": _run,
    "load": bronze.rebuild_bronze,
    "load-new": bronze.append_new_transactions,
    "serve-transactions": serving.serve_transactions,
    "total": silver.append_daily_totals,
    "serve-totals": serving.serve_totals,
    "refresh": silver.refresh_totals,
    "backfill": maintenance.backfill_totals,
    "compact": maintenance.compact_totals,
    "archive": maintenance.archive_totals,
    "stream": _stream,
    "merge-increments": _merge_increments,
    "retract": _retract,
    "erase": erasure.erase_inactive,
    "lookup": lookups.find_transaction,
    "history": lookups.find_totals,
    "read": _read,
    "export": _export,
    "query": _query,
    "queries": _list_queries,
}


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    option = "--" + parameter.name.replace("_", "-")
    if arg_type is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.default is parameter.empty:
        name = parameter.name
        parser.add_argument(
            name, type=_PARSERS[arg_type], choices=_CHOICES.get(name), metavar=name
        )
    else:
        parser.add_argument(
            option,
            type=_PARSERS[arg_type],
            default=parameter.default,
            help="default: %(default)s",
        )


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--conf", action="append", metavar="KEY=VALUE", help="a Spark setting"
    )
    shared.add_argument("--log-file", help="append the job's log to this file")
    shared.add_argument(
        "--output", help="write resulting rows to this new Parquet folder"
    )
    shared.add_argument(
        "--show", type=int, default=20, help="or else print this many of them"
    )
    parser = argparse.ArgumentParser(
        "tillroll", description="Transaction jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            parents=[shared],
            help=_summary(function),
            description=inspect.getdoc(function),
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name != "spark":
                _add_argument(subparser, parameter)
    return parser


def _output_result(result: object, output_path: str | None, num_rows: int) -> None:
    if isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(num_rows, truncate=False)
    elif isinstance(result, list):
        print(*result, sep="\n")
    elif result is not None:
        print(result)


def _session_settings(arguments: dict, overrides: Sequence[str]) -> dict[str, str]:
    has_delta_prefix = any(
        str(value).startswith(DELTA_PREFIX) for value in arguments.values()
    )
    defaults = DELTA_SETTINGS if has_delta_prefix or arguments.get("delta") else {}
    return defaults | dict(item.split("=", 1) for item in overrides)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that the process exits with a non-zero status."""
    arguments = vars(_build_parser().parse_args(argv))
    command, conf, output, show = map(
        arguments.pop, ["command", "conf", "output", "show"]
    )
    logging.basicConfig(filename=arguments.pop("log_file"), format=_LOG_FORMAT)
    logging.getLogger("tillroll").setLevel(logging.INFO)
    function = COMMANDS[command]
    if "spark" in inspect.signature(function).parameters:
        arguments["spark"] = start_session(_session_settings(arguments, conf or []))
    _output_result(function(**arguments), output, show)
