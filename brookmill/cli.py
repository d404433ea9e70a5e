"""Command-line interface. Each job is a subcommand with options generated from its function signature."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
import re
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brookmill import jobs
from brookmill.jobs.commits import stored
from brookmill.jobs.commits.reports import select_employees
from brookmill.jobs.landing import files
from brookmill.jobs.people import conversions
from brookmill.jobs.people.merge import merge_people
from brookmill.jobs.purchases import exports
from brookmill.jobs.records import changes
from brookmill.jobs.sensors import ingest as sensor_ingest
from brookmill.jobs.sensors import replay as sensor_replay
from brookmill.jobs.sensors import streams as sensor_streams
from brookmill.jobs.telemetry import ingest as telemetry_ingest
from brookmill.jobs.telemetry import streams as telemetry_streams
from brookmill.jobs.telemetry.archive import archive_as_avro
from brookmill.jobs.telemetry.daily import start_refresh
from brookmill.jobs.topics import transport
from brookmill.jobs.users.records import migrate_avro
from brookmill.jobs.users.table import evolve_table
from brookmill.jobs.viewing import streams as viewing_streams
from brookmill.session import get_session
from brookmill.sources.topics import Offsets, Topic, open_topic
from brookmill.streaming.control import StreamFailed, await_all
from brookmill.streaming.outputs import preview


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every job package's ``queries`` module, keyed by name."""
    packages = (
        package.name for package in pkgutil.iter_modules(jobs.__path__) if package.ispkg
    )
    return get_public_functions(
        *(
            importlib.import_module(f"{jobs.__name__}.{package}.queries")
            for package in packages
        )
    )


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


JOBS: dict[str, Callable] = {
    "viewing-ingest": viewing_streams.start_ingest,
    "viewing-publish": viewing_streams.publish_events,
    "viewing-deduplicate": viewing_streams.start_deduplication,
    "channel-activity": viewing_streams.start_channel_activity,
    "telemetry-ingest": telemetry_ingest.start_ingest,
    "telemetry-refresh": start_refresh,
    "telemetry-archive": archive_as_avro,
    "vehicle-state": telemetry_streams.start_vehicle_state,
    "signal-alerts": telemetry_streams.start_signal_alerts,
    "sensor-ingest": sensor_ingest.start_ingest,
    "sensor-ingest-monitored": sensor_ingest.run_monitored_ingest,
    "sensor-validate": sensor_ingest.start_validation,
    "sensor-load": sensor_replay.load_readings,
    "sensor-replay": sensor_replay.replay_quarantine,
    "sensor-hourly": sensor_streams.start_hourly,
    "sensor-online-periods": sensor_streams.start_online_periods,
    "json-to-avro": conversions.start_json_to_avro,
    "json-to-protobuf": conversions.start_json_to_protobuf,
    "avro-to-rows": conversions.start_avro_to_rows,
    "protobuf-to-rows": conversions.start_protobuf_to_rows,
    "merge-people": merge_people,
    "migrate-avro": migrate_avro,
    "evolve-users": evolve_table,
    "relay": transport.start_relay,
    "replay": transport.replay,
    "tail": transport.start_tail,
    "archive": transport.archive_topics,
    "compact-archive": transport.compact_archive,
    "csv-to-topic": files.start_csv_to_topic,
    "json-to-topic": files.start_json_to_topic,
    "describe-json": files.describe_json,
    "load-delimited": files.load_delimited,
    "word-count": files.rank_words_in_files,
    "load-records": changes.load_records,
    "upsert-records": changes.upsert_batches,
    "apply-change-feed": changes.apply_change_feed,
    "diff-snapshots": changes.diff_snapshots,
    "select-employees": select_employees,
    "denormalize-commits": stored.store_denormalized,
    "bucket-commits": stored.store_bucketed,
    "commit-report": stored.monthly_role_report,
    "store-purchases": exports.store_by_month_and_region,
    "backfill-purchases": exports.backfill_months,
    "export-purchases": exports.export_by_amount,
    "publish-purchases": exports.publish_by_customer,
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _offsets(text: str) -> Offsets:
    return {int(partition): offset for partition, offset in json.loads(text).items()}


def _named_topics(text: str) -> dict[str, Topic]:
    return {name: open_topic(address) for name, address in json.loads(text).items()}


# Keyword arguments for add_argument, by parameter type. Other types are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE: dict[object, dict] = {
    int: {"type": int},
    float: {"type": float},
    Topic: {"type": open_topic, "metavar": "kafka://HOST/NAME|FOLDER?name=NAME"},
    DataFrame: {"metavar": "PARQUET"},
    Sequence[str]: {"nargs": "+"},
    timedelta: {
        "type": lambda text: timedelta(seconds=float(text)),
        "metavar": "SECONDS",
    },
    datetime: {"type": _instant, "metavar": "ISO_TIME"},
    Offsets | None: {"type": _offsets, "metavar": '{"PARTITION":OFFSET}'},
    Mapping[str, Topic]: {"type": _named_topics, "metavar": '{"NAME":"TOPIC"}'},
}


def build_parser() -> argparse.ArgumentParser:
    return build_command_parser(
        "brookmill", "Stream ingestion and table analytics.", JOBS, discover_queries()
    )


def build_command_parser(
    program: str,
    description: str,
    job_functions: Mapping[str, Callable],
    queries: Mapping[str, Callable],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job function and a ``query`` subcommand for ``queries``."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in job_functions.items():
        _add_command(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in queries.items():
        _add_command(query_subparsers, name, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    run_command(build_parser(), argv)


def run_command(
    parser: argparse.ArgumentParser, argv: Sequence[str] | None = None
) -> None:
    """Run the selected command, then await its streaming query, or save or preview its DataFrame."""
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("brookmill").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options["conf"])
    result = _call_with_options(
        options["function"], options, get_session(settings=spark_conf)
    )
    if isinstance(result, StreamingQuery):
        try:
            await_all(result)
        except StreamFailed as error:
            raise SystemExit(str(error)) from error
    elif isinstance(result, DataFrame) and options["save_to"]:
        result.write.parquet(options["save_to"])
    elif isinstance(result, DataFrame):
        preview(result)


def _add_command(subparsers: argparse.Action, name: str, function: Callable) -> None:
    description = re.sub(r":\w+:|`", "", inspect.getdoc(function))
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.set_defaults(function=function)
    _add_options(parser, function)
    if typing.get_type_hints(function)["return"] is DataFrame:
        parser.add_argument(
            "--save-to",
            metavar="FOLDER",
            help="write the result as Parquet instead of a preview",
        )


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    type_hints = typing.get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if dataclasses.is_dataclass(type_hints[name]):
            _add_options(parser, type_hints[name])
        elif type_hints[name] is not SparkSession:
            kwargs = dict(_ARGPARSE_KWARGS_BY_TYPE.get(type_hints[name], {}))
            if typing.get_origin(type_hints[name]) is typing.Literal:
                kwargs["choices"] = typing.get_args(type_hints[name])
            if parameter.default is inspect.Parameter.empty:
                kwargs["required"] = True
            else:
                kwargs.update(default=parameter.default, help="default: %(default)s")
            parser.add_argument("--" + name.replace("_", "-"), **kwargs)


def _call_with_options(
    function: Callable, options: Mapping[str, object], spark: SparkSession
) -> object:
    def resolve_arg(name: str, arg_type: type) -> object:
        if arg_type is SparkSession:
            return spark
        if arg_type is DataFrame:
            return spark.read.parquet(options[name])
        return (
            _call_with_options(arg_type, options, spark)
            if dataclasses.is_dataclass(arg_type)
            else options[name]
        )

    type_hints = typing.get_type_hints(function)
    return function(
        **{
            name: resolve_arg(name, type_hints[name])
            for name in inspect.signature(function).parameters
        }
    )
