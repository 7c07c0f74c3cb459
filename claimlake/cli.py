"""Command-line interface. Run ``python -m claimlake <command>``, or pass this file to ``spark-submit``."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimlake import views
from claimlake.functions.cells import use_time_formats
from claimlake.functions.times import run_time
from claimlake.plans import refresh, repairs, workload
from claimlake.plans.bronze import read_bronze
from claimlake.plans.corrections import CorrectedEncounters
from claimlake.plans.history import record_published_patients
from claimlake.plans.scale_out import Copies, scale_out, tune_copies
from claimlake.plans.silver import ENCOUNTERS_FACT, read_silver
from claimlake.quality import delivery
from claimlake.quality.reconciliation import reconcile_warehouse
from claimlake.reports import available_reports
from claimlake.runtime.session import build_session
from claimlake.sources.catalog import ENCOUNTERS, PATIENTS, PAYERS, SOURCES
from claimlake.sources.csv_files import write_csv
from claimlake.sources.extracts import Extracts
from claimlake.sources.jdbc import JdbcWarehouse
from claimlake.sources.parquet import ParquetWarehouse
from claimlake.sources.warehouse import Warehouse
from claimlake.streaming.arrivals import FILE_FORMATS, Inbox
from claimlake.streaming.jobs import LiveJobs, await_streams
from claimlake.streaming.sinks import RunOptions

_MAX_DISPLAY_ROWS = 50
_STREAMS = (
    *(source.bronze_table for source in SOURCES),
    "transactions",
    "transaction_feed",
    "claim_totals",
    "latest_payers",
    "payer_days",
    "claims_in_stays",
)


def _show(df: DataFrame) -> int:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)
    return 0


def _write_or_show(df: DataFrame, options: Namespace) -> int:
    if not options.output:
        return _show(df)
    if options.output_format == "csv":
        write_csv(df, options.output)
    else:
        df.write.parquet(options.output)
    return 0


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    if not options.warehouse.startswith("jdbc:"):
        return ParquetWarehouse(spark, options.warehouse)
    properties = (
        json.loads(options.jdbc_properties.read_text())
        if options.jdbc_properties
        else {}
    )
    return JdbcWarehouse(spark, options.warehouse, properties, options.connections)


def _refresh(spark: SparkSession, options: Namespace) -> int:
    warehouse = _warehouse(spark, options)
    layers = options.layer or refresh.LAYERS
    runs = refresh.refresh(
        options.delivery, warehouse, options.as_of, layers, options.resume
    )
    if options.history:
        refresh.record_history(spark, runs, options.as_of, options.history)
    _show(refresh.build_load_audit(runs))
    return 1 if any(run.not_loaded for run in runs) else 0


def _repair(spark: SparkSession, options: Namespace) -> int:
    run = repairs.repair_silver(
        _warehouse(spark, options), options.as_of, options.tables
    )
    _show(refresh.build_load_audit([run]))
    return 1 if run.not_loaded else 0


def _reconcile(spark: SparkSession, options: Namespace) -> int:
    return _show(reconcile_warehouse(_warehouse(spark, options)))


def _snapshot(spark: SparkSession, options: Namespace) -> int:
    record_published_patients(ParquetWarehouse(spark, options.warehouse), options.as_of)
    return 0


def _inspect(spark: SparkSession, options: Namespace) -> int:
    return _show(
        (delivery.column_types if options.types else delivery.file_shapes)(
            spark, options.delivery
        )
    )


def _land(spark: SparkSession, options: Namespace) -> int:
    extracts = Extracts(spark, options.extracts)
    extracts.land(options.delivery)
    if options.clinic_files:
        extracts.land_clinic_files(options.clinic_files)
    return 0


def _correct(spark: SparkSession, options: Namespace) -> int:
    warehouse = ParquetWarehouse(spark, options.warehouse)
    encounters = CorrectedEncounters(warehouse)
    if options.start_over or not encounters.table.exists():
        encounters.start_from(read_silver(warehouse, ENCOUNTERS_FACT))
    encounters.merge(
        Extracts(spark, options.extracts).encounter_updates(), options.as_of
    )
    print(
        f"{len(encounters.refresh_mart())} months of {encounters.mart.name} were rebuilt"
    )
    return 0


def _stream(spark: SparkSession, options: Namespace) -> int:
    warehouse = ParquetWarehouse(spark, options.warehouse)
    inbox = Inbox(
        options.inbox, options.format, options.files_per_batch, options.headers_like
    )
    live_jobs = LiveJobs(
        inbox,
        warehouse,
        options.as_of,
        RunOptions(options.every, options.state_partitions),
    )
    launchers = {
        source.bronze_table: partial(live_jobs.start_bronze, source)
        for source in SOURCES
    } | {
        "transactions": live_jobs.start_transactions,
        "transaction_feed": live_jobs.start_transaction_feed,
        "claim_totals": live_jobs.start_claim_totals,
        "latest_payers": lambda: live_jobs.start_latest_payers(
            read_bronze(warehouse, PAYERS)
        ),
        "payer_days": live_jobs.start_payer_days,
        "claims_in_stays": live_jobs.start_claims_in_stays,
    }
    await_streams([query for job in options.jobs for query in launchers[job]()])
    return 0


def _scale_out(spark: SparkSession, options: Namespace) -> int:
    copies = Copies(options.payer_copies, options.patient_copies, options.fact_copies)
    return _show(
        scale_out(
            partial(read_silver, _warehouse(spark, options)),
            ParquetWarehouse(spark, options.target),
            copies,
        )
    )


def _tune(spark: SparkSession, options: Namespace) -> int:
    warehouse = _warehouse(spark, options)
    if options.copies:
        return _show(tune_copies(warehouse, options.layouts))
    return _show(
        workload.tune(
            read_bronze(warehouse, PATIENTS),
            read_bronze(warehouse, ENCOUNTERS),
            options.layouts,
        )
    )


def _report(spark: SparkSession, options: Namespace) -> int:
    report = available_reports()[options.name]
    optional_kwargs = {"as_of": options.as_of, "target": options.target}
    kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(report).parameters
    }
    return _write_or_show(report(spark, options.extracts, **kwargs), options)


def _sql(spark: SparkSession, options: Namespace) -> int:
    views.register_views(ParquetWarehouse(spark, options.warehouse))
    df = spark.sql(options.statement)
    if not options.explain:
        return _write_or_show(df, options)
    df.explain("formatted")
    return 0


def _register(spark: SparkSession, options: Namespace) -> int:
    print(
        "\n".join(
            ParquetWarehouse(spark, options.warehouse).register_views(options.prefix)
        )
    )
    return 0


def _tables(spark: SparkSession, options: Namespace) -> int:
    warehouse = ParquetWarehouse(spark, options.warehouse)
    if options.unused:
        print(*warehouse.unused_folders(), sep="\n")
        return 0
    for layer, table in warehouse.tables():
        version = table.version()
        print(
            f"{layer:12}{table.name:40}version {version.number:<8}{version.built_from.get('as_of', '')}".rstrip()
        )
    return 0


def _list_reports() -> int:
    descriptions = {
        name: inspect.getdoc(report).splitlines()[0]
        for name, report in available_reports().items()
    }
    print("\n".join(f"{name:34}{descriptions[name]}" for name in sorted(descriptions)))
    return 0


def _add_time_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=run_time(),
        help="the run time (default: now)",
    )
    _add_time_format_option(command)


def _add_time_format_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--time-format",
        action="append",
        help="a way of writing times besides ISO-8601, such as 'M/d/yyyy[ H:mm]'",
    )


def _add_warehouse_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--warehouse", required=True, help="the warehouse: a folder or a jdbc: URL"
    )
    command.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a JSON file of connection properties, such as user",
    )
    command.add_argument(
        "--connections",
        type=int,
        default=JdbcWarehouse.connections,
        help="per database table",
    )


def _add_warehouse_folder_option(command: ArgumentParser) -> None:
    command.add_argument("--warehouse", required=True, help="the warehouse's folder")


def _add_output_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="write all rows to this new folder instead of showing the first",
    )
    command.add_argument("--output-format", choices=FILE_FORMATS, default="parquet")


def _add_loading_commands(add: Callable[..., ArgumentParser]) -> None:
    command = add(
        "inspect", _inspect, "count the records and columns of a CSV delivery"
    )
    command.add_argument(
        "--delivery", required=True, help="the folder of the five CSV files"
    )
    command.add_argument(
        "--types", action="store_true", help="infer each column's type instead"
    )

    command = add(
        "refresh",
        _refresh,
        "load bronze, silver and gold",
        _add_warehouse_options,
        _add_time_options,
    )
    command.add_argument(
        "--delivery", help="the folder of the five CSV files; needed for bronze"
    )
    command.add_argument(
        "--layer",
        action="append",
        choices=refresh.LAYERS,
        help="only this layer; may be repeated",
    )
    command.add_argument(
        "--resume",
        action="store_true",
        help="keep what a stopped run with this --as-of had finished",
    )
    command.add_argument(
        "--history",
        help="a Parquet folder to which each table's outcome and time are added",
    )

    command = add(
        "repair",
        _repair,
        "publish rejected silver tables repaired",
        _add_warehouse_options,
        _add_time_options,
    )
    command.add_argument("tables", nargs="+", choices=repairs.REPAIRS)

    add(
        "snapshot",
        _snapshot,
        "add patients' changes to their history",
        _add_warehouse_folder_option,
        _add_time_options,
    )

    command = add(
        "correct",
        _correct,
        "merge encounter updates by month",
        _add_warehouse_folder_option,
        _add_time_options,
    )
    command.add_argument(
        "--extracts",
        required=True,
        help="the folder that holds encounter_updates.parquet",
    )
    command.add_argument(
        "--start-over",
        action="store_true",
        help="begin again from silver, as after a full refresh",
    )

    command = add(
        "stream",
        _stream,
        "keep tables current as files arrive",
        _add_warehouse_folder_option,
        _add_time_options,
    )
    command.add_argument(
        "jobs", nargs="+", choices=_STREAMS, metavar="JOB", help=", ".join(_STREAMS)
    )
    command.add_argument(
        "--inbox",
        required=True,
        help="the folder with one subfolder of arriving files per source",
    )
    command.add_argument("--format", choices=FILE_FORMATS, default="csv")
    command.add_argument(
        "--headers-like",
        help="a delivery whose files have the headers that arriving CSV files have",
    )
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--every",
        help="run at this interval, such as '5 minutes' (default: catch up and stop)",
    )
    command.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start (default: shuffle partitions)",
    )


def _add_reading_commands(add: Callable[..., ArgumentParser]) -> None:
    command = add(
        "tables",
        _tables,
        "list the published tables and their versions",
        _add_warehouse_folder_option,
    )
    command.add_argument(
        "--unused",
        action="store_true",
        help="list the folders that no current version needs instead",
    )

    command = add(
        "sql",
        _sql,
        "query the warehouse's tables by name",
        _add_warehouse_folder_option,
        _add_output_options,
    )
    command.add_argument(
        "statement", help="Spark SQL, such as 'SELECT * FROM gold_payer_performance'"
    )
    command.add_argument(
        "--explain",
        action="store_true",
        help="show the query's plan instead of its rows",
    )

    command = add(
        "register",
        _register,
        "keep views of the tables in Spark's catalog from now on",
        _add_warehouse_folder_option,
    )
    command.add_argument(
        "--prefix",
        default="",
        help="put before the layers' names, if warehouses share a catalog",
    )

    add(
        "reconcile",
        _reconcile,
        "compare the money in each layer's tables",
        _add_warehouse_options,
    )

    command = add(
        "land",
        _land,
        "turn a CSV delivery into the Parquet extracts that reports read",
        _add_time_format_option,
    )
    command.add_argument(
        "--delivery", required=True, help="the folder of the five CSV files"
    )
    command.add_argument(
        "--clinic-files", help="a folder of small CSV files of further encounters"
    )
    command.add_argument(
        "--extracts", required=True, help="the folder for the new extracts"
    )

    add("reports", None, "list the reports")
    command = add(
        "report",
        _report,
        "run one report on Parquet extracts",
        _add_time_options,
        _add_output_options,
    )
    command.add_argument(
        "name",
        choices=available_reports(),
        metavar="NAME",
        help="see the reports command",
    )
    command.add_argument(
        "--extracts", required=True, help="the folder of the <table>.parquet files"
    )
    command.add_argument(
        "--target",
        help="the warehouse for whatever the report stores (default: scratch space)",
    )


def _add_load_test_commands(add: Callable[..., ArgumentParser]) -> None:
    command = add(
        "scale-out",
        _scale_out,
        "multiply silver for a load test",
        _add_warehouse_options,
    )
    command.add_argument(
        "--target",
        required=True,
        help="the folder of the warehouse that gets the copies",
    )
    command.add_argument("--payer-copies", type=int, default=Copies.payers)
    command.add_argument("--patient-copies", type=int, default=Copies.patients)
    command.add_argument("--fact-copies", type=int, default=Copies.facts)

    command = add(
        "tune",
        _tune,
        "lay bronze out for the standard lookups and time them",
        _add_warehouse_options,
    )
    command.add_argument(
        "--layouts",
        required=True,
        help="the folder for the layouts; those still true are kept",
    )
    command.add_argument(
        "--copies",
        action="store_true",
        help="take the tables that were multiplied, not bronze",
    )


def build_parser() -> ArgumentParser:
    """Build the parser for all subcommands. The parsed ``run`` attribute holds the subcommand's handler."""
    parser = ArgumentParser(
        prog="claimlake", description="Healthcare billing on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable | None,
        description: str,
        *option_adders: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        command = subparsers.add_parser(name, help=description, description=description)
        command.set_defaults(run=handler, time_format=None)
        for add_options in option_adders:
            add_options(command)
        return command

    for add_command_group in (
        _add_loading_commands,
        _add_reading_commands,
        _add_load_test_commands,
    ):
        add_command_group(add_command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a refresh or repair did not load every table."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "reports":
        return _list_reports()
    if (
        options.command == "refresh"
        and not options.delivery
        and refresh.BRONZE in (options.layer or refresh.LAYERS)
    ):
        parser.error("loading bronze needs --delivery")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimlake").setLevel(logging.INFO)
    spark = build_session(f"claimlake {options.command}")
    with use_time_formats(spark, options.time_format or ()):
        return options.run(spark, options)
