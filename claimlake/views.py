"""Expose warehouse tables as SQL views."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from claimlake.functions.cells import quoted
from claimlake.operators.frames import summary_frame
from claimlake.plans.layer import LayerRun, run_timestamp_field
from claimlake.runtime.session import run_concurrently
from claimlake.sources.parquet import ParquetWarehouse
from claimlake.sources.warehouse import BRONZE, QUARANTINE
from claimlake.streaming.jobs import LiveTables


def register_views(warehouse: ParquetWarehouse) -> list[str]:
    """Register each table as a temporary view of the same name, prefixing quarantine tables with ``quarantine_``.

    Each view is pinned to the current table version, so a refresh does not affect a long-running analysis.
    """
    sinks_by_path = {sink.table.path: sink for sink in LiveTables(warehouse).all()}
    view_names = []
    for layer, table in warehouse.tables():
        view_names.append(
            f"{layer}_{table.name}" if layer == QUARANTINE else table.name
        )
        sinks_by_path.get(table.path, table).read().createOrReplaceTempView(
            quoted(view_names[-1])
        )
    return view_names


def audit_views(
    spark: SparkSession,
    reader_session: SparkSession,
    runs: Iterable[LayerRun],
    prefix: str = "",
) -> DataFrame:
    """Report each table's refresh status, with the row count and latest run timestamp visible to ``reader_session``."""

    def query_view_stats(table_info: tuple[str, str, str]) -> tuple:
        layer, name, _ = table_info
        view = f"{prefix}{layer}.{name}"
        timestamp_column = (
            "execution_timestamp"
            if layer == BRONZE
            else run_timestamp_field(layer).name
        )
        if not reader_session.catalog.tableExists(view):
            return *table_info, 0, None
        return (
            *table_info,
            *reader_session.sql(
                f"SELECT count(*), unix_micros(max({timestamp_column})) FROM {view}"
            ).first(),
        )

    tables = [
        (run.layer, result.table, result.status)
        for run in runs
        for result in run.outcomes
    ]
    schema = "layer string, table_name string, status string, visible_rows bigint, micros bigint"
    stats_df = summary_frame(
        spark, run_concurrently(reader_session, query_view_stats, tables), schema
    )
    return stats_df.selectExpr(
        "* EXCEPT (micros)", "timestamp_micros(micros) AS visible_run_time"
    )
