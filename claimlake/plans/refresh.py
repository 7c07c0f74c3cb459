"""Full refresh pipeline: load CSV files through the bronze, silver and gold layers."""

from collections.abc import Collection, Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.times import to_utc
from claimlake.operators.frames import union_all, summary_frame
from claimlake.plans.bronze import load_bronze
from claimlake.plans.gold import load_gold
from claimlake.plans.layer import LayerRun
from claimlake.plans.silver import load_silver
from claimlake.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse

LAYERS = (BRONZE, SILVER, GOLD)

_HISTORY_SCHEMA = "as_of timestamp, layer string, table_name string, status string, built_rows bigint, seconds double, cause string"


def refresh(
    folder: str | None,
    warehouse: Warehouse,
    as_of: datetime,
    layers: Collection[str] = LAYERS,
    resume: bool = False,
) -> list[LayerRun]:
    """Run the selected layers in order. Only bronze requires the source files in ``folder``.

    Layers share only published tables, and each table is published atomically, so an interrupted
    run is safe to retry. With ``resume``, tables that were already completed are skipped.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(f"There is no layer named {', '.join(sorted(unknown_layers))}")
    if BRONZE in layers and folder is None:
        raise ValueError("Loading bronze needs the folder of a delivery")
    runs = []
    if BRONZE in layers:
        runs.append(load_bronze(folder, warehouse, as_of, resume=resume))
    if SILVER in layers:
        runs.append(load_silver(warehouse, warehouse, as_of, resume=resume))
    if GOLD in layers:
        runs.append(load_gold(warehouse, warehouse, as_of, resume=resume))
    return runs


def build_load_audit(runs: Iterable[LayerRun]) -> DataFrame:
    """Return the load status and current stored row count for each table in a refresh."""
    audit_df = union_all(run.audit() for run in runs)
    return audit_df.select(
        "layer", "table_name", "status", F.col("stored_rows").alias("row_count")
    )


def record_history(
    spark: SparkSession, runs: Iterable[LayerRun], as_of: datetime, folder: str
) -> None:
    """Append each table's status, cause and duration to a Parquet run history that persists beyond the logs."""
    records = [
        (
            to_utc(as_of),
            run.layer,
            outcome.table,
            outcome.status,
            outcome.built_rows,
            outcome.seconds,
            outcome.cause(),
        )
        for run in runs
        for outcome in run.outcomes
    ]
    summary_frame(spark, records, _HISTORY_SCHEMA).withColumn(
        "recorded_at", F.now()
    ).write.mode("append").parquet(folder)
