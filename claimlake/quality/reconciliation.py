"""Reconciliation of control totals across layers, to detect lost or double-counted amounts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.cells import to_amount
from claimlake.functions.money import add_amounts, total
from claimlake.operators.frames import summary_frame
from claimlake.plans import gold, silver
from claimlake.runtime.session import run_concurrently
from claimlake.sources.catalog import ENCOUNTERS, TRANSACTIONS
from claimlake.sources.warehouse import BRONZE, GOLD, SILVER, Warehouse


@dataclass(frozen=True)
class ControlTotal:
    """A table's amount column and the upstream table to reconcile it against."""

    layer: str
    table: str
    column: str
    origin: str | None = None


CONTROL_TOTALS = (
    ControlTotal(BRONZE, TRANSACTIONS.bronze_table, "transaction_amount"),
    ControlTotal(
        SILVER,
        silver.TRANSACTIONS_FACT.name,
        "transaction_amount",
        TRANSACTIONS.bronze_table,
    ),
    ControlTotal(
        GOLD,
        gold.PROCEDURE_ANALYSIS.name,
        "total_amount",
        silver.TRANSACTIONS_FACT.name,
    ),
    ControlTotal(
        SILVER,
        silver.CLAIMS_FACT.name,
        "total_billed_amount",
        TRANSACTIONS.bronze_table,
    ),
    ControlTotal(
        GOLD,
        gold.MONTHLY_SUMMARY.name,
        "total_billed_amount_month",
        silver.CLAIMS_FACT.name,
    ),
    ControlTotal(
        GOLD,
        gold.PAYER_PERFORMANCE.name,
        "total_billed_amount",
        silver.CLAIMS_FACT.name,
    ),
    ControlTotal(
        GOLD,
        gold.ENCOUNTER_SUMMARY.name,
        "total_billed_amount_encounter",
        silver.CLAIMS_FACT.name,
    ),
    ControlTotal(BRONZE, ENCOUNTERS.bronze_table, "total_claim_cost"),
    ControlTotal(
        SILVER, silver.ENCOUNTERS_FACT.name, "total_claim_cost", ENCOUNTERS.bronze_table
    ),
    ControlTotal(
        GOLD,
        gold.PROVIDER_ACTIVITY.name,
        "total_billed_from_encounters",
        silver.ENCOUNTERS_FACT.name,
    ),
)

_REPORT_SCHEMA = "table_name string, origin string, row_count bigint, total_amount double, origin_amount double"


def reconcile(
    spark: SparkSession, read_table: Callable[[str, str], DataFrame | None]
) -> DataFrame:
    """Return each table's row count, total amount and ``difference`` from its upstream total.

    ``read_table`` returns a table by layer and name, or None if it is missing. Missing tables have null metrics.
    """

    def compute_metrics(control: ControlTotal) -> tuple[int | None, float | None]:
        df = read_table(control.layer, control.table)
        amount = F.col(control.column)
        if df is None:
            return None, None
        amounts_df = df.select(
            (to_amount(amount) if control.layer == BRONZE else amount).alias("amount")
        )
        return tuple(amounts_df.agg(F.count("*"), total("amount")).first())

    metrics = dict(
        zip(CONTROL_TOTALS, run_concurrently(spark, compute_metrics, CONTROL_TOTALS))
    )
    totals_by_table = {
        control.table: amount for control, (_, amount) in metrics.items()
    }
    records = [
        (
            control.table,
            control.origin,
            *metrics[control],
            totals_by_table.get(control.origin),
        )
        for control in CONTROL_TOTALS
    ]
    difference = add_amounts(F.col("total_amount"), -F.col("origin_amount"))
    return (
        summary_frame(spark, records, _REPORT_SCHEMA)
        .withColumn("difference", difference)
        .drop("origin_amount")
    )


def reconcile_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run ``reconcile`` on the published tables. A table left stale by a rejected load shows up as a difference."""

    def read_table(layer: str, name: str) -> DataFrame | None:
        table = warehouse.table(layer, name)
        return table.read() if table.exists() else None

    return reconcile(warehouse.spark, read_table)
