"""Load the tables of one layer concurrently, isolating failures per table."""

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from claimlake.functions.times import to_utc, instant
from claimlake.operators.frames import empty_frame, summary_frame
from claimlake.runtime.session import run_concurrently
from claimlake.sources.warehouse import Table, Warehouse
from claimlake.validation.contract import Contract, Field
from claimlake.validation.publish import FAILED, LOADED, PublishResult, publish

log = logging.getLogger(__name__)


def run_timestamp_field(layer: str) -> Field:
    """Return the timestamp field that identifies which run produced a row."""
    return Field(f"{layer}_processing_timestamp", "timestamp", coerce=True)


def add_run_timestamp(df: DataFrame, layer: str, as_of: datetime) -> DataFrame:
    """Add the run timestamp column, which has the same value for all tables in a run."""
    return df.withColumn(run_timestamp_field(layer).name, instant(as_of))


def read_or_empty(
    warehouse: Warehouse, layer: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it was never published. Other read errors propagate."""
    table = warehouse.table(layer, name)
    return table.read() if table.exists() else empty_frame(warehouse.spark, schema)


@dataclass(frozen=True)
class Step:
    """The build definition for one table, including the revision of each input."""

    table: str
    build: Callable[[], DataFrame]
    inputs: Mapping[str, str]
    contract: Contract | None = None


@dataclass(frozen=True)
class LayerRun:
    """The per-table results of one run of a layer."""

    layer: str
    warehouse: Warehouse
    outcomes: tuple[PublishResult, ...]

    @property
    def loaded(self) -> list[PublishResult]:
        return [outcome for outcome in self.outcomes if outcome.status == LOADED]

    @property
    def not_loaded(self) -> list[PublishResult]:
        return [outcome for outcome in self.outcomes if outcome.status != LOADED]

    def raise_errors(self) -> "LayerRun":
        """Raise the error of the first failed table, if any. A validation rejection is not an error."""
        for outcome in self.outcomes:
            if outcome.error:
                raise outcome.error
        return self

    def summary(self) -> str:
        row_count = sum(outcome.built_rows for outcome in self.loaded)
        text = f"{self.layer}: {len(self.loaded)} of {len(self.outcomes)} tables loaded, {row_count:,} rows"
        return "; ".join(
            [
                text,
                *(f"{outcome.table} {outcome.status}" for outcome in self.not_loaded),
            ]
        )

    def audit(self) -> DataFrame:
        """Return each table's status, built row count and currently stored row count."""

        def build_audit_row(outcome: PublishResult) -> tuple[str, str, str, int, int]:
            table = self.warehouse.table(self.layer, outcome.table)
            stored_count = table.read().count() if table.exists() else 0
            return (
                self.layer,
                outcome.table,
                outcome.status,
                outcome.built_rows,
                stored_count,
            )

        spark = self.warehouse.spark
        schema = "layer string, table_name string, status string, built_rows bigint, stored_rows bigint"
        return summary_frame(
            spark, run_concurrently(spark, build_audit_row, self.outcomes), schema
        )


def run_layer(
    layer: str,
    steps: Iterable[Step],
    target: Warehouse,
    as_of: datetime,
    resume: bool = False,
) -> LayerRun:
    """Build and publish each step's table. An error in one is logged and does not stop the others.

    With ``resume``, a table that was already published for this run time from the same inputs is
    not rebuilt, so a restart repeats only unfinished work.
    """

    def publish_step(step: Step, table: Table) -> PublishResult:
        lineage = {"as_of": to_utc(as_of).isoformat(), **step.inputs}
        if resume and table.built_from() == lineage:
            log.info("%s is up to date and was kept", table.name)
            df = table.read()
            return PublishResult(table.name, LOADED, df.count(), df)
        return publish(step.build(), table, step.contract, lineage)

    def run_step(step: Step) -> PublishResult:
        start_time = time.perf_counter()
        try:
            outcome = publish_step(step, target.table(layer, step.table))
        except Exception as error:
            log.exception("%s failed and was left as it is", step.table)
            outcome = PublishResult(step.table, FAILED, error=error)
        return replace(outcome, seconds=time.perf_counter() - start_time)

    layer_run = LayerRun(
        layer, target, tuple(run_concurrently(target.spark, run_step, steps))
    )
    log.log(
        logging.WARNING if layer_run.not_loaded else logging.INFO,
        "%s",
        layer_run.summary(),
    )
    return layer_run
