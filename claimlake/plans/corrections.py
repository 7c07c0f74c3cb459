"""Upsert encounter corrections between full refreshes, rewriting only the affected month partitions."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.cells import to_amount
from claimlake.functions.money import total
from claimlake.functions.times import year_month
from claimlake.operators.ranking import max_per_key
from claimlake.operators.skew import join_dimension
from claimlake.plans.cleaning import clean_encounters, drop_reason
from claimlake.plans.layer import add_run_timestamp
from claimlake.plans.silver import ENCOUNTERS_CONTRACT
from claimlake.runtime.scratch import materialize
from claimlake.sources.catalog import ENCOUNTERS
from claimlake.sources.parquet import ParquetWarehouse
from claimlake.sources.warehouse import GOLD, QUARANTINE, SILVER

log = logging.getLogger(__name__)

# Stored with each corrected row, so that a late-arriving older update cannot overwrite a newer one.
_PRECEDENCE = ("received_at", "update_id")
_COLUMNS = (*ENCOUNTERS_CONTRACT.columns, *_PRECEDENCE)


def _month() -> Column:
    return year_month(F.col("encounter_date"))


def rejection_reason() -> Column:
    """Return the reason a bronze update is rejected, or null if it is valid."""
    negative_reasons = [
        F.when(to_amount(F.col(name)) < 0, f"negative_{name}")
        for name in ENCOUNTERS.amounts
    ]
    return F.coalesce(drop_reason(ENCOUNTERS), *negative_reasons)


def get_latest_valid_updates(updates: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest valid update for each encounter, with the silver cleaning rules applied."""
    valid_updates = add_run_timestamp(
        clean_encounters(updates.filter(rejection_reason().isNull())), SILVER, as_of
    )
    order_cols = [
        *_PRECEDENCE,
        *(name for name in ENCOUNTERS_CONTRACT.columns if name != "encounter_id"),
    ]
    return max_per_key(valid_updates, ["encounter_id"], order_cols).select(*_COLUMNS)


def aggregate_provider_months(encounters: DataFrame) -> DataFrame:
    """Aggregate patient count, encounter count and cost by provider and month."""
    return (
        encounters.dropna(subset="provider_id")
        .groupBy(_month().alias("year_month"), "provider_id")
        .agg(
            F.count_distinct("patient_id").alias("total_patients_seen"),
            F.count_distinct("encounter_id").alias("total_encounters"),
            total("total_claim_cost").alias("total_billed"),
        )
    )


class CorrectedEncounters:
    """Manages the month-partitioned encounter fact, its quarantined updates and the monthly provider mart."""

    def __init__(self, warehouse: ParquetWarehouse):
        self.table = warehouse.table(SILVER, "silver_encounters_corrected")
        self.quarantine = warehouse.table(QUARANTINE, "encounter_updates")
        self.mart = warehouse.table(GOLD, "gold_provider_monthly_summary")

    def start_from(self, encounters: DataFrame) -> None:
        """Overwrite the table with the encounter fact as the baseline before any corrections."""
        null_precedence = {
            "received_at": F.lit(None).cast("timestamp"),
            "update_id": F.lit(None).cast("bigint"),
        }
        self.table.replace(
            encounters.withColumns(null_precedence).select(*_COLUMNS), part_by=_month()
        )

    def read(self) -> DataFrame:
        """Return the current encounters, each with the ``update_id`` that last corrected it, or null."""
        return self.table.read().drop("received_at")

    def merge(self, updates: DataFrame, as_of: datetime) -> list[str]:
        """Upsert encounters by id and return the month partitions that were rewritten.

        The merge is idempotent and independent of how updates are batched or ordered. All partitions
        are committed atomically, so a failed merge leaves the table unchanged.
        """
        self._quarantine(updates)
        base_version = self.table.version()
        latest_updates = materialize(get_latest_valid_updates(updates, as_of))
        precedence = F.struct(*_PRECEDENCE)

        existing = self.table.read(version=base_version).select(
            "encounter_id", "encounter_date", *_PRECEDENCE
        )
        matched = (
            join_dimension(
                existing,
                latest_updates.select("encounter_id"),
                "encounter_id",
                "left_semi",
            )
            .groupBy("encounter_id")
            .agg(
                F.max(precedence).alias("stored_precedence"),
                F.collect_set(_month()).alias("stored_months"),
            )
        )
        is_newer = F.coalesce(precedence > F.col("stored_precedence"), F.lit(True))
        changes = materialize(
            latest_updates.join(matched, "encounter_id", "left").filter(is_newer)
        )

        affected_months = changes.select(
            F.explode(F.array_append(F.coalesce("stored_months", F.array()), _month()))
        )
        months = sorted(month for (month,) in affected_months.distinct().collect())
        if months:
            unchanged = join_dimension(
                self.table.read(months, base_version),
                changes.select("encounter_id"),
                "encounter_id",
                "left_anti",
            )
            draft = self.table.draft(
                unchanged.unionByName(changes.select(*_COLUMNS)), part_by=_month()
            )
            self.table.amend(base_version, draft, replacing=months)
        log.info(
            "%s: corrections rewrote %d of %d months",
            self.table.name,
            len(months),
            len({*base_version.parts, *months}),
        )
        return months

    def refresh_mart(self) -> list[str]:
        """Rebuild the mart partitions whose encounters have changed, and return those months.

        The mart records the source files of each partition, so it catches up with any number of
        merges, even if a job stopped between a merge and this refresh.
        """
        source_version = self.table.version()
        if not self.mart.exists():
            self.mart.create_empty(
                aggregate_provider_months(self.table.read([], source_version)).schema
            )
        base_version = self.mart.version()
        stale_months = sorted(
            month
            for month in {*source_version.parts, *base_version.built_from}
            if source_version.parts.get(month) != base_version.built_from.get(month)
        )
        if stale_months:
            draft = self.mart.draft(
                aggregate_provider_months(
                    self.table.read(stale_months, source_version)
                ),
                part_by=F.col("year_month"),
            )
            self.mart.amend(
                base_version,
                draft,
                replacing=stale_months,
                built_from=source_version.parts,
            )
        return stale_months

    def _quarantine(self, updates: DataFrame) -> None:
        rejected = (
            updates.withColumn("reason", rejection_reason())
            .dropna(subset="reason")
            .dropDuplicates(["update_id"])
        )
        if self.quarantine.exists():
            self.quarantine.append(
                rejected.join(self.quarantine.read(), "update_id", "left_anti")
            )
        else:
            self.quarantine.create(rejected)
