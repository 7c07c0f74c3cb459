"""SCD Type 2 history of the patient dimension, which itself is fully overwritten on each refresh."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.functions.times import to_utc, instant
from claimlake.plans.layer import run_timestamp_field
from claimlake.plans.repairs import read_quarantined_patients
from claimlake.plans.silver import PATIENTS_DIM, read_silver
from claimlake.sources.parquet import ParquetWarehouse
from claimlake.sources.warehouse import SILVER

log = logging.getLogger(__name__)

# A change in any of these starts a new version. Age and the run timestamp are excluded because
# they change even when the source data does not.
TRACKED_COLUMNS = (
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "payer_id",
    "payer_name",
)

_CURRENT = "current"


def compute_scd2_versions(
    current: DataFrame, patients: DataFrame, quarantined: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the versions in ``current``, closing those changed in or missing from ``patients``, plus new versions.

    Both inputs have one row per patient, so the join cannot be skewed.
    """

    def pack_version(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "patient_id",
            F.struct(*TRACKED_COLUMNS, "valid_from", "valid_to").alias(name),
        )

    def get_tracked_fields(version: Column) -> Column:
        return F.struct(*(version[name].alias(name) for name in TRACKED_COLUMNS))

    old, new = F.col("old"), F.col("new")
    quarantined_ids = (
        quarantined.select("patient_id")
        .distinct()
        .withColumn("is_undecided", F.lit(True))
    )
    keep_open = get_tracked_fields(old).eqNullSafe(get_tracked_fields(new)) | (
        new.isNull() & F.col("is_undecided")
    )
    versions = F.when(keep_open, F.array(old)).otherwise(
        F.array(old.withField("valid_to", instant(as_of)), new)
    )
    return (
        pack_version(current, "old")
        .join(quarantined_ids, "patient_id", "left")
        .join(
            pack_version(_create_open_versions(patients, as_of), "new"),
            "patient_id",
            "full",
        )
        .select("patient_id", F.inline(versions))
        .dropna(subset="valid_from")
    )


def _create_open_versions(patients: DataFrame, as_of: datetime) -> DataFrame:
    validity_cols = {
        "valid_from": instant(as_of),
        "valid_to": F.lit(None).cast("timestamp"),
    }
    return patients.select("patient_id", *TRACKED_COLUMNS).withColumns(validity_cols)


class PatientHistory:
    """SCD Type 2 patient table. Versions are valid between run times; ``valid_to`` is null for current ones.

    Closed versions go to separate partitions that are never read again here, so the cost of
    recording a snapshot does not grow with the history.
    """

    def __init__(self, warehouse: ParquetWarehouse):
        self.table = warehouse.table(SILVER, "silver_patients_history")

    def record(
        self, patients: DataFrame, quarantined: DataFrame, as_of: datetime
    ) -> None:
        """Merge a valid snapshot of the patient dimension. Patients in ``quarantined`` are not treated as deleted.

        No rows change if the snapshot is empty, or if this run time or a later one is already recorded.
        """
        if not self.table.exists():
            self.table.create_empty(_create_open_versions(patients, as_of).schema)
        base_version = self.table.version()
        last_as_of = base_version.built_from.get("as_of")
        if (
            last_as_of and datetime.fromisoformat(last_as_of) >= to_utc(as_of)
        ) or patients.isEmpty():
            log.warning(
                "%s was given no rows newer than its own and was left as it is",
                self.table.name,
            )
            return
        versions = compute_scd2_versions(
            self.table.read([_CURRENT], base_version), patients, quarantined, as_of
        )
        partition_key = F.when(F.col("valid_to").isNull(), _CURRENT).otherwise(
            f"closed_{base_version.number}"
        )
        self.table.amend(
            base_version,
            self.table.draft(versions, partition_key),
            [_CURRENT],
            {"as_of": to_utc(as_of).isoformat()},
        )


def record_published_patients(warehouse: ParquetWarehouse, as_of: datetime) -> None:
    """Record the published dimension in the history, using only quarantined rows from the run that built it."""
    patients = read_silver(warehouse, PATIENTS_DIM)
    timestamp_col = run_timestamp_field(SILVER).name
    quarantined = read_quarantined_patients(warehouse).join(
        patients.select(timestamp_col).limit(1), timestamp_col, "left_semi"
    )
    PatientHistory(warehouse).record(patients, quarantined, as_of)
