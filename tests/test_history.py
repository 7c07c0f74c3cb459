"""Tests for SCD Type 2 patient history. All patient data is synthetic."""

from collections import Counter

from pyspark.sql import functions as F

from claimlake.plans.history import (
    TRACKED_COLUMNS,
    PatientHistory,
    record_published_patients,
)
from tests.support import row_multiset, utc


def january_timestamp(day):
    return utc(f"2026-01-{day:02d}")


def test_history_tracks_patient_updates_deletes_and_reinserts(spark, warehouse):
    history = PatientHistory(warehouse)

    def record_snapshot(day, quarantined_ids=(), **payers):
        df = spark.createDataFrame(
            list(payers.items()), "patient_id string, payer_id string"
        )
        patients = df.withColumns(
            {name: F.lit("same") for name in TRACKED_COLUMNS if name != "payer_id"}
        )
        history.record(
            patients,
            spark.createDataFrame(
                [(id,) for id in quarantined_ids], "patient_id string"
            ),
            january_timestamp(day),
        )

    record_snapshot(1, steady=None, switches="y1", returns="y1", faulty="y1")
    record_snapshot(
        2, ["faulty", "faulty", "stranger"], steady=None, switches=None, joins="y2"
    )
    closed_version_files = history.table.read(
        set(history.table.version().parts) - {"current"}
    ).inputFiles()
    record_snapshot(2, steady="ignored, as this run time is recorded")
    record_snapshot(3)
    record_snapshot(4, steady=None, switches=None, returns="y1", faulty="y1")

    assert row_multiset(
        history.table.read(), "patient_id", "payer_id", "valid_from", "valid_to"
    ) == Counter(
        [
            ("steady", None, january_timestamp(1), None),
            ("switches", "y1", january_timestamp(1), january_timestamp(2)),
            ("switches", None, january_timestamp(2), None),
            ("returns", "y1", january_timestamp(1), january_timestamp(2)),
            ("returns", "y1", january_timestamp(4), None),
            ("faulty", "y1", january_timestamp(1), None),
            ("joins", "y2", january_timestamp(2), january_timestamp(4)),
        ]
    )
    assert closed_version_files and set(closed_version_files) < set(
        history.table.read().inputFiles()
    )


def test_quarantine_keeps_patient_version_open_only_until_next_refresh(
    spark, warehouse
):
    def publish_patients(layer, day, *ids):
        columns = {name: F.lit("same") for name in TRACKED_COLUMNS} | {
            "silver_processing_timestamp": F.lit(january_timestamp(day))
        }
        df = spark.createDataFrame(
            [(id,) for id in ids], "patient_id string"
        ).withColumns(columns)
        warehouse.table(layer, "silver_patients_dim").replace(df)

    publish_patients("quarantine", 2, "faulty")
    for day, ids in enumerate(
        [("steady", "faulty"), ("steady",), ("steady",)], start=1
    ):
        publish_patients("silver", day, *ids)
        record_published_patients(warehouse, january_timestamp(day))
    end_timestamps = row_multiset(
        PatientHistory(warehouse).table.read(), "patient_id", "valid_to"
    )
    assert end_timestamps == Counter(
        [("steady", None), ("faulty", january_timestamp(3))]
    )
