from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimlake.plans.cleaned import CleanedExtracts
from claimlake.plans.corrections import CorrectedEncounters, aggregate_provider_months
from claimlake.plans.queries import encounters_upsert
from claimlake.plans.silver import ENCOUNTERS_FACT
from tests.small_delivery import AS_OF
from tests.support import row_multiset, collect_rows, utc, write_extracts


def encounter(encounter_id, start, cost="10"):
    return {
        "id": encounter_id,
        "start": start,
        "patient": "p1",
        "provider": "d1",
        "total_claim_cost": cost,
    }


def update(update_id, received_day, *encounter_args):
    return {
        "update_id": update_id,
        "received_at": utc(f"2026-01-0{received_day}"),
        **encounter(*encounter_args),
    }


def set_up_encounters(spark, extracts_dir, warehouse):
    extracts = CleanedExtracts(spark, extracts_dir)
    encounters = CorrectedEncounters(warehouse)
    encounters.start_from(extracts.silver(ENCOUNTERS_FACT))
    return encounters, extracts.encounter_updates()


@pytest.fixture
def small(spark, tmp_path, warehouse):
    tables = {
        "encounters": [
            encounter("moves", "2025-01-05"),
            encounter("stays", "2025-02-05"),
            encounter("fixed", "2025-03-05"),
        ],
        "encounter_updates": [
            update(1, 2, "moves", "2025-04-05"),
            update(2, 3, "fixed", "2025-03-05", "30"),
            update(3, 2, "fixed", "2025-02-06", "20"),
            update(4, 4, "stays", "2025-02-05", "-1"),
            *[update(5, 4, "stays", "someday")] * 2,
        ],
    }
    return set_up_encounters(
        spark, write_extracts(tmp_path / "extracts", tables), warehouse
    )


def test_merge_rewrites_only_affected_partitions_and_drops_empty_ones(small):
    encounters, updates_df = small
    encounters.refresh_mart()
    files_before = [
        table.read(["2025-02"]).inputFiles()
        for table in (encounters.table, encounters.mart)
    ]

    assert (
        encounters.merge(updates_df, AS_OF)
        == encounters.refresh_mart()
        == ["2025-01", "2025-03", "2025-04"]
    )
    assert [
        table.read(["2025-02"]).inputFiles()
        for table in (encounters.table, encounters.mart)
    ] == files_before
    assert sorted(encounters.mart.version().parts) == ["2025-02", "2025-03", "2025-04"]
    billed_by_month = dict(
        collect_rows(encounters.mart.read(), "year_month", "total_billed")
    )
    assert billed_by_month == {"2025-02": 10, "2025-03": 30, "2025-04": 10}


def test_merge_and_quarantine_are_idempotent(small):
    encounters, updates_df = small
    encounters.merge(updates_df, AS_OF)
    assert (
        encounters.merge(updates_df, AS_OF)
        == encounters.merge(updates_df.filter("update_id = 3"), AS_OF)
        == []
    )
    quarantined_rows = row_multiset(encounters.quarantine.read(), "update_id", "reason")
    assert quarantined_rows == Counter(
        [(4, "negative_total_claim_cost"), (5, "unreadable_start")]
    )


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(small, monkeypatch):
    encounters, updates_df = small
    rows_before = row_multiset(encounters.read())

    def raise_connection_error(*_, **__):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(encounters.table, "amend", raise_connection_error)
        encounters.merge(updates_df, AS_OF)
    assert row_multiset(encounters.read()) == rows_before
    encounters.merge(updates_df, AS_OF)
    assert dict(collect_rows(encounters.read(), "encounter_id", "update_id")) == {
        "moves": 1,
        "fixed": 2,
        "stays": None,
    }


def test_out_of_order_batches_produce_same_table_and_mart_as_single_merge(
    spark, messy, warehouse
):
    encounters, updates_df = set_up_encounters(spark, messy, warehouse)
    encounters.refresh_mart()
    for batch_id in (2, 0, 2, 1):
        encounters.merge(updates_df.filter(F.col("update_id") % 3 == batch_id), AS_OF)
    expected_df = encounters_upsert(spark, messy)
    assert row_multiset(encounters.read()) == row_multiset(expected_df)
    encounters.refresh_mart()
    assert row_multiset(encounters.mart.read()) == row_multiset(
        aggregate_provider_months(expected_df)
    )
