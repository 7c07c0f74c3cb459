"""End-to-end tests from CSV through bronze, silver and gold, checked against hand-calculated results."""

from collections import Counter
from dataclasses import dataclass

import pytest

from claimlake.plans import bronze, gold, silver
from claimlake.plans import queries as plans
from claimlake.plans.refresh import build_load_audit, refresh
from claimlake.sources.parquet import ParquetTable, ParquetWarehouse
from tests.small_delivery import (
    AS_OF,
    EXPECTED,
    FILES,
    SELF_PAY,
    assert_as_expected,
    write_delivery,
    read_stored_table,
)
from tests.support import row_multiset, collect_rows, utc


def get_unloaded_table_statuses(runs):
    return {outcome.table: outcome.status for run in runs for outcome in run.not_loaded}


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("refresh")
    warehouse = ParquetWarehouse(spark, str(folder / "warehouse"))
    return warehouse, refresh(write_delivery(folder / "delivery"), warehouse, AS_OF)


@pytest.mark.parametrize("name", EXPECTED)
def test_table_matches_expected_rows(refreshed, name):
    assert_as_expected(refreshed[0], name)


def test_load_audit_matches_stored_row_counts(refreshed):
    audit = collect_rows(build_load_audit(refreshed[1]))
    assert len(audit) == 15
    assert {
        (name.split("_")[0], name, "loaded", len(rows))
        for name, (_, *rows) in EXPECTED.items()
    } < set(audit)
    assert refreshed[1][0].summary() == "bronze: 5 of 5 tables loaded, 22 rows"


def test_control_totals_match_stored_bronze_data(refreshed):
    assert ("bronze_payers", "loaded", 3, 6, 1, 15) in collect_rows(
        bronze.compute_control_totals(refreshed[1][0])
    )


def test_lineage_truncates_run_time_to_day_and_second(spark):
    df = bronze.add_lineage(
        spark.range(1), "payers.csv", utc("2026-03-04T05:06:07.891")
    )
    assert collect_rows(df) == [
        (
            0,
            utc("2026-03-04"),
            utc("2026-03-04T05:06:07"),
            "payers.csv",
            "bronze_layer_script",
        )
    ]


def test_incomplete_delivery_writes_nothing(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="claims.csv"):
        refresh(write_delivery(tmp_path / "delivery", claims=None), warehouse, AS_OF)
    assert not (tmp_path / "warehouse").exists()


def test_malformed_file_fails_only_its_table_and_skips_downstream_tables(
    warehouse, tmp_path
):
    folder = write_delivery(
        tmp_path / "delivery",
        claims=FILES["claims"] + "c6,p1,d1,,,surplus\n",
        payers="Id,NAME\n",
    )
    assert get_unloaded_table_statuses(refresh(folder, warehouse, AS_OF)) == {
        "bronze_claims": "failed",
        "bronze_payers": "skipped",
        "silver_payers_dim": "skipped",
        "silver_claims_fact": "skipped",
        "gold_patient_monthly_summary": "skipped",
        "gold_payer_performance": "skipped",
        "gold_encounter_summary": "skipped",
    }
    assert row_multiset(
        read_stored_table(warehouse, "silver_patients_dim"), "payer_id", "payer_name"
    ) == Counter({(None, SELF_PAY): 3})


def test_invalid_delivery_leaves_published_tables_unchanged(warehouse, tmp_path):
    refresh(write_delivery(tmp_path / "good"), warehouse, AS_OF, ["bronze", "silver"])
    invalid_delivery = write_delivery(
        tmp_path / "faulty",
        patients=FILES["patients"].replace("1980-06-15", "1890-01-01"),
        payers="Id,TITLE\ny1,Alpha\n",
        claims_transactions=FILES["claims_transactions"]
        + "t1,c1,2024-01-02,CHARGE,-500,0,0,001\n",
    )
    assert get_unloaded_table_statuses(refresh(invalid_delivery, warehouse, AS_OF)) == {
        "silver_patients_dim": "failed",
        "silver_payers_dim": "failed",
        "silver_claims_fact": "rejected",
        "silver_claims_transactions_fact": "rejected",
    }
    assert_as_expected(warehouse)


def test_claim_with_unknown_patient_rejects_only_monthly_summary(warehouse, tmp_path):
    folder = write_delivery(
        tmp_path / "delivery", claims=FILES["claims"] + "c6,p4,d1,2024-01-01,\n"
    )
    assert get_unloaded_table_statuses(refresh(folder, warehouse, AS_OF)) == {
        "gold_patient_monthly_summary": "rejected"
    }
    assert ("UNASSIGNED", 2) in collect_rows(
        read_stored_table(warehouse, "gold_payer_performance"),
        "payer_id",
        "total_claims_count",
    )


class CrashingTable(ParquetTable):
    def publish(self, draft, built_from=None):
        raise SystemExit


@dataclass(frozen=True)
class CrashingWarehouse(ParquetWarehouse):
    dies_at: str

    def table(self, layer, name):
        table = super().table(layer, name)
        return CrashingTable(self.spark, table.path) if name == self.dies_at else table


@pytest.mark.parametrize(
    "dies_at", ["bronze_claims", "silver_claims_fact", "gold_payer_performance"]
)
def test_resume_after_crash_matches_uninterrupted_run_and_skips_completed_tables(
    spark, warehouse, tmp_path, dies_at
):
    folder = write_delivery(tmp_path / "delivery")
    with pytest.raises(SystemExit):
        refresh(folder, CrashingWarehouse(spark, warehouse.root, dies_at), AS_OF)
    assert not warehouse.table(dies_at.split("_")[0], dies_at).exists()

    runs = refresh(folder, warehouse, AS_OF, resume=True)
    assert get_unloaded_table_statuses(runs) == {}
    assert_as_expected(warehouse)
    assert {
        warehouse.table(run.layer, outcome.table).version().number
        for run in runs
        for outcome in run.outcomes
    } == {1}


def test_resume_rebuilds_only_tables_downstream_of_changed_file(warehouse, tmp_path):
    folder = write_delivery(tmp_path / "delivery", payers="Id,NAME\ny2,Misspelt\n")
    refresh(folder, warehouse, AS_OF)
    (tmp_path / "delivery" / "payers.csv").write_text(FILES["payers"])
    refresh(folder, warehouse, AS_OF, resume=True)
    assert_as_expected(warehouse)
    assert [
        warehouse.table("gold", mart.name).version().number for mart in gold.MARTS
    ] == [2, 2, 1, 1, 1]


@pytest.mark.parametrize(
    ("report", "measure"),
    [
        (plans.gold_procedure_analysis, "total_amount"),
        (plans.gold_provider_activity_summary, "total_billed_from_encounters"),
    ],
)
def test_rankings_are_sorted_descending(spark, sample, report, measure):
    values = collect_rows(report(spark, sample), measure)
    assert values == sorted(values, reverse=True)


def test_quarantine_and_deduplication_make_invalid_tables_publishable(
    spark, messy, sample, warehouse
):
    flagged_df = plans.patients_quarantine(spark, sample, target=warehouse.root)
    assert row_multiset(
        read_stored_table(warehouse, "silver_patients_dim")
    ) == row_multiset(flagged_df.filter("reason IS NULL").drop("reason"))
    quarantined_df = warehouse.table("quarantine", "silver_patients_dim").read()
    assert (
        row_multiset(quarantined_df)
        == row_multiset(flagged_df.filter("reason IS NOT NULL"))
        != Counter()
    )

    plans.silver_claims_transactions_fact(spark, messy, target=warehouse.root)
    assert not warehouse.table("silver", "silver_claims_transactions_fact").exists()
    deduplicated_df = plans.transactions_dedupe(spark, messy, target=warehouse.root)
    assert row_multiset(
        read_stored_table(warehouse, "silver_claims_transactions_fact")
    ) == row_multiset(deduplicated_df)
