import pytest

from claimlake.cli import main
from claimlake.plans.corrections import CorrectedEncounters
from claimlake.sources.parquet import ParquetWarehouse
from claimlake.streaming.jobs import LiveTables
from tests.small_delivery import FILES, assert_as_expected, write_delivery
from tests.support import row_multiset, collect_rows, utc, write_extracts


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    common_args = [
        "refresh",
        "--warehouse",
        f"{base_dir}/warehouse",
        "--as-of",
        "2026-01-01",
    ]
    assert (
        main(
            [
                *common_args,
                "--delivery",
                write_delivery(base_dir / "delivery"),
                "--layer",
                "bronze",
            ]
        )
        == 0
    )
    assert main([*common_args, "--layer", "silver", "--layer", "gold"]) == 0
    return ParquetWarehouse(spark, f"{base_dir}/warehouse")


def test_layers_run_as_separate_commands(loaded):
    assert_as_expected(loaded)


def test_failed_table_load_returns_nonzero_exit_code(warehouse, tmp_path):
    delivery_dir = write_delivery(tmp_path / "delivery", payers="")
    assert (
        main(
            [
                "refresh",
                "--warehouse",
                warehouse.root,
                "--delivery",
                delivery_dir,
                "--layer",
                "bronze",
            ]
        )
        == 1
    )


def test_bronze_refresh_requires_delivery_argument(capsys):
    with pytest.raises(SystemExit):
        main(["refresh", "--warehouse", "unused"])
    assert "--delivery" in capsys.readouterr().err


def test_corrections_initialize_from_published_silver(loaded, tmp_path):
    update = {
        "update_id": 1,
        "received_at": utc("2026-01-02"),
        "id": "e3",
        "start": "2024-07-01",
        "patient": "p2",
    }
    extracts_dir = write_extracts(
        tmp_path, {"encounter_updates": [{**update, "provider": "d9"}]}
    )
    assert (
        main(["correct", "--warehouse", loaded.root, "--extracts", extracts_dir]) == 0
    )
    mart_df = loaded.table("gold", "gold_provider_monthly_summary").read()
    assert sorted(collect_rows(mart_df, "year_month", "provider_id")) == [
        ("2024-01", "d1"),
        ("2024-07", "d9"),
    ]


def test_scale_out_and_tune_print_row_counts(loaded, tmp_path, capsys):
    copy_args = ["--patient-copies", "7", "--fact-copies", "2"]
    assert (
        main(
            [
                "scale-out",
                "--warehouse",
                loaded.root,
                "--target",
                f"{tmp_path}/large",
                *copy_args,
            ]
        )
        == 0
    )
    assert (
        main(["tune", "--warehouse", loaded.root, "--layouts", f"{tmp_path}/layouts"])
        == 0
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|_patients_augmentation|21|" in stdout
    assert "|join_count|5|" in stdout


def test_stream_processes_available_files_and_stops(warehouse, tmp_path):
    (tmp_path / "encounters").mkdir()
    (tmp_path / "encounters" / "first.csv").write_text(
        FILES["encounters"].replace(" Total Claim Cost ", "total_claim_cost")
    )
    assert (
        main(
            [
                "stream",
                "bronze_encounters",
                "--inbox",
                str(tmp_path),
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert warehouse.table("bronze", "live_encounters").read().count() == 5


def test_reports_run_on_landed_delivery(spark, tmp_path, capsys):
    delivery_dir = write_delivery(tmp_path / "delivery")
    extracts_args = ["--extracts", f"{tmp_path}/extracts"]
    assert (
        main(
            [
                "land",
                "--delivery",
                delivery_dir,
                "--clinic-files",
                delivery_dir,
                *extracts_args,
            ]
        )
        == 0
    )
    assert (
        main(["report", "gold_procedure_analysis", *extracts_args])
        == main(["report", "clinic_file_audit", *extracts_args])
        == 0
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|001|2|160.0|80.0|" in stdout
    assert "|encounters.csv|loaded|5|10|" in stdout


def test_sql_command_shows_explains_and_exports_query(spark, loaded, tmp_path, capsys):
    command = [
        "sql",
        "SELECT procedure_code, total_amount FROM gold_procedure_analysis WHERE procedure_code = '001'",
    ]
    for extra_args in (
        [],
        ["--explain"],
        ["--output", f"{tmp_path}/codes", "--output-format", "csv"],
    ):
        assert main([*command, "--warehouse", loaded.root, *extra_args]) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|001|160.0|" in stdout and "EqualTo(procedure_code,001)" in stdout
    assert collect_rows(spark.read.csv(f"{tmp_path}/codes", header=True)) == [
        ("001", "160.0")
    ]


def test_registered_marts_are_readable_from_new_session(spark, loaded):
    assert main(["register", "--warehouse", loaded.root]) == 0
    registered_df = spark.newSession().table("gold.gold_payer_performance")
    assert row_multiset(registered_df) == row_multiset(
        loaded.table("gold", "gold_payer_performance").read()
    )


def test_history_records_every_run_and_failure_cause(spark, warehouse, tmp_path):
    delivery_dir = write_delivery(
        tmp_path / "delivery", payers="Id,NAME\ny1,Alpha\ny1,Beta\n", claims=""
    )
    command = [
        "refresh",
        "--warehouse",
        warehouse.root,
        "--delivery",
        delivery_dir,
        "--history",
        f"{tmp_path}/history",
    ]
    assert [main([*command, "--layer", layer]) for layer in ("bronze", "silver")] == [
        1,
        1,
    ]
    history_df = spark.read.parquet(f"{tmp_path}/history")
    assert history_df.filter("seconds > 0").count() == 10
    causes = dict(
        collect_rows(history_df.dropna(subset="cause"), "table_name", "cause")
    )
    assert causes == {
        "bronze_claims": f"ValueError: {delivery_dir}/claims.csv has no header",
        "silver_payers_dim": "payer_id unique (2 rows)",
    }


def test_invalid_delivery_is_repaired_and_amounts_reconciled(
    warehouse, tmp_path, capsys
):
    csv_with_duplicate = (
        FILES["claims_transactions"] + FILES["claims_transactions"].splitlines()[1]
    )
    delivery_dir = write_delivery(
        tmp_path / "in",
        patients=FILES["patients"] + "p5,1990-01-01,a,b,X",
        claims_transactions=csv_with_duplicate,
    )
    common_args = ["--warehouse", warehouse.root]
    assert (
        main(
            [
                "refresh",
                *common_args,
                "--delivery",
                delivery_dir,
                "--layer",
                "bronze",
                "--layer",
                "silver",
            ]
        )
        == 1
    )
    assert main(["repair", "patients", "transactions", *common_args]) == 0
    assert main(["snapshot", *common_args]) == main(["reconcile", *common_args]) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|silver_claims_transactions_fact|bronze_claims_transactions|4|165.0|-140.0|"
        in stdout
    )
    assert (
        "|gold_procedure_analysis|silver_claims_transactions_fact|NULL|NULL|NULL|"
        in stdout
    )
    assert collect_rows(
        warehouse.table("quarantine", "silver_patients_dim").read(), "reason"
    ) == [("gender",)]
    assert warehouse.table("silver", "silver_patients_history").read().count() == 3


def test_tables_are_listed_with_run_timestamp(loaded, capsys):
    assert main(["tables", "--warehouse", loaded.root]) == 0
    output_rows = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [
        "gold",
        "gold_payer_performance",
        "version",
        "1",
        "2026-01-01T00:00:00+00:00",
    ] in output_rows


def test_resumed_refresh_applies_added_time_format(warehouse, tmp_path):
    overrides = {
        "patients": FILES["patients"].replace("1980-06-15", "6/15/1980"),
        "claims": FILES["claims"].replace("2024-01-02T01:00:00Z", "1/2/2024 1:00"),
    }
    command = [
        "refresh",
        "--warehouse",
        warehouse.root,
        "--delivery",
        write_delivery(tmp_path / "in", **overrides),
    ]
    assert (
        main(
            [
                *command,
                "--as-of",
                "2026-01-01",
                "--layer",
                "bronze",
                "--layer",
                "silver",
            ]
        )
        == 1
    )
    assert (
        main(
            [
                *command,
                "--as-of",
                "2026-01-01",
                "--resume",
                "--time-format",
                "M/d/yyyy[ H:mm]",
            ]
        )
        == 0
    )
    assert_as_expected(warehouse)


US_DATE_FORMAT_ARGS = ["--time-format", "MM/DD/YYYY"]


def test_land_normalizes_timestamps_matching_custom_format(spark, tmp_path):
    delivery_dir = write_delivery(
        tmp_path / "in",
        claims="Id,PATIENTID,SERVICEDATE\na,p,03/04/2024\nb,p,2024-03-05\nc,p,soon\n",
    )
    assert (
        main(
            [
                "land",
                "--delivery",
                delivery_dir,
                "--extracts",
                f"{tmp_path}/out",
                *US_DATE_FORMAT_ARGS,
            ]
        )
        == 0
    )
    service_dates = dict(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/out/claims.parquet"), "id", "servicedate"
        )
    )
    assert service_dates == {"a": "2024-03-04 00:00:00", "b": "2024-03-05", "c": "soon"}


def test_reports_corrections_and_streams_parse_custom_time_format(
    spark, warehouse, tmp_path
):
    encounter = {"id": "e", "patient": "p", "provider": "d", "start": "03/04/2024"}
    update = encounter | {"update_id": 1, "received_at": utc("2026-01-02")}
    extracts_dir = write_extracts(
        tmp_path / "in", {"encounters": [encounter], "encounter_updates": [update]}
    )
    spark.read.parquet(f"{extracts_dir}/encounters.parquet").write.parquet(
        f"{tmp_path}/inbox/encounters"
    )
    for command in (
        [
            "report",
            "latest_encounters",
            "--extracts",
            extracts_dir,
            "--output",
            f"{tmp_path}/latest",
        ],
        ["correct", "--extracts", extracts_dir, "--warehouse", warehouse.root],
        [
            "stream",
            "payer_days",
            "--inbox",
            f"{tmp_path}/inbox",
            "--format",
            "parquet",
            "--warehouse",
            warehouse.root,
        ],
    ):
        assert main([*command, *US_DATE_FORMAT_ARGS]) == 0
    expected_ts = utc("2024-03-04")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/latest"), "encounter_date") == [
        (expected_ts,)
    ]
    assert collect_rows(CorrectedEncounters(warehouse).read(), "encounter_date") == [
        (expected_ts,)
    ]
    assert collect_rows(LiveTables(warehouse).payer_days.read(), "service_day") == [
        (expected_ts.date(),)
    ]


def test_tune_runs_on_scaled_out_tables(loaded, tmp_path, capsys):
    copy_args = [f"--{kind}-copies=2" for kind in ("payer", "patient", "fact")]
    assert (
        main(
            [
                "scale-out",
                "--warehouse",
                loaded.root,
                "--target",
                f"{tmp_path}/copies",
                *copy_args,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "tune",
                "--copies",
                "--warehouse",
                f"{tmp_path}/copies",
                "--layouts",
                f"{tmp_path}/layouts",
            ]
        )
        == 0
    )
    patients_df, encounters_df = (
        loaded.table("silver", f"silver_{name}").read()
        for name in ("patients_dim", "encounters_fact")
    )
    expected_count = 2 * patients_df.join(encounters_df, "patient_id").count()
    assert (
        expected_count
        and f"|join_count|{expected_count}|" in capsys.readouterr().out.replace(" ", "")
    )
