"""Test that each stream matches the batch job's output after stops, crashes and restarts."""

import csv
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from claimlake.analytics.care import claims_in_stays
from claimlake.functions.money import total
from claimlake.plans import cleaning
from claimlake.plans.cleaned import CleanedExtracts
from claimlake.plans.silver import TRANSACTIONS_FACT
from claimlake.runtime.session import temporary_settings
from claimlake.sources.catalog import CLAIMS, ENCOUNTERS, PAYERS, TRANSACTIONS
from claimlake.sources.parquet import ParquetWarehouse
from claimlake.streaming.arrivals import Inbox
from claimlake.streaming.jobs import LiveJobs, await_streams
from claimlake.streaming.sinks import AppendTable, SortedTable, UpsertTable
from tests.messy_extracts import make_messy_extracts
from tests.small_delivery import AS_OF
from tests.support import row_multiset, collect_rows

NUM_FILES = 4


def write_inbox_files(inbox: Path, file_index: int) -> None:
    tables = make_messy_extracts()
    for source in (ENCOUNTERS, CLAIMS, TRANSACTIONS):
        (inbox / source.name).mkdir(parents=True, exist_ok=True)
        with open(inbox / source.name / f"{file_index}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, source.columns, lineterminator="\n")
            writer.writeheader()
            writer.writerows(tables[source.name][file_index::NUM_FILES])


def remove_last_checkpoint_commits(root: Path) -> None:
    """Delete each stream's latest checkpoint commit to simulate a crash between writing and committing a batch."""
    for commits_dir in root.rglob("_progress/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture(scope="module")
def extracts(spark, messy):
    return CleanedExtracts(spark, messy)


@pytest.fixture(scope="module")
def live(spark, extracts, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")
    jobs = LiveJobs(
        Inbox(f"{folder}/inbox", files_per_batch=2),
        ParquetWarehouse(spark, f"{folder}/live"),
        AS_OF,
    )

    def process_available_files():
        start_functions = (
            jobs.start_transactions,
            jobs.start_claim_totals,
            jobs.start_payer_days,
            jobs.start_claims_in_stays,
        )
        queries = jobs.start_bronze(ENCOUNTERS) + jobs.start_latest_payers(
            extracts.bronze(PAYERS)
        )
        await_streams(
            queries + [query for start in start_functions for query in start()]
        )

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        write_inbox_files(folder / "inbox", 0)
        process_available_files()
        remove_last_checkpoint_commits(folder / "live")
        for file_index in range(1, NUM_FILES):
            write_inbox_files(folder / "inbox", file_index)
        process_available_files()
    return jobs


def test_bronze_ingests_each_file_exactly_once(live, extracts):
    bronze_df = live.bronze(ENCOUNTERS).read()
    assert row_multiset(bronze_df, *ENCOUNTERS.bronze_columns) == row_multiset(
        extracts.bronze(ENCOUNTERS)
    )
    lineage = set(collect_rows(bronze_df.drop(*ENCOUNTERS.bronze_columns)))
    assert lineage == {
        (AS_OF, AS_OF, f"{file_index}.csv", "bronze_layer_script")
        for file_index in range(NUM_FILES)
    }


def test_duplicate_transactions_are_dropped_and_invalid_ones_quarantined(
    live, extracts
):
    fact_df = extracts.silver(TRANSACTIONS_FACT)
    assert row_multiset(live.transactions.read()) == row_multiset(fact_df.distinct())
    assert (
        live.unusable_transactions.read().count()
        == extracts.raw(TRANSACTIONS).count() - fact_df.count()
    )


def test_claim_totals_count_duplicate_rows_but_not_replayed_batches(live, extracts):
    assert row_multiset(live.claim_totals.read()) == row_multiset(
        cleaning.claim_totals(extracts.bronze(TRANSACTIONS))
    )


def test_out_of_order_encounter_does_not_overwrite_latest_payer(live, extracts):
    payer_names = dict(
        sorted(collect_rows(extracts.payers(), "payer_id", "payer_name"), reverse=True)
    )
    latest_rows = collect_rows(
        cleaning.latest_encounters(extracts.bronze(ENCOUNTERS)).drop("encounter_date")
    )
    assert row_multiset(live.latest_payers.read()) == Counter(
        (*row, payer_names.get(row[-1], cleaning.SELF_PAY)) for row in latest_rows
    )


def test_late_encounters_are_aggregated_by_event_date(live, extracts):
    by_day_and_payer = (
        extracts.encounters()
        .fillna({"payer_id": "UNASSIGNED"})
        .groupBy(F.to_date("encounter_date"), "payer_id")
    )
    assert row_multiset(live.payer_days.read()) == row_multiset(
        by_day_and_payer.agg(
            F.count("*"), total("total_claim_cost"), total("payer_coverage")
        )
    )


def test_claims_join_to_stays_regardless_of_arrival_order(live, extracts):
    closed_stays_df = cleaning.to_stay_intervals(
        extracts.encounters().dropna(subset="discharge_date"), AS_OF
    )
    assert row_multiset(live.claims_in_stays.read()) == row_multiset(
        claims_in_stays(extracts.claims(), closed_stays_df)
    )


def test_mismatched_header_fails_stream(warehouse, tmp_path):
    (tmp_path / "payers").mkdir()
    (tmp_path / "payers" / "swapped.csv").write_text(
        "name,id,ownership\nAlpha,y1,PRIVATE\n"
    )
    with pytest.raises(StreamingQueryException):
        await_streams(
            LiveJobs(Inbox(str(tmp_path)), warehouse, AS_OF).start_bronze(PAYERS)
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_custom_header_is_read_from_sample_file(warehouse, tmp_path, line_end):
    header = f"Member Months, NAME ,Id{line_end}"
    (tmp_path / "payers").mkdir()
    (tmp_path / "payers.csv").write_text(header, newline="")
    (tmp_path / "payers" / "first.csv").write_text(
        f'{header}12,"Alpha\r\nCare",y1{line_end}', newline=""
    )
    jobs = LiveJobs(Inbox(str(tmp_path), headers_like=str(tmp_path)), warehouse, AS_OF)
    await_streams(jobs.start_bronze(PAYERS))
    bronze_rows = collect_rows(
        jobs.bronze(PAYERS).read(), *PAYERS.bronze_columns, "source_file"
    )
    assert bronze_rows == [("y1", "Alpha\r\nCare", None, "first.csv")]


def test_bronze_ingestion_splits_large_file_across_tasks(spark, warehouse, tmp_path):
    large_file_rows = [
        (f"y{i}", f"Plan\r\n{i}" if i % 7 else "Plain", "PRIVATE") for i in range(900)
    ]
    header = "id,name,ownership\n"
    folder = tmp_path / "payers"
    folder.mkdir()
    (folder / "empty.csv").touch()
    jobs = LiveJobs(Inbox(str(tmp_path), split_above=1_000), warehouse, AS_OF)
    await_streams(jobs.start_bronze(PAYERS))
    (folder / "large.csv").write_text(
        header + "".join('{},"{}",{}\n'.format(*row) for row in large_file_rows),
        newline="",
    )
    (folder / "small [1]*.csv").write_text(f"{header}z,Small,PUBLIC\n")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "6000"}):
        await_streams(jobs.start_bronze(PAYERS))
    bronze_df = jobs.bronze(PAYERS).read()
    assert row_multiset(bronze_df, *PAYERS.bronze_columns) == Counter(
        [*large_file_rows, ("z", "Small", "PUBLIC")]
    )
    rows_per_output_file = row_multiset(
        bronze_df.filter("source_file = 'large.csv'").select(F.input_file_name())
    )
    assert len(rows_per_output_file) > 3 and rows_per_output_file.total() == len(
        large_file_rows
    )


def test_sample_file_missing_required_column_is_rejected(warehouse, tmp_path):
    (tmp_path / "payers").mkdir()
    (tmp_path / "payers.csv").write_text("id,ownership\n")
    with pytest.raises(ValueError, match="no column name"):
        LiveJobs(
            Inbox(str(tmp_path), headers_like=str(tmp_path)), warehouse, AS_OF
        ).start_bronze(PAYERS)


def test_sorted_table_writes_rows_in_sort_order(spark, warehouse):
    sink = SortedTable(warehouse.table("silver", "values"), ("id",))
    sink.write_batch(spark.range(5, 0, -1, numPartitions=1), 0)
    assert collect_rows(sink.newest_part()) == [(1,), (2,), (3,), (4,), (5,)]


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, warehouse):
    sink = UpsertTable(warehouse.table("silver", "values"), ("key",), fold_every=2)
    batches = [[("a", 5), ("b", 5)], [("a", None)], [("b", 1), ("c", 1)], [("c", 0)]]
    for batch_id in (0, 1, 1, 2, 3, 3):
        sink.write_batch(
            spark.createDataFrame(batches[batch_id], "key string, value int"), batch_id
        )
    assert row_multiset(sink.read()) == Counter([("a", None), ("b", 1), ("c", 0)])
    assert len({Path(path).parent for path in sink.read().inputFiles()}) <= 2


def test_appends_are_idempotent_and_compacted(spark, warehouse):
    sink = AppendTable(warehouse.table("silver", "values"), fold_every=3)
    for batch_id in (0, 1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 8, 9):
        sink.write_batch(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert row_multiset(sink.read()) == Counter((batch_id,) for batch_id in range(10))
    assert list(sink.table.version().parts) == ["0", "9"]


def test_write_batch_raises_after_checkpoint_loss(spark, warehouse):
    sink = AppendTable(warehouse.table("silver", "values"))
    for batch_id in (0, 1):
        sink.write_batch(spark.range(1), batch_id)
    with pytest.raises(RuntimeError, match="progress is lost"):
        sink.write_batch(spark.range(1), 0)


@pytest.mark.parametrize(
    "order",
    [(CLAIMS, ENCOUNTERS), (ENCOUNTERS, CLAIMS)],
    ids=["claims_first", "stays_first"],
)
def test_stays_of_any_length_join_claims_across_batches_after_crash(
    warehouse, tmp_path, monkeypatch, order
):
    days = [
        date(1960, 1, 1),
        *(date(2024, 1, 1) + timedelta(days=7 * week) for week in range(12)),
        date(9999, 1, 1),
    ]
    stays = [(start, stop) for start in days for stop in days]
    records = {
        CLAIMS: [{"id": day, "patientid": "p", "servicedate": day} for day in days],
        ENCOUNTERS: [
            {"id": f"{start}/{stop}", "patient": "p", "start": start, "stop": stop}
            for start, stop in stays
        ],
    }
    jobs = LiveJobs(Inbox(str(tmp_path)), warehouse, AS_OF)
    for source in order:
        (tmp_path / source.name).mkdir()
    for source in order:
        with open(tmp_path / source.name / "all.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, source.columns)
            writer.writeheader()
            writer.writerows(records[source])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(jobs.claims_in_stays, "write_batch", None)
            await_streams(jobs.start_claims_in_stays())
        await_streams(jobs.start_claims_in_stays())
    expected = [
        (f"{start}/{stop}", str(day))
        for start, stop in stays
        for day in days
        if start <= day <= stop
    ]
    assert row_multiset(
        jobs.claims_in_stays.read(), "encounter_id", "claim_id"
    ) == Counter(expected)
