"""Tests for CSV reading and writing. The data is synthetic, and much of it is deliberately malformed."""

import csv
import io
import random
from collections import Counter

import pytest

from claimlake.functions.cells import MISSING_TOKENS
from claimlake.functions.csv_syntax import BYTE_ORDER_MARK
from claimlake.plans import queries as plans
from claimlake.plans.bronze import load_bronze, read_bronze
from claimlake.quality import delivery, previews
from claimlake.quality import queries as quality
from claimlake.runtime.files import unique_name
from claimlake.runtime.session import temporary_settings
from claimlake.sources import csv_large, csv_text
from claimlake.sources.catalog import ENCOUNTERS, TRANSACTIONS, Source
from claimlake.sources.csv_files import (
    SPLIT_ABOVE_BYTES,
    normalize_headers,
    read_csv,
    read_csv_typed,
    write_csv,
)
from claimlake.sources.extracts import Extracts
from claimlake.streaming.arrivals import Inbox, read_arrivals
from tests.small_delivery import AS_OF, write_delivery
from tests.support import row_multiset, collect_rows

EDGE_CASE_VALUES = [
    "a\r\nb",
    "a\rb",
    "\n",
    "x\r",
    " x ",
    '"',
    '""',
    '"\n"',
    "\\",
    '\\"',
    "#x",
    "a\0b",
    ",",
    "😀",
    "007",
    None,
]


def write_csv_file(tmp_path, text, file_name="table.csv"):
    (tmp_path / file_name).write_text(text, newline="")
    return str(tmp_path / file_name)


@pytest.fixture(params=[SPLIT_ABOVE_BYTES, 0], ids=["file_by_file", "in_pieces"])
def read(request, spark):
    return lambda path: read_csv(spark, str(path), split_above=request.param)


def test_round_trip_preserves_edge_case_values(spark, read, tmp_path):
    rows = [
        (left, right) for left in EDGE_CASE_VALUES for right in EDGE_CASE_VALUES
    ] + [("long " * 20_000, None)]
    write_csv(
        spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "table.csv")
    )
    assert row_multiset(read(tmp_path / "table.csv")) == Counter(rows)


@pytest.mark.parametrize("last_name", ["B.c", '"B.c"'])
def test_parses_spreadsheet_export(read, tmp_path, last_name):
    text = f'{BYTE_ORDER_MARK}" First Name ",,{last_name}\r\n1,0,NA\r\n\r\n2\r\n3,,"x\r\ny"\r\n4,,z\n"5",,"x"'
    df = read(write_csv_file(tmp_path, text))
    assert normalize_headers(df).columns == ["first_name", "unnamed_1", "b.c"]
    expected = [
        ("1", "0", None),
        ("2", None, None),
        ("3", None, "x\r\ny"),
        ("4", None, "z"),
        ("5", None, "x"),
    ]
    assert row_multiset(df) == Counter(expected)


def test_extra_fields_raise_even_when_all_columns_are_pruned(read, tmp_path):
    with pytest.raises(Exception, match="more than 2 fields"):
        read(write_csv_file(tmp_path, "a,b\n1,2\n3,4,\n")).count()


def test_mismatched_headers_raise(read, tmp_path):
    write_csv_file(tmp_path, "a,b\n1,2\n", "one.csv")
    write_csv_file(tmp_path, "b,a\n2,1\n", "two.csv")
    with pytest.raises(Exception, match="header"):
        read(tmp_path).collect()


def test_splits_large_file_with_quoted_and_multiline_fields(spark, any_size, tmp_path):
    rng = random.Random(1)
    fields = [
        "plain",
        "5'11\"",
        'a""b',
        '"two\nlines"',
        '"1,2\n3,4\n"',
        '",\n"""',
        '"\n"',
        '""',
    ]
    fields = fields * 300 + ['"' + "looks,like a record\n" * 900 + '"']
    text = "a,b\n" + "".join(
        f"{rng.choice(fields)},{rng.choice(fields)}\n" for _ in range(5_000)
    )
    write_csv_file(tmp_path, text, "large.csv")
    write_csv_file(tmp_path, "a,b\nsmall,file\n", "small.csv")
    _, *records = csv.reader(io.StringIO(text + "small,file\n"))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        actual = row_multiset(read_csv(spark, str(tmp_path), split_above=1_000))
    assert actual == Counter(
        tuple(field or None for field in record) for record in records
    )


@pytest.fixture(params=["file_by_file", "in_pieces", "streamed"])
def read_text(request, spark, tmp_path):
    """Return a reader for CSV text with columns a and b, in whole-file, split or streaming mode."""

    def read_rows(text):
        (tmp_path / "table").mkdir()
        path = write_csv_file(tmp_path / "table", text)
        if request.param != "streamed":
            return row_multiset(
                read_csv(
                    spark,
                    path,
                    0 if request.param == "in_pieces" else SPLIT_ABOVE_BYTES,
                )
            )
        query_name = unique_name("arrived")
        stream_df = read_arrivals(
            spark, Inbox(str(tmp_path)), Source("table", ("a", "b"), {}, ())
        )
        writer = stream_df.writeStream.trigger(availableNow=True).option(
            "checkpointLocation", str(tmp_path / "progress")
        )
        writer.start(format="memory", queryName=query_name).awaitTermination()
        return row_multiset(spark.table(query_name), "a", "b")

    return read_rows


@pytest.mark.parametrize(
    "text, rows",
    [
        ("a,b\n1,5.0\r\n2,NA\r\n", [("1", "5.0"), ("2", None)]),
        (
            'a,b\r\n1,"x\r"\r\n"y\r\nz",2\r\n"Bob" Smith,3\r\n',
            [("1", "x\r"), ("y\r\nz", "2"), ("Bob Smith", "3")],
        ),
        ("\r\n" * 12_000 + "a,b\r\na,b\r\n1,2\r", [("a", "b"), ("1", "2")]),
    ],
    ids=["mixed_line_ends", "quoted_returns", "blank_lines_first"],
)
def test_whole_file_split_and_streaming_reads_match(read_text, text, rows):
    assert read_text(text) == Counter(rows)


@pytest.mark.parametrize(
    "broken",
    ['"transfer stopp', '1,"stray quote\n' + "3,4\n" * 990],
    ids=["first", "last"],
)
def test_unterminated_quote_raises(read_text, broken):
    with pytest.raises(Exception, match="ends inside a quoted field"):
        read_text("a,b\n" + "1,2\n" * 9 + broken)


def test_file_with_unterminated_quote_does_not_overwrite_table(warehouse, tmp_path):
    def load_with_note(tenth_note):
        notes = [tenth_note if i == 9 else "fine" for i in range(1_000)]
        write_csv_file(
            tmp_path,
            "chargeid,notes\n" + "".join(f"t,{note}\n" for note in notes),
            TRANSACTIONS.file_name,
        )
        return (
            load_bronze(str(tmp_path), warehouse, AS_OF, (TRANSACTIONS,))
            .outcomes[0]
            .status
        )

    assert [load_with_note("fine"), load_with_note('"stray')] == ["loaded", "failed"]
    assert read_bronze(warehouse, TRANSACTIONS).count() == 1_000


def test_detects_truncated_large_file_without_materializing_unquoted_lines(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []
    materialize = csv_large.materialize
    monkeypatch.setattr(
        csv_large,
        "materialize",
        lambda df: captured_dfs.append(materialize(df)) or captured_dfs[-1],
    )
    with pytest.raises(ValueError, match="ends inside a quoted field"):
        read_csv(
            spark,
            write_csv_file(tmp_path, 'a,b\n1,"stray\n' + "3,4\n" * 5_000),
            split_above=0,
        )
    assert (
        "".join(text for (text,) in collect_rows(captured_dfs[0], "text"))
        == 'a,b\n1,"stray\n'
    )


def test_single_nonconforming_value_widens_inferred_type(spark, tmp_path):
    text = "whole,fraction,huge,stray,blank,time\n007,1,1,1,NA,2024-01-01\n -2 ,1e2,9223372036854775808,5d,,\n"
    df = read_csv_typed(spark, write_csv_file(tmp_path, text))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
        "string",
    ]
    assert row_multiset(df) == Counter(
        [(7, 1.0, 1.0, "1", None, "2024-01-01"), (-2, 100.0, 2.0**63, "5d", None, None)]
    )


def test_profiles_delivery_file_shapes_and_column_types(spark, tmp_path):
    delivery_dir = write_delivery(
        tmp_path, payers="Id,NAME\n", claims='Id,NOTE\nc1,"two\nlines"\n'
    )
    shapes = {
        name: shape
        for name, *shape in collect_rows(delivery.file_shapes(spark, delivery_dir))
    }
    assert shapes == {
        "patients": [4, 5],
        "payers": [0, 2],
        "encounters": [5, 10],
        "claims": [1, 2],
        "claims_transactions": [5, 8],
    }
    assert ("encounters", "PAYER_COVERAGE", "string", 1) in collect_rows(
        delivery.column_types(spark, delivery_dir)
    )


def parse_with_stdlib_csv(content):
    """Return (raw header, records) as parsed by Python's csv module. Records is None if the file is not loadable."""
    *rows, last_row = [
        row
        for row in csv.reader(
            io.StringIO(content.removeprefix(BYTE_ORDER_MARK) + "\nEND", newline="")
        )
        if row
    ]
    if not rows:
        return [], None
    header, *records = rows
    is_loadable = last_row == ["END"] and all(
        len(record) <= len(header) for record in records
    )
    return header, records if is_loadable else None


def bronze_name(spelling):
    return ENCOUNTERS.bronze_name(spelling.strip().replace(" ", "_").lower())


@pytest.fixture(scope="module", params=["sample", "messy"])
def clinics(request, spark):
    extracts_dir = request.getfixturevalue(request.param)
    files = collect_rows(
        Extracts(spark, extracts_dir).encounter_files(),
        "file_id",
        "file_name",
        "content",
    )
    return extracts_dir, [
        (file_id, name, *parse_with_stdlib_csv(content))
        for file_id, name, content in files
    ]


def build_expected_records(files):
    for file_id, name, header, records in files:
        for record in records or []:
            padded_record = record + [""] * len(header)
            values_by_column = dict(
                reversed(list(zip(map(bronze_name, header), padded_record)))
            )
            values = [
                values_by_column.get(column, "") for column in ENCOUNTERS.bronze_columns
            ]
            yield file_id, name, *(
                None if value in MISSING_TOKENS else value for value in values
            )


def test_maps_clinic_columns_by_name_and_quarantines_failed_files(
    spark, clinics, warehouse, caplog
):
    extracts_dir, files = clinics
    assert row_multiset(
        plans.clinic_encounters(spark, extracts_dir, warehouse.root)
    ) == Counter(build_expected_records(files))
    failed_files = [
        (file_id, name) for file_id, name, _, records in files if records is None
    ]
    assert row_multiset(
        warehouse.table("quarantine", "failed_encounters_files").read()
    ) == Counter(failed_files)
    assert f"{len(failed_files)} files could not be read" in caplog.text


def test_clinic_file_audit(spark, clinics):
    extracts_dir, files = clinics
    expected = [
        (
            (file_id, name, "failed", 0, 0)
            if records is None
            else (
                file_id,
                name,
                "loaded" if records else "skipped",
                len(records),
                len(header),
            )
        )
        for file_id, name, header, records in files
    ]
    assert row_multiset(quality.clinic_file_audit(spark, extracts_dir)) == Counter(
        expected
    )


def test_reports_clinic_header_drift_and_spellings_regardless_of_file_body(
    spark, clinics
):
    extracts_dir, files = clinics
    schema_columns = set(ENCOUNTERS.bronze_columns)
    expected_drift = [
        (
            file_id,
            column,
            "absent" if column in schema_columns else "extra",
            column in schema_columns,
        )
        for file_id, _, header, _ in files
        for column in schema_columns ^ set(map(bronze_name, header))
    ]
    assert row_multiset(quality.clinic_header_drift(spark, extracts_dir)) == Counter(
        expected_drift
    )
    spelling_counts = Counter(
        spelling for _, _, header, _ in files for spelling in set(header)
    )
    expected_spellings = [
        (spelling, bronze_name(spelling), count)
        for spelling, count in spelling_counts.items()
    ]
    assert row_multiset(
        previews.clinic_header_spellings(spark, extracts_dir)
    ) == Counter(expected_spellings)


def test_unions_clinic_records_with_extract(spark, clinics):
    extracts_dir, files = clinics
    extract_rows = [
        (None, None, *row)
        for row in collect_rows(Extracts(spark, extracts_dir).bronze(ENCOUNTERS))
    ]
    assert row_multiset(plans.all_reported_encounters(spark, extracts_dir)) == Counter(
        [*extract_rows, *build_expected_records(files)]
    )


def test_silver_preview_includes_only_valid_clinic_records(spark, messy):
    silver_df = previews.clinic_encounters_as_silver(spark, messy)
    assert (
        collect_rows(silver_df, "encounter_id", "patient_id", "encounter_type")
        == [("e9", "p9", "UNKNOWN")] * 2
    )


def test_reads_small_files_from_directory(spark, tmp_path):
    write_csv_file(tmp_path, "ID,patient\ne1,p1\n", "one.csv")
    write_csv_file(tmp_path, "patient,id\np2,e2\n", "two.csv")
    parsed_df = csv_text.parse_files(
        csv_text.read_small_files(spark, str(tmp_path)), ENCOUNTERS
    )
    actual = row_multiset(
        csv_text.extract_records(parsed_df, ENCOUNTERS),
        "source_file",
        "encounter_id",
        "patient_id",
    )
    assert actual == Counter([("one.csv", "e1", "p1"), ("two.csv", "e2", "p2")])
