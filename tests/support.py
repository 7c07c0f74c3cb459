"""Shared test helpers for creating Spark sessions, writing extracts from Python rows and comparing results."""

import os
import tempfile
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from claimlake.functions.times import RUN_TIME_VARIABLE
from claimlake.operators.skew import HOT_KEY_SETTING
from claimlake.runtime.session import build_session
from claimlake.sources.catalog import ENCOUNTERS, NEXT_PATIENTS, SOURCES

os.environ[RUN_TIME_VARIABLE] = "2026-01-01T00:00:00Z"

_RECEIVED_AT_FIELD = ("received_at", pa.timestamp("us", "UTC"))

SCHEMAS = {
    **{
        source.name: pa.schema([(name, pa.string()) for name in source.columns])
        for source in (*SOURCES, NEXT_PATIENTS)
    },
    "encounter_updates": pa.schema(
        [
            ("update_id", pa.int64()),
            _RECEIVED_AT_FIELD,
            *((name, pa.string()) for name in ENCOUNTERS.columns),
        ]
    ),
    "encounter_files": pa.schema(
        [
            ("file_id", pa.int64()),
            ("file_name", pa.string()),
            _RECEIVED_AT_FIELD,
            ("content", pa.string()),
        ]
    ),
}

# Force small tables through the large-table code paths, in a time zone where local and UTC dates can differ.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


def local_session() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tables are tiny, so the JVM's optimizing compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="claimlake-catalog-"),
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("claimlake tests", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def utc(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc)


def write_extracts(output_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all extracts as Parquet. Omitted tables are empty, and omitted fields are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, [])), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_rows(df, *columns))


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(statement: str, extracts_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(extracts_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats are compared with a small relative tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for field, actual_col, expected_col in zip(
        actual.schema, actual.columns, expected.columns
    ):
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            idx = next(
                i
                for i, pair in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(idx, 1).to_pylist()} instead of {expected.slice(idx, 1).to_pylist()}"
            )
