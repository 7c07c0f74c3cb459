"""Tests for each report against its SQL definition, using realistic, corrupted and empty extracts."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import claimlake
from claimlake.reports import available_reports
from claimlake.runtime.session import temporary_settings
from tests.support import LARGE_SCALE_SETTINGS, sample_folder

REPORTS = available_reports()
SQL_DEFINITION_NAMES = {
    path.stem for path in Path(claimlake.__file__).parent.rglob("*.sql")
}


@pytest.fixture(scope="module", params=["realistic", "messy", "empty"])
def results(request, spark):
    """Submit the selected reports to a thread pool and yield the extracts directory and futures by report name."""
    extracts_dir = (
        sample_folder("sf0.001")
        if request.param == "realistic"
        else request.getfixturevalue(request.param)
    )
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    report_names = [case["name"] for case in cases if case["results"] == request.param]
    with temporary_settings(
        spark, LARGE_SCALE_SETTINGS if request.param == "messy" else {}
    ), ThreadPoolExecutor(4) as pool:
        yield extracts_dir, {
            name: pool.submit(
                lambda name: REPORTS[name](spark, extracts_dir).toArrow(), name
            )
            for name in report_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name not in SQL_DEFINITION_NAMES]
)
def test_report_without_sql_definition_runs_on_all_extracts(results, name):
    _, futures = results
    assert futures.pop(name).result().num_columns > 0
