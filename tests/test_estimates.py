"""Validate the approximate reports against exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from claimlake.analytics import estimates, queries
from claimlake.plans.cleaned import CleanedExtracts
from claimlake.sources.catalog import TRANSACTIONS
from tests.support import row_multiset, collect_rows, sample_folder


@pytest.fixture(params=["large", "messy"])
def extracts(request, spark, messy):
    return CleanedExtracts(
        spark, sample_folder("sf0.1") if request.param == "large" else messy
    )


def test_provider_reach_is_within_five_percent(spark, extracts):
    patients = defaultdict(list)
    for provider, start, patient in collect_rows(
        extracts.encounters(), "provider_id", "encounter_date", "patient_id"
    ):
        for period in (str(start.year), "ALL") if provider else ():
            patients[provider, period].append(patient)
    actual = collect_rows(queries.approx_provider_reach(spark, extracts.folder))
    assert Counter(row[:3] for row in actual) == Counter(
        (*group, len(ids)) for group, ids in patients.items()
    )
    for provider, period, _, estimate in actual:
        assert estimate == pytest.approx(len(set(patients[provider, period])), rel=0.05)


def test_sketches_stay_small_and_deduplicate_patients_when_merged(spark):
    encounters = spark.range(300_000).selectExpr(
        "'d1' AS provider_id",
        "string(id % 100000) AS patient_id",
        "timestamp_seconds(id * 300) AS encounter_date",
    )
    sketches = estimates.build_reach_sketches(encounters)
    assert sketches.agg(F.max(F.length("patients"))).first()[0] < 10_000
    overall = (
        estimates.estimate_provider_reach(sketches.union(sketches))
        .filter("period = 'ALL'")
        .first()
    )
    assert overall.patients_estimate == pytest.approx(100_000, rel=0.05)


def test_heavy_hitters_match_exact_counts_at_one_percent_threshold(spark, extracts):
    columns = ("claimid", "patientid", "providerid", "procedurecode")
    rows = collect_rows(extracts.cells(TRANSACTIONS), *columns)
    counts = Counter(
        cell for row in rows for cell in zip(columns, row) if cell[1] is not None
    )
    expected = [
        (*cell, count, len(rows))
        for cell, count in counts.items()
        if count * 100 >= len(rows)
    ]
    assert row_multiset(queries.approx_heavy_keys(spark, extracts.folder)) == Counter(
        expected
    )


def test_heavy_hitter_at_threshold_is_detected_among_unique_keys(spark):
    df = spark.range(70_000).selectExpr(
        "if(id % 100 = 0, 'thin', if(id < 700, 'short', string(id))) AS key"
    )
    assert collect_rows(estimates.find_heavy_hitters(df, ["key"])) == [
        ("key", "thin", 700, 70_000)
    ]
