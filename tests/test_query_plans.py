"""Check physical plans for performance problems that would not show up in run times on small tables."""

import re

import pytest

from claimlake.analytics import queries as analytics
from claimlake.plans import gold, silver
from claimlake.plans import queries as plans
from claimlake.plans.cleaned import CleanedExtracts
from claimlake.quality import queries as quality
from tests.small_delivery import AS_OF
from tests.support import explain_plan


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize(
    "report", [quality.clinic_file_audit, quality.clinic_header_drift]
)
def test_text_processing_avoids_python_udfs_and_shuffles(spark, sample, report):
    assert not re.search("Exchange|Python", explain_plan(report(spark, sample)))


def test_transactions_fact_prunes_columns_and_avoids_shuffles(spark, sample):
    plan = explain_plan(CleanedExtracts(spark, sample).silver(silver.TRANSACTIONS_FACT))
    assert get_scanned_columns(plan) == [
        {"chargeid", "claimid", "fromdate", "type", "amount", "procedurecode"}
    ]
    assert "Exchange" not in plan


@pytest.mark.parametrize("mart", gold.MARTS, ids=lambda mart: mart.name)
def test_marts_use_only_equi_joins(spark, sample, mart):
    plan = explain_plan(mart.build(CleanedExtracts(spark, sample).silver, AS_OF))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize(
    "report", [analytics.claims_in_stays, analytics.spend_concentration]
)
def test_reports_avoid_cross_joins_and_single_partition_shuffles(
    spark, sample, as_if_large, report
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", explain_plan(report(spark, sample))
    )
