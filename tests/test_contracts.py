from collections import Counter

import pytest

from claimlake.validation.checks import find_failure_cases, build_rule_report
from claimlake.validation.contract import Contract, Field
from claimlake.validation.publish import publish
from tests.support import row_multiset, collect_rows

CONTRACT = Contract(
    "people",
    (
        Field("id", unique=True),
        Field("age", "bigint", minimum=0, maximum=120, coerce=True),
        Field("cost", "double", minimum=0),
        Field("gender", nullable=True, allowed=("Male", "Female")),
        Field("month", nullable=True, pattern=r"\d{4}-\d{2}"),
    ),
)
SCHEMA = "id string, age bigint, cost double, gender string, month string"
VALID_ROWS = [("a", 0, 0.0, "Male", "2024-01"), ("b", 120, 1.5, None, None)]
INVALID_ROWS = [
    ("c", 121, -0.5, "male", "2024-01\n"),
    ("c", -1, float("nan"), "Male", "24-01"),
    (None, None, 1.0, None, None),
    (None, 5, 1.0, None, None),
]


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver", "people")


def test_returns_one_failure_case_per_row_and_violated_rule(spark, any_size):
    assert row_multiset(
        find_failure_cases(
            spark.createDataFrame(VALID_ROWS + INVALID_ROWS, SCHEMA), CONTRACT
        )
    ) == Counter(
        [
            *[("id", "unique", "c", "c")] * 2,
            *[("id", "not_null", None, None)] * 2,
            ("age", "range", "c", "121"),
            ("age", "range", "c", "-1"),
            ("age", "not_null", None, None),
            ("cost", "range", "c", "-0.5"),
            ("cost", "not_null", "c", None),
            ("gender", "allowed", "c", "male"),
            ("month", "pattern", "c", "2024-01\n"),
            ("month", "pattern", "c", "24-01"),
        ]
    )


def test_rule_report_counts_match_failure_cases(spark):
    df = spark.createDataFrame(VALID_ROWS + INVALID_ROWS, SCHEMA)
    report = collect_rows(build_rule_report(df, CONTRACT))
    assert {(name, rows_checked) for name, _, _, rows_checked, _ in report} == {
        ("people", 6)
    }
    violation_counts = Counter(
        {(column, rule): violations for _, column, rule, _, violations in report}
    )
    assert violation_counts == row_multiset(
        find_failure_cases(df, CONTRACT), "column_name", "rule"
    )


def test_rejected_publish_preserves_table_and_reports_five_failure_cases(
    spark, table, caplog
):
    assert (
        publish(spark.createDataFrame(VALID_ROWS, SCHEMA), table, CONTRACT).status
        == "loaded"
    )
    result = publish(spark.createDataFrame(INVALID_ROWS, SCHEMA), table, CONTRACT)
    assert (result.status, result.built_rows, len(result.verdict.cases)) == (
        "rejected",
        4,
        5,
    )
    assert result.verdict.violations == row_multiset(
        find_failure_cases(result.rows, CONTRACT), "column_name", "rule"
    )
    assert caplog.text.count(" breaks ") == 5
    assert row_multiset(table.read()) == Counter(VALID_ROWS)


def test_empty_dataframe_does_not_overwrite_table(spark, table):
    publish(spark.createDataFrame(VALID_ROWS, SCHEMA), table, CONTRACT)
    assert (
        publish(spark.createDataFrame([], SCHEMA), table, CONTRACT).status == "skipped"
    )
    assert row_multiset(table.read()) == Counter(VALID_ROWS)


def test_casts_coercible_columns_and_preserves_extra_columns(spark, table):
    df = spark.createDataFrame(VALID_ROWS, SCHEMA).selectExpr(
        "id", "string(age)", "cost", "gender", "month", "1 AS extra"
    )
    assert publish(df, table, CONTRACT).status == "loaded"
    assert row_multiset(table.read()) == Counter((*row, 1) for row in VALID_ROWS)


def test_rejects_missing_mistyped_and_uncastable_columns(spark, table):
    df = spark.createDataFrame(
        [("a", "old", "1.5", "Male")],
        "id string, age string, cost string, gender string",
    )
    result = publish(df, table, CONTRACT)
    violated_rules = set(result.verdict.violations)
    assert violated_rules == {
        ("age", "type"),
        ("age", "not_null"),
        ("cost", "type"),
        ("month", "present"),
    }
    assert not table.exists()


@pytest.mark.parametrize("unique", [(), ("id",), ("id", "gender")])
def test_report_and_publish_agree_for_any_number_of_unique_columns(
    spark, table, any_size, unique
):
    contract = Contract(
        "people", tuple(Field(name, unique=name in unique) for name in ("id", "gender"))
    )
    df = spark.createDataFrame(VALID_ROWS + INVALID_ROWS, SCHEMA)
    expected = {("id", "not_null"): 2, ("gender", "not_null"): 3} | {
        (name, "unique"): 2 for name in unique
    }
    report = collect_rows(
        build_rule_report(df, contract), "column_name", "rule", "violations"
    )
    assert {
        (column, rule): violations for column, rule, violations in report
    } == expected
    assert publish(df, table, contract).verdict.violations == expected


def test_failure_cases_list_most_frequent_duplicates(spark, table):
    df = spark.createDataFrame(
        [(f"id{count}",) for count in range(1, 9) for _ in range(count)], "id string"
    )
    validation_result = publish(
        df, table, Contract("people", (Field("id", unique=True),))
    ).verdict
    assert validation_result.violations == {("id", "unique"): 35}
    assert [case.failure_case for case in validation_result.cases] == [
        "id8",
        "id7",
        "id6",
        "id5",
        "id4",
    ]
