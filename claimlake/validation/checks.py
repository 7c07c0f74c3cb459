"""Validate rows against a data contract. All rules are evaluated, even after one fails.

Row rule violations are counted in one pass without shuffling rows. Uniqueness checks shuffle hashes of the column.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from claimlake.operators.frames import union_all
from claimlake.operators.repeats import find_duplicate_candidates
from claimlake.operators.skew import join_dimension
from claimlake.runtime.session import run_concurrently
from claimlake.validation.contract import Contract, RowRule

UNIQUE = "unique"


@dataclass(frozen=True)
class ValidationResult:
    """The row count, the violation count for each failed ``(column, rule)``, and sample failure cases."""

    row_count: int
    violations: dict[tuple[str, str], int]
    cases: list[Row]


def validate_contract(
    rows: DataFrame, contract: Contract, case_count: int
) -> ValidationResult:
    """Validate materialized rows against a contract. Each duplicated value yields a single failure case."""
    checks = [partial(_validate_row_rules, rows, contract)]
    checks += [
        partial(_validate_uniqueness, rows, column)
        for column in contract.unique_columns(rows)
    ]
    results = run_concurrently(
        rows.sparkSession, lambda check: check(case_count), checks
    )
    violations = {
        rule: count for result in results for rule, count in result.violations.items()
    }
    cases = [case for result in results for case in result.cases]
    return ValidationResult(results[0].row_count, violations, cases[:case_count])


def build_rule_report(rows: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per rule, passed or failed, with ``checked_rows`` and ``violations`` counts.

    Row rules are aggregated together with the first unique column, so most tables are computed only once.
    """
    first_column, *other_columns = contract.unique_columns(rows) or [None]
    reports = [
        _count_violations(rows, contract.row_rules(rows), first_column),
        *(_count_violations(rows, [], column) for column in other_columns),
    ]
    table_name = F.lit(contract.table).alias("table_name")
    return union_all(reports).select(
        table_name, "column_name", "rule", "checked_rows", "violations"
    )


def find_failure_cases(rows: DataFrame, contract: Contract) -> DataFrame:
    """Return one row per input row and violated rule, with the ``row_key`` and the invalid value as a string."""
    rules = contract.row_rules(rows)
    reports = [_find_row_failures(rows, contract, rules)] if rules else []
    for column in contract.unique_columns(rows):
        candidates_df = rows.select(
            column,
            *_failure_case_columns(
                column, UNIQUE, contract.row_key(rows), F.col(column)
            ),
        )
        reports.append(
            join_dimension(
                candidates_df, _find_duplicate_values(rows, column), column, "left_semi"
            ).drop(column)
        )
    return union_all(reports)


def _validate_row_rules(
    rows: DataFrame, contract: Contract, case_count: int
) -> ValidationResult:
    rules = contract.row_rules(rows)
    row_count, *counts = rows.agg(
        F.count("*"), *(F.count_if(rule.broken) for rule in rules)
    ).first()
    violations = {rule: count for rule, count in zip(rules, counts) if count}
    cases = (
        _find_row_failures(rows, contract, list(violations)).take(case_count)
        if violations
        else []
    )
    return ValidationResult(
        row_count,
        {(rule.column, rule.name): count for rule, count in violations.items()},
        cases,
    )


def _validate_uniqueness(
    rows: DataFrame, column: str, case_count: int
) -> ValidationResult:
    """Check uniqueness, counting only rows with duplicated values. The failure cases are the most frequent values."""
    # The rollup's grand total sorts first, so one query returns both the count and the failure cases.
    totals_df = (
        _find_duplicate_values(rows, column)
        .rollup(column)
        .agg(F.sum("count").alias("_rows"))
    )
    cases_df = totals_df.select(
        "_rows",
        F.struct(
            *_failure_case_columns(column, UNIQUE, F.col(column), F.col(column))
        ).alias("case"),
    )
    top_rows = cases_df.orderBy(F.desc("_rows"), "case.row_key").take(case_count + 1)
    if not top_rows:
        return ValidationResult(0, {}, [])
    (count, _), *duplicates = top_rows
    return ValidationResult(
        count, {(column, UNIQUE): count}, [duplicate.case for duplicate in duplicates]
    )


def _count_violations(
    rows: DataFrame, rules: list[RowRule], unique_column: str | None
) -> DataFrame:
    keys = [unique_column] if unique_column else []
    group_size = F.col("_rows")
    counts = [
        F.count_if(rule.broken).alias(f"_rule{i}") for i, rule in enumerate(rules)
    ]
    groups_df = rows.groupBy(keys).agg(F.count("*").alias("_rows"), *counts)

    def sum_or_zero(count: Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0))

    violations = {
        (rule.column, rule.name): F.col(f"_rule{i}") for i, rule in enumerate(rules)
    }
    violations |= {
        (key, UNIQUE): F.when((group_size > 1) & F.col(key).isNotNull(), group_size)
        for key in keys
    }
    rule_structs = [
        F.struct(*_rule_label_columns(*rule), sum_or_zero(count).alias("violations"))
        for rule, count in violations.items()
    ]
    totals_df = groups_df.agg(
        sum_or_zero(group_size).alias("checked_rows"),
        F.array(*rule_structs).alias("lines"),
    )
    return totals_df.select("checked_rows", F.inline("lines"))


def _rule_label_columns(column: str, rule: str) -> list[Column]:
    return [F.lit(column).alias("column_name"), F.lit(rule).alias("rule")]


def _failure_case_columns(
    column: str, rule: str, row_key: Column, value: Column
) -> list[Column]:
    return [
        *_rule_label_columns(column, rule),
        row_key.cast("string").alias("row_key"),
        value.cast("string").alias("failure_case"),
    ]


def _find_row_failures(
    rows: DataFrame, contract: Contract, rules: list[RowRule]
) -> DataFrame:
    row_key = contract.row_key(rows)
    cases = [
        F.when(
            rule.broken,
            F.struct(
                *_failure_case_columns(rule.column, rule.name, row_key, rule.value)
            ),
        )
        for rule in rules
    ]
    return rows.select(F.inline(F.array(*cases))).dropna(subset="rule")


def _find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    return (
        find_duplicate_candidates(rows, column)
        .groupBy(column)
        .count()
        .filter("count > 1")
    )
