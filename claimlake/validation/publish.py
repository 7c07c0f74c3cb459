"""Write-audit-publish: update a table only after its new data is fully written and passes contract validation."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row

from claimlake.sources.warehouse import Table
from claimlake.validation.checks import ValidationResult, validate_contract
from claimlake.validation.contract import Contract

log = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped"
REJECTED = "rejected"
FAILED = "failed"

MAX_FAILURE_CASES = 5


@dataclass(frozen=True)
class PublishResult:
    """The result of one attempt to publish a table.

    The status is ``loaded``, ``skipped`` (no rows), ``rejected`` (a contract violation) or ``failed``
    (an error). ``rows`` holds the data as written, whether or not it was published.
    """

    table: str
    status: str
    built_rows: int = 0
    rows: DataFrame | None = field(default=None, compare=False, repr=False)
    verdict: ValidationResult | None = None
    error: Exception | None = None
    seconds: float = field(default=0.0, compare=False)

    def cause(self) -> str | None:
        """Return a one-line summary of the error or rule violations that prevented the load, if any."""
        if self.error:
            return f"{type(self.error).__name__}: {self.error}".splitlines()[0]
        violations = self.verdict.violations.items() if self.verdict else ()
        return (
            ", ".join(
                f"{column} {rule} ({count} rows)"
                for (column, rule), count in violations
            )
            or None
        )


def publish(
    df: DataFrame,
    table: Table,
    contract: Contract | None = None,
    built_from: Mapping[str, str] | None = None,
) -> PublishResult:
    """Overwrite a table with ``df``, unless ``df`` is empty or any row violates the contract.

    The data is computed once and staged as a draft, and validation runs on that draft. Readers see
    the previous version until the draft passes.
    """
    draft = table.draft(df)
    contract = contract or Contract(table.name, ())
    validation = validate_contract(draft.rows, contract, MAX_FAILURE_CASES)
    if validation.row_count == 0:
        log.warning("%s has no rows and was left as it is", table.name)
        return PublishResult(table.name, SKIPPED, 0, draft.rows, validation)

    if validation.violations:
        result = PublishResult(
            table.name, REJECTED, validation.row_count, draft.rows, validation
        )
        log.error("%s was rejected and left as it is: %s", table.name, result.cause())
        log_failure_cases(table.name, validation.cases)
        return result

    if casts := contract.coercions(draft.rows):
        draft = table.draft(draft.rows.withColumns(casts))
    table.publish(draft, built_from)
    log.info("%s was published with %d rows", table.name, validation.row_count)
    return PublishResult(
        table.name, LOADED, validation.row_count, draft.rows, validation
    )


def log_failure_cases(table_name: str, cases: Iterable[Row]) -> None:
    """Log each failure case as an error."""
    for case in cases:
        log.error(
            "%s: row %s breaks %s %s with %r",
            table_name,
            case.row_key,
            case.column_name,
            case.rule,
            case.failure_case,
        )
