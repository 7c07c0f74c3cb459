"""Silver layer: two dimension and three fact tables, typed, cleaned and built only from bronze.

Silver drops unusable rows but does not repair data. Duplicate keys and invalid values are left
in place, so the table fails contract validation and is not published.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.cells import get_time_formats
from claimlake.functions.times import age_years, instant
from claimlake.operators.skew import join_dimension
from claimlake.plans import cleaning
from claimlake.plans.bronze import read_bronze
from claimlake.plans.layer import (
    LayerRun,
    Step,
    read_or_empty,
    run_layer,
    add_run_timestamp,
    run_timestamp_field,
)
from claimlake.sources.catalog import (
    CLAIMS,
    ENCOUNTERS,
    PATIENTS,
    PAYERS,
    TRANSACTIONS,
    Source,
)
from claimlake.sources.warehouse import BRONZE, SILVER, Warehouse
from claimlake.validation.contract import Contract, Field

# Data contracts for the silver tables: column order, types and constraints.
MAX_AGE = 120
STANDARD_GENDERS = (*cleaning.GENDERS.values(), cleaning.UNKNOWN)

PATIENTS_CONTRACT = Contract(
    "silver_patients_dim",
    (
        Field("patient_id", unique=True),
        Field("first_name"),
        Field("last_name"),
        Field("date_of_birth", "timestamp"),
        Field("gender", allowed=STANDARD_GENDERS),
        Field("age", "bigint", minimum=0, maximum=MAX_AGE, coerce=True),
        Field("payer_id", nullable=True),
        Field("payer_name"),
        run_timestamp_field(SILVER),
    ),
)

PAYERS_CONTRACT = Contract(
    "silver_payers_dim",
    (
        Field("payer_id", unique=True),
        Field("payer_name"),
        run_timestamp_field(SILVER),
    ),
)

ENCOUNTERS_CONTRACT = Contract(
    "silver_encounters_fact",
    (
        Field("encounter_id", unique=True),
        Field("patient_id"),
        Field("provider_id", nullable=True),
        Field("payer_id", nullable=True),
        Field("encounter_date", "timestamp", coerce=True),
        Field("discharge_date", "timestamp", nullable=True, coerce=True),
        Field("encounter_type", nullable=True),
        Field("length_of_stay_days", "bigint", minimum=0, coerce=True),
        Field("total_claim_cost", "double", minimum=0, coerce=True),
        Field("payer_coverage", "double", minimum=0, coerce=True),
        run_timestamp_field(SILVER),
    ),
)

CLAIMS_CONTRACT = Contract(
    "silver_claims_fact",
    (
        Field("claim_id", unique=True),
        Field("patient_id"),
        Field("provider_id", nullable=True),
        Field("claim_start_date", "timestamp", coerce=True),
        Field("claim_end_date", "timestamp", nullable=True, coerce=True),
        Field("total_billed_amount", "double", minimum=0, coerce=True),
        Field("total_paid_amount", "double", minimum=0, coerce=True),
        Field("patient_responsibility_amount", "double", minimum=0, coerce=True),
        run_timestamp_field(SILVER),
    ),
)

TRANSACTIONS_CONTRACT = Contract(
    "silver_claims_transactions_fact",
    (
        Field("transaction_id", unique=True),
        Field("claim_id"),
        Field("transaction_date", "timestamp", coerce=True),
        Field("transaction_amount", "double", coerce=True),
        Field("procedure_code", nullable=True),
        Field("transaction_type", nullable=True),
        run_timestamp_field(SILVER),
    ),
)


def conform_to_contract(
    df: DataFrame, contract: Contract, as_of: datetime, *extra_columns: str
) -> DataFrame:
    """Add the run timestamp and select the contract's columns in order, followed by ``extra_columns``."""
    return add_run_timestamp(df, SILVER, as_of).select(
        *contract.columns, *extra_columns
    )


def patients_dim(
    patients: DataFrame, encounters: DataFrame, payers: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the patient dimension with each patient's age and the payer of their latest encounter.

    If ``payers`` is empty, payer ids cannot be verified and all patients are treated as self-pay.
    """
    current_payers_df = cleaning.latest_encounters(encounters).select(
        "patient_id", "payer_id"
    )
    if payers.isEmpty():
        current_payers_df = current_payers_df.limit(0)
    cleaned_df = cleaning.clean_patients(patients).select(
        "patient_id", "first_name", "last_name", "date_of_birth", "gender"
    )
    with_payer_id_df = join_dimension(cleaned_df, current_payers_df, "patient_id")
    enriched_df = join_dimension(
        with_payer_id_df,
        cleaning.clean_payers(payers).select("payer_id", "payer_name"),
        "payer_id",
    )
    derived_columns = {
        "age": age_years(F.col("date_of_birth"), instant(as_of)),
        "payer_name": cleaning.fill_null("payer_name", cleaning.SELF_PAY),
    }
    return conform_to_contract(
        enriched_df.withColumns(derived_columns), PATIENTS_CONTRACT, as_of
    )


def payers_dim(payers: DataFrame, as_of: datetime) -> DataFrame:
    """Build the payer dimension with each payer's id and name."""
    return conform_to_contract(cleaning.clean_payers(payers), PAYERS_CONTRACT, as_of)


def encounters_fact(encounters: DataFrame, as_of: datetime) -> DataFrame:
    """Build the encounter fact with length of stay, cost and payer coverage."""
    return conform_to_contract(
        cleaning.clean_encounters(encounters), ENCOUNTERS_CONTRACT, as_of
    )


def add_claim_totals(
    claims: DataFrame, transactions: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join cleaned claims, including ``extra_columns``, to their ``transaction_count`` and totals.

    Totals default to 0 for claims without transactions. NaN totals caused by out-of-range amounts
    are preserved so that they fail contract validation.
    """
    cleaned_df = cleaning.clean_claims(claims).select(
        "claim_id",
        "patient_id",
        "provider_id",
        "claim_start_date",
        "claim_end_date",
        *extra_columns
    )
    with_totals_df = join_dimension(
        cleaned_df, cleaning.claim_totals(transactions), "claim_id"
    )
    return with_totals_df.withColumns(
        {name: F.coalesce(name, F.lit(0.0)) for name in cleaning.CLAIM_TOTALS}
    )


def claims_fact(
    claims: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the claim fact with billed, paid and outstanding amounts, which are 0 without transactions."""
    return conform_to_contract(
        add_claim_totals(claims, transactions), CLAIMS_CONTRACT, as_of
    )


def transactions_fact(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Build the transaction fact with amount, procedure code and transaction type."""
    return conform_to_contract(
        cleaning.clean_transactions(transactions), TRANSACTIONS_CONTRACT, as_of
    )


@dataclass(frozen=True)
class SilverTable:
    """A silver table definition: its contract, bronze sources and transformation function."""

    contract: Contract
    sources: tuple[Source, ...]
    transform: Callable[..., DataFrame]

    @property
    def name(self) -> str:
        return self.contract.table

    def build(self, read: Callable[[Source], DataFrame], as_of: datetime) -> DataFrame:
        """Build the table without validating it. ``read`` returns a source with its bronze schema."""
        return self.transform(*map(read, self.sources), as_of)


PATIENTS_DIM = SilverTable(
    PATIENTS_CONTRACT, (PATIENTS, ENCOUNTERS, PAYERS), patients_dim
)
PAYERS_DIM = SilverTable(PAYERS_CONTRACT, (PAYERS,), payers_dim)
ENCOUNTERS_FACT = SilverTable(ENCOUNTERS_CONTRACT, (ENCOUNTERS,), encounters_fact)
CLAIMS_FACT = SilverTable(CLAIMS_CONTRACT, (CLAIMS, TRANSACTIONS), claims_fact)
TRANSACTIONS_FACT = SilverTable(
    TRANSACTIONS_CONTRACT, (TRANSACTIONS,), transactions_fact
)

TABLES = (PATIENTS_DIM, PAYERS_DIM, ENCOUNTERS_FACT, CLAIMS_FACT, TRANSACTIONS_FACT)


def read_silver(warehouse: Warehouse, table: SilverTable) -> DataFrame:
    """Read a silver table, or return an empty DataFrame if it has never been published."""
    return read_or_empty(warehouse, SILVER, table.name, table.contract.schema)


def load_silver(
    source: Warehouse,
    target: Warehouse,
    as_of: datetime,
    tables: tuple[SilverTable, ...] = TABLES,
    resume: bool = False,
) -> LayerRun:
    """Build the silver tables from bronze in ``source`` and publish those that pass validation to ``target``."""
    read = partial(read_bronze, source)
    time_formats = get_time_formats(source.spark)

    def build_step(table: SilverTable) -> Step:
        inputs = {
            upstream.bronze_table: source.table(
                BRONZE, upstream.bronze_table
            ).revision()
            for upstream in table.sources
        }
        if time_formats:
            inputs["time_formats"] = ";".join(time_formats)
        return Step(
            table.name, partial(table.build, read, as_of), inputs, table.contract
        )

    return run_layer(SILVER, map(build_step, tables), target, as_of, resume)
