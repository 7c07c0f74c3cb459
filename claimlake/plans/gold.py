"""Gold layer: five marts that aggregate spending by patient, payer, encounter, procedure and provider."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.money import (
    from_subtractable_parts,
    safe_ratio,
    to_subtractable_parts,
    total,
)
from claimlake.functions.times import year_month
from claimlake.operators.intervals import Points, sum_within_intervals
from claimlake.operators.repeats import prepare_distinct_count
from claimlake.operators.skew import join_dimension
from claimlake.plans.cleaning import (
    CLAIM_TOTALS,
    SELF_PAY,
    UNASSIGNED,
    filter_procedure_charges,
    fill_null,
    to_stay_intervals,
)
from claimlake.plans.layer import (
    LayerRun,
    Step,
    run_layer,
    add_run_timestamp,
    run_timestamp_field,
)
from claimlake.plans.silver import (
    CLAIMS_FACT,
    ENCOUNTERS_FACT,
    PATIENTS_DIM,
    TRANSACTIONS_FACT,
    SilverTable,
    read_silver,
)
from claimlake.sources.warehouse import GOLD, SILVER, Warehouse
from claimlake.validation.contract import Contract, Field

# Data contracts for the marts: columns, types and constraints.
MONTHLY_SUMMARY_CONTRACT = Contract(
    "gold_patient_monthly_summary",
    (
        Field("patient_id"),
        Field("year_month", pattern=r"\d{4}-\d{2}"),
        Field("total_claims_count", "bigint", minimum=0, coerce=True),
        Field("total_billed_amount_month", "double", minimum=0, coerce=True),
        Field("total_paid_amount_month", "double", minimum=0, coerce=True),
        Field("avg_claim_value_month", "double", minimum=0, coerce=True),
        Field("first_name"),
        Field("last_name"),
        run_timestamp_field(GOLD),
    ),
)

PAYER_PERFORMANCE_CONTRACT = Contract(
    "gold_payer_performance",
    (
        Field("payer_id"),
        Field("payer_name"),
        Field("total_claims_count", "bigint", minimum=0, coerce=True),
        Field("total_billed_amount", "double", minimum=0, coerce=True),
        Field("total_paid_amount", "double", minimum=0, coerce=True),
        Field("avg_paid_per_claim", "double", minimum=0, coerce=True),
        Field("avg_patient_responsibility", "double", minimum=0, coerce=True),
        run_timestamp_field(GOLD),
    ),
)

ENCOUNTER_SUMMARY_CONTRACT = Contract(
    "gold_encounter_summary",
    (
        Field("encounter_id", unique=True),
        Field("patient_id"),
        Field("provider_id", nullable=True),
        Field("encounter_date", "timestamp", coerce=True),
        Field("discharge_date", "timestamp", nullable=True, coerce=True),
        Field("encounter_type", nullable=True),
        Field("length_of_stay_days", "bigint", minimum=0, coerce=True),
        Field("total_billed_amount_encounter", "double", minimum=0, coerce=True),
        run_timestamp_field(GOLD),
    ),
)

PROCEDURE_ANALYSIS_CONTRACT = Contract(
    "gold_procedure_analysis",
    (
        Field("procedure_code"),
        Field("transaction_count", "bigint", minimum=0),
        Field("total_amount", "double"),
        Field("avg_amount", "double"),
        run_timestamp_field(GOLD),
    ),
)

PROVIDER_ACTIVITY_CONTRACT = Contract(
    "gold_provider_activity_summary",
    (
        Field("provider_id"),
        Field("total_patients_seen", "bigint", minimum=0),
        Field("total_encounters", "bigint", minimum=0),
        Field("total_billed_from_encounters", "double", minimum=0),
        Field("avg_billed_per_encounter", "double", minimum=0),
        run_timestamp_field(GOLD),
    ),
)


def patient_monthly_summary(
    claims: DataFrame, patients: DataFrame, as_of: datetime, stored: bool = False
) -> DataFrame:
    """Aggregate claims by patient and month. Unmatched patients get null names, which violates the contract."""
    claims, claim_count = prepare_distinct_count(claims, "claim_id", stored)
    total_billed = total("total_billed_amount")
    monthly_totals = claims.groupBy(
        "patient_id", year_month(F.col("claim_start_date")).alias("year_month")
    ).agg(
        claim_count.alias("total_claims_count"),
        total_billed.alias("total_billed_amount_month"),
        total("total_paid_amount").alias("total_paid_amount_month"),
        safe_ratio(total_billed, claim_count).alias("avg_claim_value_month"),
    )
    # Claims are already aggregated to one row per patient and month, so this join is not skewed.
    patient_names = patients.select("patient_id", "first_name", "last_name").distinct()
    return add_run_timestamp(
        monthly_totals.join(patient_names, "patient_id", "left"), GOLD, as_of
    )


def payer_performance(
    claims: DataFrame, patients: DataFrame, as_of: datetime, stored: bool = False
) -> DataFrame:
    """Aggregate billed and paid amounts by payer, attributing all of a patient's claims to their latest payer."""
    claims, claim_count = prepare_distinct_count(claims, "claim_id", stored)
    payer_cols = fill_null("payer_id", UNASSIGNED), fill_null("payer_name", SELF_PAY)
    # A claim counts once per matching patient row. Weight by the duplicate count to avoid join fan-out.
    patient_payer_counts = patients.groupBy("patient_id", *payer_cols).count()
    claims_with_payer = join_dimension(
        claims.select("patient_id", "claim_id", *CLAIM_TOTALS),
        patient_payer_counts,
        "patient_id",
    )
    total_billed, total_paid, total_owed = (
        total(name, times=F.coalesce("count", F.lit(1))) for name in CLAIM_TOTALS
    )
    payer_totals = claims_with_payer.groupBy(*payer_cols).agg(
        claim_count.alias("total_claims_count"),
        total_billed.alias("total_billed_amount"),
        total_paid.alias("total_paid_amount"),
        safe_ratio(total_paid, claim_count).alias("avg_paid_per_claim"),
        safe_ratio(total_owed, claim_count).alias("avg_patient_responsibility"),
    )
    return add_run_timestamp(payer_totals, GOLD, as_of)


def encounter_summary(
    encounters: DataFrame, claims: DataFrame, as_of: datetime, stored: bool = False
) -> DataFrame:
    """Return each encounter with the billed total of the patient's claims that start during it.

    Claims have no encounter id, so a claim counts in full toward every stay that it falls in.
    """
    amount_parts = to_subtractable_parts(F.col("total_billed_amount"))
    stay_totals = sum_within_intervals(
        to_stay_intervals(encounters, as_of),
        Points(claims, "claim_start_date"),
        "patient_id",
        amount_parts,
        stored,
    )
    total_billed = from_subtractable_parts().alias("total_billed_amount_encounter")
    return add_run_timestamp(
        stay_totals.select(*encounters.columns, total_billed), GOLD, as_of
    )


def procedure_analysis(
    transactions: DataFrame, as_of: datetime, stored: bool = False
) -> DataFrame:
    """Aggregate charge count and amount by procedure. Reversed charges reduce the total."""
    transactions, charge_count = prepare_distinct_count(
        transactions, "transaction_id", stored
    )
    total_charged = total("transaction_amount")
    procedure_totals = (
        filter_procedure_charges(transactions)
        .groupBy("procedure_code")
        .agg(
            charge_count.alias("transaction_count"),
            total_charged.alias("total_amount"),
            safe_ratio(total_charged, charge_count).alias("avg_amount"),
        )
    )
    return add_run_timestamp(procedure_totals, GOLD, as_of)


def provider_activity(
    encounters: DataFrame, as_of: datetime, stored: bool = False
) -> DataFrame:
    """Aggregate patient count, encounter count and cost by provider, excluding encounters with no provider."""
    encounters, encounter_count = prepare_distinct_count(
        encounters, "encounter_id", stored
    )
    total_billed = total("total_claim_cost")
    provider_totals = (
        encounters.dropna(subset="provider_id")
        .groupBy("provider_id")
        .agg(
            F.count_distinct("patient_id").alias("total_patients_seen"),
            encounter_count.alias("total_encounters"),
            total_billed.alias("total_billed_from_encounters"),
            safe_ratio(total_billed, encounter_count).alias("avg_billed_per_encounter"),
        )
    )
    return add_run_timestamp(provider_totals, GOLD, as_of)


@dataclass(frozen=True)
class Mart:
    """A gold table definition: its contract, silver inputs, transform and optional ranking measure."""

    contract: Contract
    inputs: tuple[SilverTable, ...]
    transform: Callable[..., DataFrame]
    ranked_by: str | None = None

    @property
    def name(self) -> str:
        return self.contract.table

    def build(
        self,
        read_table: Callable[[SilverTable], DataFrame],
        as_of: datetime,
        stored: bool = False,
    ) -> DataFrame:
        """Build the mart without validating it. ``read_table`` returns the DataFrame for a silver table.

        If the inputs are materialized (``stored``), the plan uses extra scans to reduce shuffles and writes.
        """
        return self.transform(*map(read_table, self.inputs), as_of, stored)

    def in_order(self, df: DataFrame) -> DataFrame:
        """Sort descending by the ranking measure, if any. Stored tables do not preserve row order."""
        return (
            df.orderBy(F.desc(self.ranked_by), self.contract.columns[0])
            if self.ranked_by
            else df
        )


MONTHLY_SUMMARY = Mart(
    MONTHLY_SUMMARY_CONTRACT, (CLAIMS_FACT, PATIENTS_DIM), patient_monthly_summary
)
PAYER_PERFORMANCE = Mart(
    PAYER_PERFORMANCE_CONTRACT, (CLAIMS_FACT, PATIENTS_DIM), payer_performance
)
ENCOUNTER_SUMMARY = Mart(
    ENCOUNTER_SUMMARY_CONTRACT, (ENCOUNTERS_FACT, CLAIMS_FACT), encounter_summary
)
PROCEDURE_ANALYSIS = Mart(
    PROCEDURE_ANALYSIS_CONTRACT,
    (TRANSACTIONS_FACT,),
    procedure_analysis,
    "total_amount",
)
PROVIDER_ACTIVITY = Mart(
    PROVIDER_ACTIVITY_CONTRACT,
    (ENCOUNTERS_FACT,),
    provider_activity,
    "total_billed_from_encounters",
)

MARTS = (
    MONTHLY_SUMMARY,
    PAYER_PERFORMANCE,
    ENCOUNTER_SUMMARY,
    PROCEDURE_ANALYSIS,
    PROVIDER_ACTIVITY,
)
INPUTS = tuple(dict.fromkeys(table for mart in MARTS for table in mart.inputs))


def load_gold(
    source: Warehouse, target: Warehouse, as_of: datetime, resume: bool = False
) -> LayerRun:
    """Build the marts from the silver tables in ``source`` and publish those that pass validation to ``target``.

    A mart is skipped if any input table is empty or missing, because its totals would look
    plausible but be wrong.
    """

    def build_mart(mart: Mart) -> DataFrame:
        inputs = {table: read_silver(source, table) for table in mart.inputs}
        mart_df = mart.build(inputs.__getitem__, as_of, stored=True)
        return (
            mart_df.limit(0) if any(df.isEmpty() for df in inputs.values()) else mart_df
        )

    def create_step(mart: Mart) -> Step:
        input_revisions = {
            table.name: source.table(SILVER, table.name).revision()
            for table in mart.inputs
        }
        return Step(
            mart.name, partial(build_mart, mart), input_revisions, mart.contract
        )

    return run_layer(GOLD, map(create_step, MARTS), target, as_of, resume)
