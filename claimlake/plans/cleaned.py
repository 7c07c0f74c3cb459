"""Cleaned tables computed on the fly from Parquet extracts, for jobs that do not need a warehouse."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from claimlake.functions.times import run_time
from claimlake.plans import cleaning, gold
from claimlake.plans.silver import CLAIMS_FACT, SilverTable, patients_dim
from claimlake.runtime.scratch import materialize
from claimlake.runtime.session import run_concurrently
from claimlake.sources.catalog import (
    CLAIMS,
    ENCOUNTERS,
    PATIENTS,
    PAYERS,
    TRANSACTIONS,
    Source,
)
from claimlake.sources.extracts import Extracts


@dataclass(frozen=True)
class CleanedExtracts(Extracts):
    """Extracts with the cleaning rules applied. Data contracts are not enforced, so invalid rows are included."""

    as_of: datetime = field(default_factory=run_time)

    def patients(self) -> DataFrame:
        return cleaning.clean_patients(self.bronze(PATIENTS))

    def payers(self) -> DataFrame:
        return cleaning.clean_payers(self.bronze(PAYERS))

    def encounters(self) -> DataFrame:
        return cleaning.clean_encounters(self.bronze(ENCOUNTERS))

    def claims(self) -> DataFrame:
        return cleaning.clean_claims(self.bronze(CLAIMS))

    def postings(self) -> DataFrame:
        return cleaning.clean_transactions(self.bronze(TRANSACTIONS))

    def silver(self, table: SilverTable) -> DataFrame:
        """Build the given silver table from the extracts."""
        return table.build(self.bronze, self.as_of)

    def mart_inputs(self) -> dict[SilverTable, DataFrame]:
        """Build the silver inputs of all five marts, materializing the two that require joins and feed several marts."""

        def build_input(table: SilverTable) -> DataFrame:
            return (
                materialize(self.silver(table))
                if len(table.sources) > 1
                else self.silver(table)
            )

        return dict(
            zip(gold.INPUTS, run_concurrently(self.spark, build_input, gold.INPUTS))
        )

    def claims_fact(self) -> DataFrame:
        return self.silver(CLAIMS_FACT)

    def patients_dim(self, patients_source: Source) -> DataFrame:
        """Build the patient dimension from the given patients extract."""
        return patients_dim(
            self.bronze(patients_source),
            self.bronze(ENCOUNTERS),
            self.bronze(PAYERS),
            self.as_of,
        )
