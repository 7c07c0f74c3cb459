"""Source table definitions for a billing delivery: columns, bronze names and required fields."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


def string_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a nullable string."""
    return StructType([StructField(name, StringType()) for name in names])


@dataclass(frozen=True)
class Source:
    """A source table definition. Columns are referenced by their source names, before renaming."""

    name: str
    columns: tuple[str, ...]
    renames: Mapping[str, str] = field(hash=False)
    required: tuple[str, ...]
    event_time: str | None = None
    times: tuple[str, ...] = ()
    amounts: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def bronze_columns(self) -> list[str]:
        return [self.bronze_name(column) for column in self.columns]

    def bronze_name(self, column: str) -> str:
        return self.renames.get(column, column)

    def check_header(self, columns: Collection[str]) -> None:
        """Raise if a required column is missing, since cleaning would otherwise drop every row."""
        if missing := [name for name in self.required if name not in columns]:
            raise ValueError(f"{self.file_name} has no column {', '.join(missing)}")

    def rename(self, df: DataFrame) -> DataFrame:
        """Rename columns to their bronze names, ignoring missing columns and keeping unknown ones."""
        return df.toDF(*map(self.bronze_name, df.columns))


# Headers of the five source files, and the column names used from bronze onward.
PATIENTS = Source(
    "patients",
    columns=(
        "id",
        "birthdate",
        "first",
        "last",
        "gender",
        "card_no",
        "address",
        "city",
        "zip",
        "income",
    ),
    renames={
        "id": "patient_id",
        "birthdate": "date_of_birth",
        "first": "first_name",
        "last": "last_name",
    },
    required=("id", "birthdate", "first", "last"),
    times=("birthdate",),
)

PAYERS = Source(
    "payers",
    columns=("id", "name", "ownership"),
    renames={"id": "payer_id", "name": "payer_name"},
    required=("id", "name"),
)

ENCOUNTERS = Source(
    "encounters",
    columns=(
        "id",
        "start",
        "stop",
        "patient",
        "provider",
        "payer",
        "encounterclass",
        "description",
        "total_claim_cost",
        "payer_coverage",
    ),
    renames={
        "id": "encounter_id",
        "start": "encounter_date",
        "stop": "discharge_date",
        "patient": "patient_id",
        "provider": "provider_id",
        "payer": "payer_id",
        "encounterclass": "encounter_type",
    },
    required=("id", "patient", "start"),
    event_time="start",
    times=("start", "stop"),
    amounts=("total_claim_cost", "payer_coverage"),
)

CLAIMS = Source(
    "claims",
    columns=(
        "id",
        "patientid",
        "providerid",
        "servicedate",
        "lastbilleddatep",
        "outstanding1",
        "outstanding2",
        "outstandingp",
    ),
    renames={
        "id": "claim_id",
        "patientid": "patient_id",
        "providerid": "provider_id",
        "servicedate": "claim_start_date",
        "lastbilleddatep": "claim_end_date",
        "outstanding1": "outstanding_primary",
        "outstanding2": "outstanding_secondary",
        "outstandingp": "outstanding_patient",
    },
    required=("id", "patientid", "servicedate"),
    event_time="servicedate",
    times=("servicedate", "lastbilleddatep"),
    amounts=("outstanding1", "outstanding2", "outstandingp"),
)

TRANSACTIONS = Source(
    "claims_transactions",
    columns=(
        "chargeid",
        "claimid",
        "patientid",
        "providerid",
        "fromdate",
        "type",
        "amount",
        "payments",
        "outstanding",
        "procedurecode",
        "notes",
    ),
    renames={
        "chargeid": "transaction_id",
        "claimid": "claim_id",
        "patientid": "patient_id",
        "providerid": "provider_id",
        "fromdate": "transaction_date",
        "amount": "transaction_amount",
        "procedurecode": "procedure_code",
    },
    required=("chargeid", "claimid", "fromdate"),
    event_time="fromdate",
    times=("fromdate",),
    amounts=("amount", "payments", "outstanding"),
)

SOURCES = (PATIENTS, PAYERS, ENCOUNTERS, CLAIMS, TRANSACTIONS)

# The next full snapshot of the patients table.
NEXT_PATIENTS = replace(PATIENTS, name="patients_next")

# (child table, foreign key column, parent table). The source system does not enforce these constraints.
FOREIGN_KEYS = (
    (ENCOUNTERS, "patient", PATIENTS),
    (ENCOUNTERS, "payer", PAYERS),
    (CLAIMS, "patientid", PATIENTS),
    (TRANSACTIONS, "patientid", PATIENTS),
    (TRANSACTIONS, "claimid", CLAIMS),
)
