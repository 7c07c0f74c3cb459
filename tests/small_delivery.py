"""A synthetic CSV delivery, small enough to calculate every expected result by hand."""

from collections import Counter
from pathlib import Path

from tests.support import row_multiset, utc

AS_OF = utc("2026-01-01T00:00:00")

FILES = {
    "patients": """\
Id,BIRTHDATE,FIRST,LAST,GENDER
p1,1980-06-15,mary-jane,o'brien,F
p2,2000-01-01,JOHN,smith,
p3,2025-01-01,ana,lima,O
p4,,no,birthdate,M
""",
    "payers": """\
Id,NAME
y1,Alpha
y2,Beta
y3,
""",
    "encounters": """\
Id,START,STOP,PATIENT,PROVIDER,PAYER,ENCOUNTERCLASS,DESCRIPTION, Total Claim Cost ,PAYER_COVERAGE
e1,2024-01-01T23:00:00Z,2024-01-02T01:00:00Z,p1,d1,y1,outpatient,Patient-initiated visit,100,80
e2,2024-01-02T00:00:00Z,2024-01-05T12:00:00Z,p1,d1,y2,emergency,"Hospitalization, acute",300,junk
e3,2024-03-01T00:00:00Z,,p2,d1,y1,,Checkup,50,0
e4,junk,,p2,d2,y3,emergency,Checkup,10,0
e5,2024-05-02T00:00:00Z,2024-05-01T00:00:00Z,p2,,y1,emergency,hospitalization,,0
""",
    "claims": """\
Id,PATIENTID,PROVIDERID,SERVICEDATE,LASTBILLEDDATEP
c1,p1,d1,2024-01-02T01:00:00Z,2024-02-01T00:00:00Z
c2,p1,d1,2024-01-04T00:00:00Z,
c3,p2,d1,2024-06-01T00:00:00Z,
c4,p3,,2025-02-01T00:00:00Z,
c5,p1,d1,junk,
""",
    "claims_transactions": """\
CHARGEID,CLAIMID,FROMDATE,TYPE,AMOUNT,PAYMENTS,OUTSTANDING,PROCEDURECODE
t1,c1,2024-01-02T01:00:00Z,charge,100,0,100,001
t2,c1,2024-01-03T00:00:00Z,PAYMENT,,80,20,001
t3,c2,junk,CHARGE,40,0,40,002
t4,c3,2024-06-01T00:00:00Z,CHARGE,60,NA,0,001
t5,c3,2024-06-01T00:00:00Z,CHARGE,5,0,0,
""",
}


def write_delivery(output_dir: Path, **overrides: str | None) -> str:
    """Write the delivery's CSV files. An override replaces a file's content, or omits the file if None."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in {**FILES, **overrides}.items():
        if content is not None:
            (output_dir / f"{name}.csv").write_text(content)
    return str(output_dir)


SELF_PAY = "Self-Pay / Unspecified"

EXPECTED = {
    "silver_patients_dim": (
        "patient_id first_name last_name gender age payer_id payer_name",
        ("p1", "Mary-Jane", "O'Brien", "Female", 45, "y2", "Beta"),
        ("p2", "John", "Smith", "Unknown", 26, "y3", SELF_PAY),
        ("p3", "Ana", "Lima", "Other", 0, None, SELF_PAY),
    ),
    "silver_payers_dim": ("payer_id payer_name", ("y1", "Alpha"), ("y2", "Beta")),
    "silver_encounters_fact": (
        "encounter_id encounter_type length_of_stay_days total_claim_cost payer_coverage",
        ("e1", "OUTPATIENT", 0, 100, 80),
        ("e2", "EMERGENCY", 3, 300, 0),
        ("e3", "UNKNOWN", 0, 50, 0),
        ("e5", "EMERGENCY", 0, 0, 0),
    ),
    "silver_claims_fact": (
        "claim_id total_billed_amount total_paid_amount patient_responsibility_amount",
        ("c1", 100, 80, 120),
        ("c2", 40, 0, 40),
        ("c3", 65, 0, 0),
        ("c4", 0, 0, 0),
    ),
    "silver_claims_transactions_fact": (
        "transaction_id transaction_type transaction_amount",
        ("t1", "CHARGE", 100),
        ("t2", "PAYMENT", 0),
        ("t4", "CHARGE", 60),
        ("t5", "CHARGE", 5),
    ),
    "gold_patient_monthly_summary": (
        "patient_id year_month total_claims_count total_billed_amount_month avg_claim_value_month",
        ("p1", "2024-01", 2, 140, 70),
        ("p2", "2024-06", 1, 65, 65),
        ("p3", "2025-02", 1, 0, 0),
    ),
    "gold_payer_performance": (
        "payer_id payer_name total_claims_count total_billed_amount avg_paid_per_claim avg_patient_responsibility",
        ("y2", "Beta", 2, 140, 40, 80),
        ("y3", SELF_PAY, 1, 65, 0, 0),
        ("UNASSIGNED", SELF_PAY, 1, 0, 0, 0),
    ),
    "gold_encounter_summary": (
        "encounter_id total_billed_amount_encounter",
        ("e1", 100),
        ("e2", 140),
        ("e3", 65),
        ("e5", 0),
    ),
    "gold_procedure_analysis": (
        "procedure_code transaction_count total_amount avg_amount",
        ("001", 2, 160, 80),
    ),
    "gold_provider_activity_summary": (
        "provider_id total_patients_seen total_encounters total_billed_from_encounters avg_billed_per_encounter",
        ("d1", 2, 3, 450, 150),
    ),
}


def read_stored_table(warehouse, table_name):
    return warehouse.table(table_name.split("_")[0], table_name).read()


def assert_as_expected(warehouse, *table_names):
    for name in table_names or EXPECTED:
        columns, *expected_rows = EXPECTED[name]
        assert row_multiset(
            read_stored_table(warehouse, name), *columns.split()
        ) == Counter(expected_rows), name
