"""Test reports against hand-calculated results, using small synthetic datasets that cover each rule's boundaries."""

from collections import Counter
from datetime import date

import pytest

from claimlake.analytics import overview
from claimlake.analytics import queries as analytics
from claimlake.plans import queries as plans
from claimlake.quality import integrity
from tests.support import row_multiset, collect_rows, utc, write_extracts


def make_encounter(
    id, start, stop=None, patient="p", kind="inpatient", cost=None, **fields
):
    return {
        "id": id,
        "start": start,
        "stop": stop,
        "patient": patient,
        "encounterclass": kind,
        "total_claim_cost": cost,
    } | fields


def claim(id, service_date, patient="p", **fields):
    return {"id": id, "servicedate": service_date, "patientid": patient} | fields


def posting(
    id,
    amount=None,
    from_date="2024-01-10",
    claim="c",
    kind="CHARGE",
    procedure_code="A",
    **fields,
):
    defaults = {"patientid": "p", "providerid": "d", "procedurecode": procedure_code}
    return (
        {
            "chargeid": id,
            "claimid": claim,
            "fromdate": from_date,
            "type": kind,
            "amount": amount,
        }
        | defaults
        | fields
    )


def patient(id, birth_date="1990-06-01", **fields):
    return {"id": id, "birthdate": birth_date, "first": id, "last": "x"} | fields


def make_billing_tables(*claims):
    """Build the claims and transactions tables from (id, service date, patient, billed amount) tuples."""
    return {
        "claims": [
            claim(id, service_date, patient_id)
            for id, service_date, patient_id, _ in claims
        ],
        "claims_transactions": [
            posting(f"t{id}", amount, claim=id) for id, *_, amount in claims
        ],
    }


@pytest.fixture
def check(spark, tmp_path_factory):
    def assert_report_rows(report, expected, **tables):
        assert row_multiset(
            report(spark, write_extracts(tmp_path_factory.mktemp("extracts"), tables))
        ) == Counter(expected)

    return assert_report_rows


def test_extreme_claim_amounts_affect_only_matching_encounters(
    spark, any_size, tmp_path
):
    amounts_by_year = {
        "2018": "1e999",
        "2019": "1e300",
        "2021": "1e18",
        "2024": "50.25",
    }
    tables = make_billing_tables(
        *(
            (year, f"{year}-05-05", "p", amount)
            for year, amount in amounts_by_year.items()
        )
    )
    stays = [
        make_encounter(year, f"{year}-05-01", f"{year}-05-05")
        for year in (*amounts_by_year, "2025")
    ]
    summary_df = plans.gold_encounter_summary(
        spark, write_extracts(tmp_path, tables | {"encounters": stays})
    )
    totals = dict(
        collect_rows(summary_df, "encounter_id", "total_billed_amount_encounter")
    )
    assert totals.pop("2024") == 50.25 and totals.pop("2025") == 0
    assert totals == pytest.approx(
        {"2018": float("nan"), "2019": 1e300, "2021": 1e18}, nan_ok=True, rel=1e-15
    )


def test_overflowing_amount_blocks_publishing_claims_fact(spark, tmp_path, warehouse):
    tables = {
        "claims": [claim("c", "2024-01-01")],
        "claims_transactions": [posting("a", "1e999"), posting("b", "50.25")],
    }
    fact_df = plans.silver_claims_fact(
        spark, write_extracts(tmp_path, tables), target=warehouse.root
    )
    assert fact_df.filter("isnan(total_billed_amount)").count() == 1
    assert not warehouse.table("silver", "silver_claims_fact").exists()


def test_boundary_claim_matches_both_stays_and_is_assigned_to_latest(check):
    stays = [
        make_encounter("a", "2024-01-01", "2024-01-05"),
        make_encounter("b", "2024-01-05"),
        make_encounter("back", "2024-01-09", "2024-01-01"),
    ]
    edge = utc("2024-01-05")
    late = utc("2026-01-01T00:00:01")
    tables = {
        "encounters": stays,
        "claims": [claim("edge", "2024-01-05"), claim("late", "2026-01-01T00:00:01")],
    }
    check(
        analytics.claims_in_stays,
        [("p", "a", "edge", edge), ("p", "b", "edge", edge)],
        **tables,
    )
    check(
        analytics.claim_encounter_assignment,
        [("edge", "p", edge, "b", 2), ("late", "p", late, None, 0)],
        **tables,
    )


def test_readmission_starts_after_discharge_and_within_720_hours(check):
    next_admissions = {
        "just": "2024-02-01",
        "late": "2024-02-01T00:00:01",
        "transfer": "2024-01-02",
    }
    stays = [
        make_encounter(name, "2024-01-01", "2024-01-02", name)
        for name in next_admissions
    ]
    stays += [
        make_encounter("next", start, None, name)
        for name, start in next_admissions.items()
    ]
    stays.append(make_encounter("x", "2024-01-03", None, "late", "home"))
    outcomes = {
        "just": (utc(next_admissions["just"]), True),
        "late": (utc(next_admissions["late"]), False),
        "transfer": (None, False),
    }
    expected = [
        (name, name, utc("2024-01-01"), utc("2024-01-02"), *outcome)
        for name, outcome in outcomes.items()
    ]
    check(analytics.readmissions_30_day, expected, encounters=stays)


def test_care_episodes_merge_contiguous_stays_and_split_on_one_second_gap(check):
    intervals = [
        ("2024-01-01", "2024-01-09"),
        ("2024-01-02", "2024-01-03"),
        ("2024-01-09", "2024-01-10"),
    ]
    stays = [
        make_encounter(str(i), *interval, cost="1.1")
        for i, interval in enumerate([*intervals, ("2024-01-10T00:00:01", None)])
    ]
    expected = [
        ("p", 1, utc("2024-01-01"), utc("2024-01-10"), 3, 3.3),
        ("p", 2, utc("2024-01-10T00:00:01"), utc("2026-01-01"), 1, 1.1),
    ]
    check(analytics.care_episodes, expected, encounters=stays)


def test_daily_census_includes_discharge_day_and_open_stays_through_period_end(check):
    stays = [
        make_encounter("a", "2025-12-26", "2025-12-27T01:00:00"),
        make_encounter("b", "2025-12-30"),
        make_encounter("c", "2026-01-01"),
    ]
    counts = {26: (1, 1, 0), 27: (1, 0, 1), 30: (1, 1, 0), 31: (1, 0, 0)}
    check(
        analytics.daily_census,
        [("INPATIENT", date(2025, 12, day), *counts[day]) for day in counts],
        encounters=stays,
    )


PAYER_SWITCH_ENCOUNTERS = [
    make_encounter("1", "2025-09-10", payer="y", cost="100", payer_coverage="80"),
    make_encounter("2", "2025-09-20", payer="y", cost="100", payer_coverage="20"),
    make_encounter("3", "2025-11-01", payer="z", cost="50", payer_coverage="50"),
]


def test_payer_period_ends_when_next_payer_starts(check):
    switched_at = utc("2025-11-01")
    periods = [
        ("p", 1, "y", utc("2025-09-10"), switched_at, 2),
        ("p", 2, "z", switched_at, None, 1),
    ]
    check(analytics.patient_payer_history, periods, encounters=PAYER_SWITCH_ENCOUNTERS)
    months = [("y", "2025-09", 1, 2, 100, 100), ("y", "2025-10", 1, 0, 0, 0)]
    months += [("z", "2025-11", 1, 1, 50, 50), ("z", "2025-12", 1, 0, 0, 0)]
    check(analytics.payer_member_months, months, encounters=PAYER_SWITCH_ENCOUNTERS)


def test_claim_is_attributed_to_payer_as_of_service_date(check):
    tables = make_billing_tables(
        ("a", "2025-09-09", "p", "1"),
        ("b", "2025-10-31", "p", "20"),
        ("c", "2025-11-01", "p", "300"),
    )
    expected = [("UNASSIGNED", 1, 1, 0), ("y", 1, 20, 0), ("z", 1, 300, 0)]
    check(
        analytics.payer_at_service_performance,
        expected,
        encounters=PAYER_SWITCH_ENCOUNTERS,
        **tables,
    )


def test_coverage_rollup_has_subtotals_at_every_level(check):
    payers = {"y": (2, 1, 200, 100, 0.5), "z": (1, 1, 50, 50, 1)}
    levels = {1: (None, None), 2: ("INPATIENT", None), 3: ("INPATIENT", 2025)}
    expected = [
        (depth, payer, *levels[depth], *payers[payer])
        for payer in payers
        for depth in levels
    ]
    check(
        analytics.payer_coverage_rollup,
        [(0, None, None, None, 3, 1, 250, 150, 0.6), *expected],
        encounters=PAYER_SWITCH_ENCOUNTERS,
    )


def test_payment_lag_uses_first_payment_and_is_never_negative(check):
    payment_dates = [
        ("a", "2023-12-01"),
        ("b", "2024-01-03T23:00:00"),
        ("b", "2024-06-01"),
        ("c", "2024-01-31"),
    ]
    postings = [
        posting(day, None, day, id, "PAYMENT", payments="1")
        for id, day in payment_dates
    ]
    tables = {
        "claims": [claim(id, "2024-01-01") for id in "abcd"],
        "claims_transactions": postings,
    }
    check(
        analytics.payment_lag_by_payer,
        [("z", 4, 3, 2, 30)],
        encounters=PAYER_SWITCH_ENCOUNTERS,
        **tables,
    )


def test_rolling_spend_covers_12_months_and_treats_missing_months_as_zero(check):
    monthly_amounts = {
        "2024-01": "1",
        "2024-03": "20",
        "2024-12": "300",
        "2025-01": "4000",
    }
    expected = [
        ("2024-01", 1, 0, 1, 1),
        ("2024-03", 20, 0, 21, 2),
        ("2024-12", 300, 0, 321, 3),
        ("2025-01", 4000, 300, 4320, 3),
    ]
    tables = make_billing_tables(
        *(
            (month, f"{month}-15", "p", amount)
            for month, amount in monthly_amounts.items()
        )
    )
    check(analytics.patient_rolling_spend, [("p", *row) for row in expected], **tables)


def test_tied_patients_have_same_rank_and_cumulative_share(check):
    tables = make_billing_tables(
        *(
            (name, "2024-01-01", name, amount)
            for name, amount in zip("abcd", ("50", "20", "20", "10"))
        )
    )
    check(
        analytics.spend_concentration,
        [("a", 50, 1, 0.5), ("b", 20, 2, 0.9), ("c", 20, 2, 0.9), ("d", 10, 4, 1)],
        **tables,
    )


def test_receivables_opening_balance_equals_previous_closing_balance(check):
    postings = [
        posting("a", "100"),
        posting("b", "-10", kind="ADJUSTMENT"),
        posting("c", "40", kind="TRANSFERIN"),
    ]
    postings.append(posting("d", None, "2024-03-01", kind="PAYMENT", payments="60"))
    expected = [
        ("d", "2024-01", 0, 100, -10, 0, 90),
        ("d", "2024-03", 90, 0, 0, 60, 30),
    ]
    check(analytics.receivables_roll_forward, expected, claims_transactions=postings)


def test_price_index_compares_charges_with_procedure_median(check):
    postings = [
        posting("a", "10"),
        posting("b", "20"),
        posting("c", "60", providerid="e"),
        posting("reversal", "-10"),
    ]
    check(
        analytics.provider_price_index,
        [("d", 2, 30, 40, 0.75), ("e", 1, 60, 20, 3)],
        claims_transactions=postings,
    )


def test_identity_clusters_link_patients_transitively_by_card_and_name(check):
    patients = [
        patient("c", card_no="1"),
        patient("b", card_no="1", first="Ann "),
        patient("a", first="ANN"),
    ]
    patients.append(patient("d", "1991-01-01", first="ann"))
    check(
        analytics.patient_identity_clusters,
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)],
        patients=patients,
    )


def test_provider_with_incoming_referrals_ranks_higher(spark, tmp_path):
    encounters = [
        make_encounter(str(day), f"2024-01-0{day}", provider=provider)
        for day, provider in enumerate("aab", start=1)
    ]
    ranked_df = analytics.provider_referral_rank(
        spark, write_extracts(tmp_path, {"encounters": encounters})
    )
    assert sorted(collect_rows(ranked_df)) == [
        ("a", 0, 1, pytest.approx(1 / 2.85)),
        ("b", 1, 0, pytest.approx(1.85 / 2.85)),
    ]


SAMPLE_TABLES = {
    "patients": [
        patient("p", "1990-01-01", gender="F", city="Aville"),
        patient("q", "1990-01-03", city="Aville"),
    ],
    "payers": [{"id": "y", "name": "Why", "ownership": "PRIVATE"}],
    "encounters": [
        make_encounter(
            "b",
            "2024-01-01T23:00:00",
            "2024-01-02T01:00:00",
            cost="9",
            payer="y",
            provider="d",
        ),
        make_encounter(
            "c", "2024-01-05", "2024-01-07", cost="10", payer="y", provider="d"
        ),
        make_encounter("a", "2024-01-09", None, "r", "home", cost="9"),
    ],
    "claims": [
        claim("c", "2024-01-31T23:00:00-02:00"),
        claim("d", "2024-02-02", "q"),
        claim("e", "2024-03-01", "r"),
    ],
    "claims_transactions": [
        posting("a", "80"),
        posting("b", None, kind="payment", payments="20"),
    ],
}

EXPECTED_OVERVIEW_ROWS = {
    overview.age_distribution: [(36, "Female", 1), (35, "Unknown", 1)],
    overview.stay_lengths: [("INPATIENT", 0, 1), ("INPATIENT", 2, 1), ("HOME", 0, 1)],
    overview.monthly_claim_volume: [("2024-02", 2), ("2024-03", 1)],
    overview.collection_rates: [("c", 80, 20, 0.25), ("d", 0, 0, 0), ("e", 0, 0, 0)],
    overview.provider_posting_totals: [("d", "CHARGE", 80, 0), ("d", "PAYMENT", 0, 20)],
    overview.payer_reach: [("y", 1, 1)],
    overview.care_relationships: [("p", "d")],
    overview.cost_by_ownership: [("PRIVATE", 2, 19), (None, 1, 9)],
    overview.claims_by_city: [("Aville", 2)],
    overview.patient_costs: [("p", "P", "X", 19), ("q", "Q", "X", 0)],
}


@pytest.mark.parametrize(
    "report", EXPECTED_OVERVIEW_ROWS, ids=lambda report: report.__name__
)
def test_overview_report_returns_expected_rows(check, report):
    check(report, EXPECTED_OVERVIEW_ROWS[report], **SAMPLE_TABLES)


def test_encounters_are_sorted_by_descending_cost_then_id(spark, tmp_path):
    sorted_df = overview.encounters_by_cost(
        spark, write_extracts(tmp_path, SAMPLE_TABLES)
    )
    assert collect_rows(sorted_df, "encounter_id", "total_claim_cost") == [
        ("c", 10),
        ("a", 9),
        ("b", 9),
    ]


def test_detects_duplicate_keys_foreign_key_violations_and_snapshot_changes(spark):
    def make_df(*rows):
        return spark.createDataFrame(rows, "id string, value string")

    before_df = make_df(
        ("resent", "1"),
        ("resent", "1"),
        ("torn", "1"),
        ("torn", None),
        ("gone", "1"),
        (None, "1"),
        (None, "2"),
    )
    after_df = make_df(("resent", "1"), ("torn", "1"), ("new", None))
    assert row_multiset(integrity.find_duplicate_keys(before_df, "id")) == Counter(
        [("resent", 2, 1), ("torn", 2, 2)]
    )
    assert collect_rows(
        integrity.count_foreign_key_violations(before_df, "id", after_df, "id")
    ) == [(7, 2, 1, 1)]
    changes = [
        ("torn", "changed", "value"),
        ("gone", "removed", None),
        ("new", "added", None),
    ]
    assert row_multiset(integrity.diff_snapshots(before_df, after_df, "id")) == Counter(
        changes
    )
