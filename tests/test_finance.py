import pytest

from claimlake.analytics import finance
from claimlake.analytics import queries as analytics
from tests.support import collect_rows, sample_folder, utc, write_extracts


def test_recent_months_use_historical_development_factors(spark):
    cells = [
        (0, 0, 100.0),
        (0, 1, 50.0),
        (0, 2, 30.0),
        (1, 0, 200.0),
        (1, 1, 250.0),
        (2, 0, 10.0),
    ]
    rows = [("y1", *cell) for cell in cells] + [("new", 2, 0, 7.0)]
    triangle = spark.createDataFrame(
        rows, "payer_id string, month int, lag int, paid double"
    )
    assert sorted(
        collect_rows(finance.estimate_ultimate_payments(triangle, utc("1970-04-20")))
    ) == [
        ("new", "1970-03", 7, 1, 7),
        ("y1", "1970-01", 180, 1, 180),
        ("y1", "1970-02", 450, pytest.approx(1.2), pytest.approx(540)),
        ("y1", "1970-03", 10, pytest.approx(2.4), pytest.approx(24)),
    ]


def test_payment_forecast_approximates_actuals_one_year_later(spark):
    def get_payment_totals(as_of):
        monthly_df = analytics.payer_payment_development(
            spark, sample_folder("sf0.1"), utc(as_of)
        )
        return (
            monthly_df.filter("service_month < '2025'")
            .groupBy()
            .sum("paid_to_date", "expected_paid")
            .first()
        )

    (prior_paid, forecast), (actual_paid, _) = get_payment_totals(
        "2025-01-01"
    ), get_payment_totals("2026-01-01")
    assert abs(forecast - actual_paid) < (actual_paid - prior_paid) / 2


def test_payment_development_covers_eighteen_month_lag(spark, tmp_path):
    service_dates = {"old": "2023-01-10", "newer": "2024-10-10"}
    payments = [
        ("old", "2023-01-20", "100"),
        ("old", "2024-07-20", "300"),
        ("newer", "2024-10-20", "10"),
    ]
    tables = {
        "claims": [
            {"id": claim, "patientid": "p", "servicedate": day}
            for claim, day in service_dates.items()
        ],
        "claims_transactions": [
            {"chargeid": day, "claimid": claim, "fromdate": day, "payments": amount}
            for claim, day, amount in payments
        ],
    }
    monthly_df = analytics.payer_payment_development(
        spark, write_extracts(tmp_path, tables), utc("2026-01-01")
    )
    assert sorted(collect_rows(monthly_df)) == [
        ("UNASSIGNED", "2023-01", 400, 1, 400),
        ("UNASSIGNED", "2024-10", 10, 4, 40),
    ]
