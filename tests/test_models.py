"""Test model accuracy on holdout data and check for data leakage."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from claimlake.analytics import queries
from claimlake.plans.cleaned import CleanedExtracts
from tests.support import collect_rows, sample_folder, write_extracts


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def copy_with_transformed_encounters(folder, target, transform):
    """Copy patients (duplicating each row) and encounters (flat-mapped through ``transform``) to ``target``."""
    tables = {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in ("patients", "encounters")
    }
    transformed_rows = [
        new_row for row in tables["encounters"] for new_row in transform(row)
    ]
    return write_extracts(
        target, {"patients": tables["patients"] * 2, "encounters": transformed_rows}
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cost_model_outperforms_per_type_mean_baseline(spark, scale):
    encounters = (
        CleanedExtracts(spark, sample_folder(scale))
        .encounters()
        .where("total_claim_cost > 0")
        .toPandas()
    )
    train = encounters[encounters.encounter_date < "2025-01-01"]
    predicted = queries.encounter_cost_model(spark, sample_folder(scale)).toPandas()
    assert len(predicted) == len(encounters) - len(train)

    y_train = np.log(train.total_claim_cost)
    y_test = np.log(predicted.total_claim_cost)
    baseline = predicted.encounter_type.map(
        y_train.groupby(train.encounter_type).mean()
    ).fillna(y_train.mean())
    assert root_mean_square(
        np.log(predicted.predicted_cost) - y_test
    ) < 0.9 * root_mean_square(baseline - y_test)


@pytest.mark.parametrize("type_count", [16, 100])
def test_cost_model_learns_per_type_costs_regardless_of_cardinality(
    spark, tmp_path, type_count
):
    rng = np.random.default_rng(0)
    type_ids = rng.integers(type_count, size=6_000)
    stay_days = rng.integers(9, size=6_000)
    is_holdout = np.arange(6_000) % 3 == 0
    log_costs = (
        rng.normal(6, 1.5, type_count)[type_ids]
        + 0.3 * np.log1p(stay_days)
        + rng.normal(0, 0.2, 6_000)
    )
    encounters = [
        {
            "id": str(i),
            "patient": "p",
            "start": f"{year}-06-01",
            "stop": f"{year}-06-0{1 + stay_days[i]}",
        }
        | {
            "encounterclass": f"type {type_ids[i]}",
            "total_claim_cost": f"{np.exp(log_costs[i]):.4f}",
        }
        for i, year in enumerate(2024 + is_holdout)
    ]
    predicted = queries.encounter_cost_model(
        spark, write_extracts(tmp_path, {"encounters": encounters})
    ).toPandas()
    means = np.array(
        [
            log_costs[~is_holdout & (type_ids == type_id)].mean()
            for type_id in range(type_count)
        ]
    )
    baseline = root_mean_square((means[type_ids] - log_costs)[is_holdout])
    assert (
        root_mean_square(np.log(predicted.predicted_cost / predicted.total_claim_cost))
        < 0.8 * baseline
    )


def test_cost_model_has_no_target_leakage(spark, sample, tmp_path):
    def inflate_holdout_costs(row):
        return [
            (
                {**row, "total_claim_cost": "99999", "payer_coverage": "5"}
                if (row["start"] or "") > "2025-01-02"
                else row
            )
        ]

    before, after = (
        dict(
            collect_rows(
                queries.encounter_cost_model(spark, folder),
                "encounter_id",
                "predicted_cost",
            )
        )
        for folder in (
            sample,
            copy_with_transformed_encounters(sample, tmp_path, inflate_holdout_costs),
        )
    )
    assert {id: after[id] for id in before} == pytest.approx(before, rel=1e-6)


def test_readmission_risk_meets_auc_and_calibration_thresholds(spark):
    folder = sample_folder("sf0.1")
    scored = queries.readmission_risk_model(spark, folder).toPandas()
    holdout_df = queries.readmissions_30_day(spark, folder).where(
        "discharge_date >= '2025-01-01' AND discharge_date < '2025-12-01'"
    )
    assert sorted(zip(scored.encounter_id, scored.readmitted)) == sorted(
        collect_rows(holdout_df, "encounter_id", "readmitted")
    )

    positive_count = scored.readmitted.sum()
    negative_count = (~scored.readmitted).sum()
    area_under_curve = (
        scored.risk.rank()[scored.readmitted].mean() - (positive_count + 1) / 2
    ) / negative_count
    assert area_under_curve >= 0.62
    assert scored.risk.between(0, 1).all()
    assert scored.risk.mean() == pytest.approx(scored.readmitted.mean(), abs=0.05)


def test_readmission_risk_has_no_post_discharge_leakage(spark, sample, tmp_path):
    def keep_before_cutoff(row):
        return [row] if (row["start"] or "") < "2025-07-02" else []

    def get_risk_scores(folder):
        first_half_df = queries.readmission_risk_model(spark, folder).where(
            "discharge_date < '2025-07-01'"
        )
        return dict(collect_rows(first_half_df, "encounter_id", "risk"))

    full_scores = get_risk_scores(sample)
    truncated_scores = get_risk_scores(
        copy_with_transformed_encounters(sample, tmp_path, keep_before_cutoff)
    )
    assert full_scores and truncated_scores == pytest.approx(full_scores, rel=1e-6)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_converged_and_ordered_by_cost(spark, scale):
    patients = queries.patient_segments(spark, sample_folder(scale)).toPandas()
    encounters = CleanedExtracts(spark, sample_folder(scale)).encounters().toPandas()
    assert (
        dict(zip(patients.patient_id, patients.encounter_count))
        == encounters.patient_id.value_counts().to_dict()
    )

    features = np.log1p(
        patients[["total_claim_cost", "encounter_count", "stay_days"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(patients.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.total_claim_cost.is_monotonic_increasing

    distances = np.square(features.to_numpy()[:, None] - centroids.to_numpy()).sum(
        axis=2
    )
    assigned_distances = distances[np.arange(len(features)), patients.segment - 1]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.97
    assert assigned_distances.sum() <= 0.35 * np.square(features.to_numpy()).sum()


def test_models_handle_minimal_training_data(spark, tmp_path):
    stay = {"patient": "p1", "encounterclass": "inpatient", "total_claim_cost": "50"}
    stays = [
        {**stay, "id": "old", "start": "2024-03-01", "stop": "2024-03-02"},
        {
            **stay,
            "id": "new",
            "start": "2025-03-01",
            "stop": "2025-03-09",
            "patient": "p2",
        },
    ]
    folder = write_extracts(tmp_path, {"encounters": stays})
    assert queries.encounter_cost_model(
        spark, folder
    ).first().predicted_cost == pytest.approx(50)
    assert 0 < queries.readmission_risk_model(spark, folder).first().risk < 1
    assert (
        len(set(collect_rows(queries.patient_segments(spark, folder), "segment"))) == 2
    )
