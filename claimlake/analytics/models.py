"""Spark ML models of cost, readmission and care utilization, trained and scored without sampling.

``encounters`` is a cleaned DataFrame or the encounter fact table; ``patients`` uses the bronze schema.
Predictive models are trained on data before ``cutoff`` and score data from ``cutoff`` onward.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.analytics.care import INPATIENT, READMISSION_DAYS, flag_readmissions
from claimlake.functions.cells import to_time
from claimlake.functions.money import total
from claimlake.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    age_years,
    instant,
)
from claimlake.operators.intervals import Intervals, Points, sum_within_intervals
from claimlake.operators.skew import join_dimension
from claimlake.plans.cleaning import UNKNOWN
from claimlake.plans.silver import MAX_AGE
from claimlake.runtime.scratch import materialize

# Shrink provider and payer effects toward zero, as if each had this many extra encounters with zero residual.
_PRIOR_ENCOUNTERS = 10

# Time that must pass after a discharge before its readmission label is known.
_FOLLOW_UP_PERIOD = timedelta(days=READMISSION_DAYS + 1)


def _with_features(df: DataFrame, features: list[Column]) -> DataFrame:
    feature_cols = {
        f"_feature_{i}": feature.cast("double") for i, feature in enumerate(features)
    }
    return (
        VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        .transform(df.withColumns(feature_cols))
        .drop(*feature_cols)
    )


def _with_demographics(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the patient's ``age`` at the encounter and ``is_male``. Unknown or out-of-range values are null."""
    demographics = patients.groupBy("patient_id").agg(
        F.max(to_time(F.col("date_of_birth"))).alias("born"),
        F.bool_or(F.col("gender") == "M").alias("is_male"),
    )
    age = age_years(F.col("born"), F.col("encounter_date"))
    return (
        join_dimension(encounters, demographics, "patient_id")
        .withColumn("age", F.when(age.between(0, MAX_AGE), age))
        .drop("born")
    )


def _demographic_features() -> list[Column]:
    scaled_age = F.coalesce((F.col("age") - 45) / 25, F.lit(0))
    return [
        scaled_age,
        scaled_age * scaled_age,
        F.col("age").isNull(),
        F.coalesce("is_male", F.lit(False)),
    ]


def _log_duration(unit_micros: int) -> Column:
    return F.log1p(
        F.greatest(
            (F.unix_micros("discharge_date") - F.unix_micros("encounter_date"))
            / unit_micros,
            F.lit(0),
        )
    )


def predict_costs(
    encounters: DataFrame, patients: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the typical cost of each positive-cost encounter from ``cutoff`` onward.

    The baseline is the mean log cost per encounter type. A ridge regression on duration, age and
    gender fits the deviation from it, and the residuals are averaged into provider and payer effects.
    Baselines and effects are applied with joins, so they scale to high-cardinality keys.
    """
    output_cols = (
        "encounter_id",
        "encounter_date",
        "encounter_type",
        "total_claim_cost",
    )
    priced_encounters = encounters.filter("total_claim_cost > 0").select(
        *output_cols, "discharge_date", "patient_id", "provider_id", "payer_id"
    )
    derived_cols = {
        "log_cost": F.log("total_claim_cost"),
        "kind": F.trim("encounter_type"),
        "days": _log_duration(MICROS_PER_DAY),
        "hours": _log_duration(MICROS_PER_HOUR),
    }
    dataset = materialize(
        _with_demographics(priced_encounters, patients).withColumns(derived_cols)
    )
    is_before_cutoff = F.col("encounter_date") < instant(cutoff)
    train_df = dataset.filter(is_before_cutoff & (F.col("log_cost") < float("inf")))
    holdout_df = dataset.filter(~is_before_cutoff)

    mean_exprs = [
        F.mean(name).alias(f"usual_{name}") for name in ("log_cost", "days", "hours")
    ]
    global_means = train_df.agg(*mean_exprs).first().asDict()
    if None in global_means.values():
        return holdout_df.select(*output_cols, F.lit(1.0).alias("predicted_cost"))
    type_means = materialize(train_df.groupBy("kind").agg(*mean_exprs))
    centered_days = F.expr("days - usual_days")
    centered_hours = F.expr("hours - usual_hours")
    # When the encounter type is unknown, duration in hours is the best proxy for it.
    is_unknown_type = (F.col("kind") == UNKNOWN.upper()) | F.col("usual_days").isNull()
    features = [
        F.col("untyped") * centered_hours,
        F.col("untyped") * centered_days,
        centered_days,
        *_demographic_features(),
    ]

    def featurize(df: DataFrame) -> DataFrame:
        with_means = (
            join_dimension(df, type_means, "kind")
            .withColumn("untyped", is_unknown_type.cast("int"))
            .fillna(global_means)
        )
        return _with_features(
            with_means.withColumn("label", F.expr("log_cost - usual_log_cost")),
            features,
        )

    train_df = featurize(train_df)
    holdout_df = featurize(holdout_df)
    model = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)

    def predict(df: DataFrame) -> DataFrame:
        return model.transform(df).drop("features")

    residuals = materialize(
        predict(train_df).select(
            "provider_id", "payer_id", F.expr("label - prediction AS residual")
        )
    )
    scored = predict(holdout_df)
    for key in ("provider_id", "payer_id"):
        effects = residuals.groupBy(key).agg(
            (F.sum("residual") / (F.count("*") + _PRIOR_ENCOUNTERS)).alias("level")
        )
        adjusted = join_dimension(scored, effects, key).withColumn(
            "prediction", F.expr("prediction + coalesce(level, 0)")
        )
        scored = adjusted.drop("level")
    return scored.select(
        *output_cols, F.expr("exp(usual_log_cost + prediction) AS predicted_cost")
    )


def score_readmission_risk(
    encounters: DataFrame, patients: DataFrame, cutoff: datetime, as_of: datetime
) -> DataFrame:
    """Predict readmission probability for discharges from ``cutoff`` onward whose outcome is known at ``as_of``.

    Fits a logistic regression on age, gender, length of stay and visit counts in the year up to the
    discharge. To avoid label leakage, it trains only on discharges whose outcome was known by the cutoff.
    """
    discharged_at = F.col("discharge_date")
    lookback_start = F.timestamp_micros(
        F.unix_micros(discharged_at) - 365 * MICROS_PER_DAY
    )
    visit_indicators = {
        "visits": F.lit(1),
        "admissions": (F.col("encounter_type") == INPATIENT).cast("int"),
        "emergencies": (F.col("encounter_type") == "EMERGENCY").cast("int"),
    }
    output_cols = ("encounter_id", "patient_id", "discharge_date", "readmitted")
    discharges = materialize(flag_readmissions(encounters))
    with_history = sum_within_intervals(
        Intervals(
            _with_demographics(discharges, patients), lookback_start, discharged_at
        ),
        Points(encounters, "encounter_date"),
        "patient_id",
        visit_indicators,
    )
    features = [
        _log_duration(MICROS_PER_DAY),
        *map(F.log1p, visit_indicators),
        *_demographic_features(),
    ]
    dataset = _with_features(materialize(with_history), features).withColumn(
        "label", F.col("readmitted").cast("double")
    )
    train_df = dataset.filter(discharged_at < instant(cutoff - _FOLLOW_UP_PERIOD))
    holdout_df = dataset.filter(
        (discharged_at >= instant(cutoff))
        & (discharged_at < instant(as_of - _FOLLOW_UP_PERIOD))
    )

    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("readmitted")
    ).first()
    if positive_count in (0, train_count):
        # The training set is empty or has only one class, so fall back to the Laplace-smoothed base rate.
        return holdout_df.select(
            *output_cols, F.lit((positive_count + 1) / (train_count + 2)).alias("risk")
        )
    model = LogisticRegression(regParam=10 / train_count, tol=1e-4).fit(train_df)
    return model.transform(holdout_df).select(
        *output_cols, vector_to_array("probability")[1].alias("risk")
    )


def segment_patients(encounters: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster patients by visit count, cost and length of stay with k-means. Segment 1 has the lowest cost."""
    utilization = materialize(
        encounters.groupBy("patient_id").agg(
            F.count("*").alias("encounter_count"),
            total("total_claim_cost").alias("total_claim_cost"),
            F.sum("length_of_stay_days").alias("stay_days"),
        )
    )
    # Log-transform and standardize the features so high-utilization outliers don't form singleton clusters.
    log_features = [
        F.log1p(F.greatest(F.col(name), F.lit(0)))
        for name in ("total_claim_cost", "encounter_count", "stay_days")
    ]
    stat_exprs = [
        F.struct(F.mean(feature), F.stddev_pop(feature)) for feature in log_features
    ]
    distinct_count, *feature_stats = utilization.agg(
        F.approx_count_distinct(F.struct(*log_features)), *stat_exprs
    ).first()
    if distinct_count < 2:
        return utilization.withColumn("segment", F.lit(1))
    dataset = _with_features(
        utilization,
        [
            (feature - mean) / (stddev or 1)
            for feature, (mean, stddev) in zip(log_features, feature_stats)
        ],
    )

    # Training fails without k distinct initial centroids. Each initialization step finds at least one.
    model = KMeans(
        k=min(num_segments, distinct_count),
        initSteps=num_segments,
        maxIter=100,
        tol=1e-2,
        seed=1,
    ).fit(dataset)
    centroid_costs = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_cost = sorted(
        range(len(centroid_costs)), key=centroid_costs.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_cost), F.col("prediction")).cast("int")
    return model.transform(dataset).select(
        *utilization.columns, segment.alias("segment")
    )
