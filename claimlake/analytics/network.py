"""Graph analytics: patient identity resolution and provider referral ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.functions.cells import to_time
from claimlake.operators.graph import connected_components, page_rank
from claimlake.operators.running import (
    RunningWindow,
    add_running_aggregates,
    running_max,
)
from claimlake.operators.skew import find_hot_keys, join_dimension
from claimlake.runtime.scratch import materialize


def cluster_patient_identities(patients: DataFrame) -> DataFrame:
    """Cluster bronze patient records that match, directly or transitively, on health card or name and birthdate.

    The smallest patient ID in a cluster becomes its ``person_id``. Each ID is linked only to the smallest
    ID with the same match key, so a widely shared card produces a linear rather than quadratic number of edges.
    """
    first_name, last_name = (
        F.lower(F.trim(name)) for name in ("first_name", "last_name")
    )
    birthdate = F.unix_micros(to_time(F.col("date_of_birth"))).cast("string")
    match_keys = materialize(
        patients.dropna(subset="patient_id")
        .select(
            "patient_id",
            F.explode(
                F.array(F.array("card_no"), F.array(first_name, last_name, birthdate))
            ).alias("trait"),
        )
        .filter(F.forall("trait", lambda part: part.isNotNull()))
        .withColumn("trait", F.to_json("trait"))
    )
    match_groups = match_keys.groupBy("trait").agg(
        F.min("patient_id").alias("neighbour"), F.count("*").alias("holders")
    )
    edges = join_dimension(
        match_keys, match_groups.filter("holders > 1"), "trait", "inner"
    )
    components = connected_components(
        edges.select(F.col("patient_id").alias("node"), "neighbour")
    )

    cluster_members = materialize(components.toDF("patient_id", "person_id"))
    cluster_sizes = cluster_members.groupBy("person_id").agg(
        F.count("*").alias("registration_count")
    )
    patient_ids = patients.select("patient_id").dropna().distinct()
    return patient_ids.join(
        join_dimension(cluster_members, cluster_sizes, "person_id", "inner"),
        "patient_id",
        "left",
    ).select(
        "patient_id",
        F.coalesce("person_id", "patient_id").alias("person_id"),
        F.coalesce("registration_count", F.lit(1)).alias("registration_count"),
    )


def compute_referral_rank(
    encounters: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Score providers by running PageRank on the graph of patient transitions between providers."""
    order_cols = ("encounter_date", "encounter_id", "provider_id")
    visits = encounters.dropna(subset="provider_id").select("patient_id", *order_cols)
    previous_visit_window = RunningWindow(
        F.struct(*order_cols),
        {"previous": running_max(F.struct(*order_cols))},
        exclusive=True,
    )
    with_previous = add_running_aggregates(
        visits.distinct(),
        "patient_id",
        previous_visit_window,
        hot=find_hot_keys(visits, "patient_id"),
    )
    transitions = with_previous.groupBy(
        F.col("previous.provider_id").alias("source"),
        F.col("provider_id").alias("target"),
    )
    transitions = materialize(transitions.agg(F.count("*").alias("weight")))
    ranked = page_rank(
        transitions.select(F.col("target").alias("node")),
        transitions.filter("source <> target"),
        damping,
        iterations,
    )
    return ranked.withColumnsRenamed(
        {"node": "provider_id", "weight_in": "moves_in", "weight_out": "moves_out"}
    )
