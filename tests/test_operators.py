"""Validate the operators against brute-force results, on both the small-table and skew-handling code paths."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from claimlake.operators import graph, intervals, ranking, running, skew
from claimlake.operators.repeats import find_duplicate_candidates
from claimlake.runtime.scratch import materialize
from claimlake.runtime.session import temporary_settings
from tests.support import row_multiset, explain_plan, collect_rows, utc

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_skewed_key(rng):
    return "hot" if rng.random() < 0.4 else f"k{rng.randrange(60)}"


def get_largest_partition_share(df):
    sizes = [
        size
        for _, size in collect_rows(
            df.groupBy(F.spark_partition_id()).agg(F.count(F.hash("*")))
        )
    ]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_returns_keys_above_threshold(spark):
    df = spark.createDataFrame(
        [("hot",)] * 50 + [(None,)] * 30 + [("cold",)] * 19, "key string"
    )
    with temporary_settings(spark, {skew.HOT_KEY_SETTING: "20"}):
        hot_keys = skew.find_hot_keys(df, "key")
    assert set(collect_rows(df.filter(hot_keys.matches()))) == {("hot",), (None,)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_dimension_join_matches_plain_join(spark, as_if_large, how):
    rng = random.Random(1)
    fact_rows = [(generate_skewed_key(rng), rng.randrange(5)) for _ in range(300)] + [
        (None, 0),
        ("unknown", 0),
    ] * 20
    facts = spark.createDataFrame(fact_rows, "key string, fact int")
    dimension_rows = [
        ("hot", "a"),
        ("hot", "b"),
        (None, "c"),
        *((f"k{i}", "d") for i in range(0, 70, 2)),
    ]
    dimension = spark.createDataFrame(dimension_rows, "key string, name string")
    joined_df = skew.join_dimension(facts, dimension, "key", how)
    assert skew.SALT in explain_plan(joined_df)
    assert row_multiset(joined_df) == row_multiset(facts.join(dimension, "key", how))


def test_join_dimension_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError):
        skew.join_dimension(spark.range(1), spark.range(1), "id", "full")


@pytest.fixture
def mostly_one_key(spark):
    conf = {
        skew.HOT_KEY_SETTING: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        **NO_COALESCE_CONF,
    }
    with temporary_settings(spark, conf):
        yield spark.range(20_000).withColumn(
            "key", F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id"))
        )


def test_join_dimension_distributes_hot_key_across_partitions(mostly_one_key):
    totals = mostly_one_key.groupBy("key").count()
    assert (
        get_largest_partition_share(
            skew.join_dimension(mostly_one_key, totals, "key", "inner")
        )
        < 0.3
    )


def test_join_skewed_distributes_hot_key_on_either_side_across_partitions(
    mostly_one_key,
):
    totals = mostly_one_key.groupBy("key").count()
    for sides in ((mostly_one_key, totals), (totals, mostly_one_key)):
        assert get_largest_partition_share(skew.join_skewed(*sides, "key")) < 0.3


def test_join_salted_on_both_sides_matches_plain_join(spark, as_if_large):
    def build_skewed_df(name, other_name):
        keys = [name, "both", f"only {name}", None] * 20 + [
            other_name,
            other_name,
            "cold",
        ]
        return spark.createDataFrame(
            [(key, i % 7) for i, key in enumerate(keys)], f"key string, {name} int"
        )

    left = build_skewed_df("one", "two")
    right = build_skewed_df("two", "one")
    assert row_multiset(skew.join_skewed(left, right, "key")) == row_multiset(
        left.join(right, "key")
    )


@pytest.mark.parametrize(
    "position", ["id", "id % 2"], ids=["many_positions", "two_positions"]
)
def test_running_totals_distribute_hot_key_across_partitions(mostly_one_key, position):
    window = running.RunningWindow(
        F.expr(position), {"so_far": running.running_sum(F.col("id"))}
    )
    result_df = running.add_running_aggregates(mostly_one_key, "key", window)
    assert get_largest_partition_share(result_df.filter("so_far >= 0")) < 0.3


def test_aqe_does_not_coalesce_small_hot_key_slices(mostly_one_key):
    with temporary_settings(
        mostly_one_key.sparkSession, dict.fromkeys(NO_COALESCE_CONF, "true")
    ):
        window = running.RunningWindow(
            F.col("id"), {"so_far": running.running_sum(F.lit(1))}
        )
        assert (
            get_largest_partition_share(
                running.add_running_aggregates(mostly_one_key, "key", window).filter(
                    "so_far >= 0"
                )
            )
            < 0.6
        )


def test_plan_size_is_bounded_at_max_slice_search_depth(spark):
    df = spark.range(100).withColumn("key", F.lit("hot"))
    hot_keys = skew.HotKeys(
        ("key",), tuple(df.select(F.xxhash64("key")).first()), estimated_rows=10**12
    )
    aggregates = {"so_far": running.running_sum(F.col("id"))}
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        result_df = running.add_running_aggregates(
            df, "key", running.RunningWindow(F.col("id"), aggregates), hot=hot_keys
        )
    assert "32768" in explain_plan(result_df) and len(explain_plan(result_df)) < 50_000
    assert max(collect_rows(result_df, "so_far")) == (4950,)


def test_running_aggregates_include_tied_rows(spark, any_size):
    rng = random.Random(2)
    rows = [
        (
            generate_skewed_key(rng),
            rng.choice([7, rng.randrange(90)]),
            rng.choice([None, *range(-5, 9)]),
        )
        for _ in range(500)
    ]
    value = F.col("value")
    aggregates = {
        "sum": running.running_sum(value),
        "max": running.running_max(value),
        "min": running.running_min(value),
    }
    df = spark.createDataFrame(rows, "key string, at int, value int")

    def build_expected_row(key, position, row_value):
        values = [
            value
            for other_key, other_position, value in rows
            if other_key == key and other_position <= position and value is not None
        ]
        return (
            key,
            position,
            row_value,
            *((sum(values), max(values), min(values)) if values else (None,) * 3),
        )

    result_df = running.add_running_aggregates(
        df, "key", running.RunningWindow(F.col("at"), aggregates)
    )
    assert row_multiset(result_df) == Counter(build_expected_row(*row) for row in rows)


def test_exclusive_running_max_returns_previous_row(spark, any_size):
    rng = random.Random(3)
    rows = sorted(
        {
            (generate_skewed_key(rng), rng.randrange(4), f"id{rng.randrange(99)}")
            for _ in range(400)
        }
    )
    position = F.struct("at", "id")
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, at int, id string"
    )
    window = running.RunningWindow(
        position, {"previous": running.running_max(position)}, exclusive=True
    )
    result_df = running.add_running_aggregates(df, "key", window)
    expected = [
        (*row, prev_row[2] if prev_row[0] == row[0] else None)
        for prev_row, row in pairwise([(None,) * 3, *rows])
    ]
    assert row_multiset(result_df, "key", "at", "id", "previous.id") == Counter(
        expected
    )


def test_running_windows_chain_and_materialize_only_hot_key_rows(spark, as_if_large):
    df = spark.range(60).withColumn(
        "key", F.when(F.col("id") < 40, 0).otherwise(F.col("id"))
    )
    rank_window = running.RunningWindow(
        F.col("id"), {"place": running.running_sum(F.lit(1))}
    )
    rank_sum_window = running.RunningWindow(
        F.col("id"), {"places": running.running_sum(F.col("place"))}
    )
    result_df = running.add_running_aggregates(df, "key", rank_window, rank_sum_window)
    assert row_multiset(result_df, "id", "places") == Counter(
        (id, (id + 1) * (id + 2) // 2 if id < 40 else 1) for id in range(60)
    )
    assert set(
        collect_rows(spark.read.schema("key bigint").parquet(*result_df.inputFiles()))
    ) == {(0,)}


@pytest.mark.parametrize(
    ("limit", "others_kept"), [("20000", False), ("-1", True)], ids=["few", "too_many"]
)
def test_duplicate_candidates_include_all_duplicate_keys(
    spark, tmp_path, limit, others_kept
):
    keys = F.when(F.col("id") < 5_000, F.md5((F.col("id") % 4_990).cast("string")))
    spark.range(5_005).select("id", keys.alias("key")).write.parquet(f"{tmp_path}/rows")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        candidates_df = find_duplicate_candidates(
            spark.read.parquet(f"{tmp_path}/rows"), "key"
        )
    assert row_multiset(candidates_df, "id") == Counter(
        (id,) for id in range(5_000) if others_kept or id % 4_990 < 10
    )


@pytest.fixture(scope="module")
def timeline(spark):
    """Build points, intervals of varying length (including reversed ones) and their expected range join matches."""
    rng = random.Random(4)
    origin = utc("2024-01-01")
    steps = [
        timedelta(microseconds=1),
        timedelta(minutes=20),
        timedelta(hours=8),
        timedelta(days=16),
    ]
    timestamps = [origin + step * count for step in steps for count in range(-12, 13)]
    timestamps += [
        utc("0001-01-02"),
        utc("1969-12-31"),
        utc("2100-01-01"),
        utc("9999-12-31"),
    ]
    points = [
        (generate_skewed_key(rng), f"p{rng.randrange(250)}", rng.choice(timestamps))
        for _ in range(300)
    ]
    spans = [
        (
            generate_skewed_key(rng),
            f"s{rng.randrange(250)}",
            rng.choice(timestamps),
            rng.choice(timestamps),
        )
        for _ in range(300)
    ]
    spans += [("hot", "instant", timestamp, timestamp) for timestamp in timestamps[::3]]
    points, spans = points + points[:30], spans + spans[:30]
    return {
        "points": intervals.Points(
            spark.createDataFrame(points, "key string, point string, at timestamp"),
            "at",
        ),
        "spans": intervals.Intervals(
            spark.createDataFrame(
                spans, "key string, span string, began timestamp, ended timestamp"
            ),
            F.col("began"),
            F.col("ended"),
        ),
        "by_point": [
            (point, [span for span in spans if contains(span, point)])
            for point in points
        ],
        "by_span": [
            (span, [point for point in points if contains(span, point)])
            for span in spans
        ],
    }


def contains(span, point):
    return span[0] == point[0] and span[2] <= point[2] <= span[3]


def test_range_join_returns_each_pair_once(timeline, any_size):
    joined_df = intervals.join_points_to_intervals(
        timeline["points"], timeline["spans"], "key"
    )
    expected = Counter(
        (point[1], span[1]) for point, spans in timeline["by_point"] for span in spans
    )
    assert row_multiset(joined_df, "point", "span") == expected


@pytest.mark.parametrize("point_count, span_count", [(20_000, 200), (200, 20_000)])
def test_range_join_distributes_single_key_and_date_across_partitions(
    spark, point_count, span_count
):
    day = F.lit(utc("2024-01-01"))
    points = materialize(
        spark.range(point_count).select(
            F.lit("walk-in").alias("key"), "id", day.alias("at")
        )
    )
    spans = materialize(
        spark.range(span_count).select(
            F.lit("walk-in").alias("key"), F.col("id").alias("span")
        )
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = intervals.join_points_to_intervals(
            intervals.Points(points, "at"), intervals.Intervals(spans, day, day), "key"
        )
        assert (
            get_largest_partition_share(joined_df) <= 0.25
            and joined_df.count() == 4_000_000
        )


def test_binning_replicates_only_hot_key_points(timeline):
    binned_df = intervals._bin_points(timeline["points"], F.col("key") == "hot")
    assert row_multiset(
        binned_df.filter("key <> 'hot'"), "key", "point", "at"
    ) == row_multiset(timeline["points"].rows.filter("key <> 'hot'"))


def test_sum_within_intervals_matches_brute_force(timeline, any_size):
    values = {"count": F.lit(1), "letters": F.length("point")}
    result_df = intervals.sum_within_intervals(
        timeline["spans"], timeline["points"], "key", values
    )
    expected = [
        (*span, len(points), sum(len(point[1]) for point in points))
        for span, points in timeline["by_span"]
    ]
    assert row_multiset(result_df) == Counter(expected)


def test_interval_coverage_matches_brute_force(timeline, any_size):
    coverage_df = intervals.with_interval_coverage(
        timeline["points"], timeline["spans"], "key", F.col("span")
    )
    expected = [
        (*point, len(spans), max((span[1] for span in spans), default=None))
        for point, spans in timeline["by_point"]
    ]
    assert row_multiset(
        coverage_df, "key", "point", "at", "cover_count", "best_cover"
    ) == Counter(expected)


def test_max_per_key_takes_all_columns_from_one_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("b", None, "z"),
        ("b", 0, "x"),
        ("b", 0, None),
    ]
    df = spark.createDataFrame(rows, "key string, rank int, name string")
    result_df = ranking.max_per_key(
        df, ["key"], ["rank", "name"], F.count("*").alias("rows")
    )
    assert row_multiset(result_df) == Counter([("a", 2, None, 2), ("b", 0, "x", 3)])


def test_exact_quantiles_match_brute_force(spark, any_size):
    rng = random.Random(5)
    rows = [
        (generate_skewed_key(rng), rng.choice([None, 3, rng.randrange(200)]))
        for _ in range(600)
    ] + [("blank", None)]
    percentiles = {"low": 25, "middle": 50, "high": 90, "top": 100}

    def build_expected_row(key):
        group_values = [value for other_key, value in rows if other_key == key]
        values = sorted(value for value in group_values if value is not None)
        quantiles = [
            values[-(-len(values) * percentile // 100) - 1] if values else None
            for percentile in percentiles.values()
        ]
        return key, len(group_values), len(values), *quantiles

    result_df = ranking.exact_quantiles(
        spark.createDataFrame(rows, "key string, value int"),
        "key",
        "value",
        percentiles,
    )
    assert row_multiset(result_df) == Counter(
        map(build_expected_row, {key for key, _ in rows})
    )


def test_connected_components_handles_long_chains_and_large_stars(spark, any_size):
    rng = random.Random(6)
    chain = rng.sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((299, leaf) for leaf in range(200, 299)),
        (400, 401),
        (401, 400),
        (500, 500),
    ]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "node int, neighbour int")
    )
    expected = (
        [(node, 0) for node in chain]
        + [(node, 200) for node in range(200, 300)]
        + [(400, 400), (401, 400)]
    )
    assert row_multiset(components_df) == Counter(expected)


@pytest.mark.parametrize(
    "node_count", [12, 15], ids=["every_node_has_edges", "some_nodes_have_none"]
)
def test_page_rank_matches_power_iteration(spark, as_if_large, node_count):
    rng = random.Random(7)
    weights = {
        (0, target): rng.randint(1, 9) for target in range(1, min(node_count, 14))
    }
    weights |= {
        (source, rng.randrange(source)): rng.randint(1, 9) for source in range(1, 12)
    }
    out_weights = defaultdict(int)
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = [1 / node_count] * node_count
    for _ in range(7):
        dangling_mass = sum(
            score for node, score in enumerate(scores) if not out_weights[node]
        )
        contributions = [dangling_mass / node_count] * node_count
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = [
            0.15 / node_count + 0.85 * contribution for contribution in contributions
        ]

    edges = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source long, target long, weight long",
    )
    ranks_df = graph.page_rank(
        spark.range(node_count).toDF("node"), edges, iterations=7
    )
    assert [
        score for _, score in sorted(collect_rows(ranks_df, "node", "score"))
    ] == pytest.approx(scores, rel=1e-12)
