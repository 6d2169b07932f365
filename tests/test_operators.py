"""Compare the generic operators with naive implementations on skewed inputs."""

from datetime import timedelta
from functools import partial
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    levenshtein,
    spark_partition_id,
    struct,
)

from filmloom.operators.components import connected_components
from filmloom.operators.copies import deduplicate_by_key
from filmloom.operators.intervals import with_covering_version
from filmloom.operators.joins import spread_join
from filmloom.operators.ranking import (
    first_per_key,
    latest_per_key,
    one_per_key,
    with_rank,
)
from filmloom.operators.sequences import change_points, with_lag_and_lead
from filmloom.operators.similarity import find_similar_texts
from filmloom.operators.skew import find_hot_keys, with_key_totals
from filmloom.operators.versions import TrackingSpec, build_versions_from_runs
from filmloom.session import settings
from tests.support import assert_same_rows, create_df, to_sorted_tuples, parse_utc

START = parse_utc("2024-06-02")
deduplicate = partial(one_per_key, key=["k", "at"])


def get_largest_partition_share(df) -> float:
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        sizes = df.groupBy(spark_partition_id().alias("task")).count().collect()
    return max(row["count"] for row in sizes) / sum(row["count"] for row in sizes)


@pytest.fixture
def half_hot(spark):
    """Return a skewed DataFrame: half the rows have key 0, and all fall within one second."""
    return spark.range(400_000).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS k", "timestamp_micros(id) AS at", "id % 3 AS v"
    )


@pytest.fixture
def timeline(spark):
    rng = Random(5)
    keys = [rng.choice([1, 1, 2, 2, n % 40]) for n in range(600)]
    values = rng.choices([0, 0, 0, None], k=600)
    rows = list(zip(keys, [START + timedelta(seconds=n) for n in range(600)], values))
    return create_df(spark, "k long, at timestamp, v int", rows + rows[::7])


def test_only_keys_that_would_overload_a_task_are_hot(half_hot):
    [hot_key] = find_hot_keys([half_hot], ["k"])
    assert (hot_key.key.k, hot_key.load) == (0, pytest.approx(200_000, rel=0.2))
    assert find_hot_keys([half_hot], ["id"]) == []


@pytest.mark.parametrize("threshold", ["10mb", "-1"])
def test_drops_duplicates_and_seen_keys(spark, threshold):
    duplicates = [(1, "a")] * 50 + [(5, "e")] * 2
    df = create_df(
        spark, "k int, v string", [*duplicates, (2, None), (3, "c"), (4, "d")]
    )
    seen_df = create_df(spark, "k int", [[4], [5], [6]])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert to_sorted_tuples(deduplicate_by_key(df, "k", seen_df)) == [
            (1, "a"),
            (2, None),
            (3, "c"),
        ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_matches_standard_join(spark, at_scale, how):
    sizes = {"left": (300, 2), "right": (2, 300), "both": (25, 25), "alone": (600, 0)}
    sizes |= {None: (600, 300)} | {f"cold{n}": (n % 3, n % 4) for n in range(24)}
    rows = [
        [(key, n) for key in sizes for n in range(sizes[key][side])] for side in (0, 1)
    ]
    left_df = create_df(spark, "k string, a int", rows[0])
    right_df = create_df(spark, "k string, b int", rows[1])
    actual_df = spread_join(
        left_df, right_df, ["k"], how, left_id=["a"], right_id=["b"]
    )
    assert_same_rows(actual_df, left_df.join(right_df, "k", how))


def test_spread_join_balances_a_hot_key(half_hot, no_broadcast):
    totals_df = half_hot.groupBy("k").count().withColumnRenamed("count", "total")
    assert get_largest_partition_share(half_hot.join(totals_df, "k")) > 0.5
    assert (
        get_largest_partition_share(
            spread_join(half_hot, totals_df, ["k"], left_id=["id"])
        )
        < 0.25
    )


def test_change_points_balances_a_hot_key_with_subsecond_time_range(half_hot):
    assert (
        get_largest_partition_share(
            change_points(half_hot, "k", "at", ["v"], deduplicate)
        )
        < 0.25
    )


def test_key_totals_match_window_function(timeline, at_scale):
    expected_df = timeline.withColumn("n", F.count("v").over(Window.partitionBy("k")))
    assert_same_rows(with_key_totals(timeline, "k", n=F.count("v")), expected_df)


def test_lag_and_lead_match_window_functions(timeline, at_scale):
    window = Window.partitionBy("k").orderBy("at")
    expected_df = (
        timeline.distinct()
        .drop("v")
        .withColumns(
            {"before": lag("at").over(window), "after": lead("at").over(window)}
        )
    )
    actual_df = with_lag_and_lead(timeline, "k", "at", ["at", "v"], deduplicate)
    assert_same_rows(
        actual_df.selectExpr("k", "at", "previous.at before", "next_time after"),
        expected_df,
    )


def test_change_points_match_window_functions(timeline, at_scale):
    window = Window.partitionBy("k").orderBy("at")
    lagged_df = timeline.distinct().withColumn("was", lag(struct("v")).over(window))
    changes_df = lagged_df.filter("NOT was <=> struct(v)")
    expected_df = changes_df.withColumn("next_time", lead("at").over(window))
    assert_same_rows(
        change_points(timeline, "k", "at", ["v"], deduplicate), expected_df.drop("was")
    )


@pytest.mark.parametrize("short_history", [3, 500])
def test_point_in_time_join_handles_overlapping_versions(spark, short_history):
    rng = Random(8)
    times = [START + timedelta(seconds=n) for n in range(200)]
    end_times = [time + timedelta(seconds=rng.randint(-2, 12)) for time in times]
    versions = [
        (key, times[n], None if n % 90 == 89 else end_times[n])
        for key, count in {1: 70, 2: 2, 3: 20}.items()
        for n in rng.sample(range(200), count)
    ]
    events = [
        (n, rng.choice([None, 1, 1, 2, 3, 4]), rng.choice(times)) for n in range(700)
    ]

    def find_valid_from(key, time):
        start_times = [
            s
            for k, s, end in versions
            if k == key and s <= time and (not end or end > time)
        ]
        return max(start_times, default=None)

    actual_df = with_covering_version(
        create_df(spark, "n int, k int, at timestamp", events),
        create_df(
            spark,
            "k int, valid_from timestamp, valid_to timestamp",
            versions + versions[::5],
        ),
        "k",
        "at",
        "n",
        short_history,
    )
    expected = [(n, find_valid_from(key, time)) for n, key, time in events]
    assert to_sorted_tuples(actual_df.select("n", "version.valid_from")) == expected


def test_null_sort_key_ranks_lowest(spark):
    df = create_df(
        spark, "k int, o int, v string", [(1, None, "z"), (1, 2, None), (1, 1, "a")]
    )
    assert to_sorted_tuples(latest_per_key(df, ["k"], ["o"], n=F.count("*"))) == [
        (1, 2, None, 3)
    ]
    assert to_sorted_tuples(first_per_key(df, ["k"], ["o"])) == [(1, None, "z")]


def test_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(3000).selectExpr("id % 2 AS k", "xxhash64(id) AS o")
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY k ORDER BY o) - 1L AS rank"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(with_rank(df, ["k"], ["o"]), expected_df)


def test_connected_components_on_chain_star_and_pair_graphs(spark):
    edges = [(f"chain:{n}", f"chain:{n + 1}") for n in range(150)]
    edges += [("star:hub", f"star:{n}") for n in range(150)] + [("loop:0", "loop:0")]
    edges += [(f"pair{n}:a", f"pair{n}:b") for n in range(5)] * 2
    actual = to_sorted_tuples(
        connected_components(create_df(spark, "a string, b string", edges))
    )
    assert len(actual) == len(dict(actual)) == 151 + 151 + 10
    assert len({component for _, component in actual}) == 7
    assert all(
        node.split(":")[0] == component.split(":")[0] for node, component in actual
    )


@pytest.mark.parametrize(
    ("max_edits", "small_side"), [(1, 64), (2, 64), (2, 5), (3, 1000)]
)
def test_similar_texts_match_levenshtein_cross_join(spark, max_edits, small_side):
    rng = Random(max_edits)

    def make_text_df(column: str):
        prefixes = ["", "", "the return of "]
        texts = [
            rng.choice(prefixes) + "".join(rng.choices("abé🎬", k=n % 9))
            for n in range(250)
        ]
        return create_df(spark, f"{column} string", [[text] for text in [*texts, None]])

    probes_df = make_text_df("probe")
    targets_df = make_text_df("target")
    distances_df = probes_df.crossJoin(targets_df).withColumn(
        "distance", levenshtein("probe", "target")
    )
    expected_df = distances_df.filter(col("distance") <= max_edits).distinct()
    assert_same_rows(
        find_similar_texts(probes_df, targets_df, max_edits, small_side), expected_df
    )


def test_cumulative_drift_beyond_tolerance_creates_new_version(spark):
    days = [START + timedelta(days=n) for n in range(4)]
    runs = [(None, day, 1 + 6e-10 * n) for n, day in enumerate(days)]
    observations_df = create_df(spark, "k int, valid_from timestamp, mean double", runs)
    actual_df = build_versions_from_runs(
        observations_df, TrackingSpec("k", means=("mean",))
    )
    assert to_sorted_tuples(actual_df, "valid_from", "valid_to") == [
        (days[0], days[2]),
        (days[2], None),
    ]
