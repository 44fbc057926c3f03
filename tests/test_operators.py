"""Test operators against brute-force results on skewed data, where one key has at least a third of the rows."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import asc, col, desc, when

from cyclemart.operators.components import connected_components
from cyclemart.operators.joins import lookup_join, semi_join, anti_join
from cyclemart.operators.ranges import RangeSum, with_range_sums
from cyclemart.operators.ranking import first_per_key, with_row_number
from cyclemart.operators.skew import find_hot_keys
from cyclemart.operators.snapshots import top_row_per_snapshot
from cyclemart.operators.timeline import OPEN_END, Timeline, as_of_join
from tests.builders import at, make_df, on
from tests.support import (
    assert_rows,
    largest_task_share,
    physical_plan,
    collect_rows,
    session_setting,
    count_shuffles,
)

VERSIONS_SCHEMA = "key string, time timestamp_ntz, value int"


def generate_random_versions(
    seed: int, num_rows: int, keys=("hot", "hot", "hot", "a", "b", "c", "d")
) -> list[tuple]:
    """Generate rows on a time grid, so timestamps tie and a key has zero to several versions per hour or second."""
    rng = random.Random(seed)
    start = at("1969-12-31T20:00")
    timestamps = [
        start + timedelta(minutes=15 * (step // 5), milliseconds=step % 5)
        for step in range(200)
    ]
    return [
        (rng.choice(keys), rng.choice(timestamps), rng.choice([1, 1, 2, 3]))
        for _ in range(num_rows)
    ]


def test_find_hot_keys_detects_skew_only_in_large_data(spark):
    key_col = (
        when(col("id") % 3 == 0, -1).when(col("id") % 3 == 1, col("id")).alias("key")
    )
    assert set(find_hot_keys(spark.range(3_000_000).select(key_col), "key")) == {
        -1,
        None,
    }
    assert find_hot_keys(spark.range(3_000).select(key_col), "key") == []


def test_find_hot_keys_does_not_truncate_results(spark, as_if_large):
    with session_setting(spark, "spark.sql.shuffle.partitions", "3000"):
        df = spark.range(12_000, numPartitions=1).selectExpr("id % 1200 AS key")
        assert sorted(find_hot_keys(df, "key")) == [*range(1200)]


def test_first_per_key_applies_group_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).select(
        when(col("id") < 50, "hot").alias("key"), "id"
    )
    deduplicated_df = first_per_key(df, ["key"], [desc("id")])
    assert "row_number(), 1, Partial" in physical_plan(deduplicated_df)
    assert_rows(deduplicated_df, [("hot", 49), (None, 99)])


def test_row_numbers_are_consecutive_across_partitions(spark):
    rows = [
        (key, index)
        for index, (key, _, _) in enumerate(
            generate_random_versions(1, 300, ("hot", "hot", "a", None))
        )
    ]
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        numbered_df = with_row_number(
            make_df(spark, "key string, n int", rows), ["key"], [desc("n")], "position"
        )
    assert_rows(
        numbered_df,
        [(key, n, sum(k == key and m >= n for k, m in rows)) for key, n in rows],
    )


def test_lookup_join_has_left_join_semantics(spark, either_size):
    facts = generate_random_versions(2, 200, ("hot", "hot", "a", "unknown", None, None))
    names = {"hot": "H", "a": "A", "z": "Z"}
    joined_df = lookup_join(
        make_df(spark, VERSIONS_SCHEMA, facts),
        make_df(spark, "key string, name string", list(names.items())),
        "key",
    )
    assert_rows(joined_df, [(*fact, names.get(fact[0])) for fact in facts])


def test_lookup_join_distributes_hot_key_across_tasks(spark, as_if_large):
    facts_df = make_df(
        spark, VERSIONS_SCHEMA, generate_random_versions(3, 800, ["hot"])
    )
    assert (
        largest_task_share(
            lookup_join(
                facts_df,
                make_df(spark, "key string, name string", [("hot", "H")]),
                "key",
            )
        )
        < 0.25
    )


def test_lookup_join_distributes_duplicate_rows_across_tasks(spark, as_if_large):
    duplicates_df = spark.range(6_400, numPartitions=64).select(
        when(col("id") >= 0, "hot").alias("key")
    )
    assert (
        largest_task_share(
            lookup_join(
                duplicates_df,
                make_df(spark, "key string, name string", [("hot", "H")]),
                "key",
            )
        )
        < 0.3
    )


def test_semi_and_anti_joins_are_null_safe_at_any_size(spark, either_size):
    rows = [(key, n) for key in [*range(400), *[None] * 200] for n in (1, 2)]
    matching_keys = [*range(0, 400, 16), None]
    df = make_df(spark, "key int, n int", rows)
    keys_df = make_df(
        spark, "key int", [(key,) for key in [*matching_keys, *matching_keys, -1]]
    )
    assert_rows(
        semi_join(df, keys_df), [row for row in rows if row[0] in matching_keys]
    )
    assert_rows(
        anti_join(df, keys_df), [row for row in rows if row[0] not in matching_keys]
    )


@pytest.mark.parametrize("hot_values", [[], ["hot"], ["hot", "a", "b", "c", "d"]])
def test_change_intervals_are_independent_of_hot_key_splitting(spark, hot_values):
    rows = generate_random_versions(4, 400)
    deduplicated = {
        (key, time): value for key, time, value in sorted(rows, reverse=True)
    }
    changes = []
    for (key, time), value in sorted(deduplicated.items()):
        if not changes or changes[-1][::2] != (key, value):
            changes.append((key, time, value))
    end_times = [
        next((t for k, t, _ in changes if k == key and t > time), OPEN_END)
        for key, time, _ in changes
    ]

    null_time_rows = [("hot", None, 9), ("a", None, 9)]
    timeline = Timeline.of(
        make_df(spark, VERSIONS_SCHEMA, rows + null_time_rows),
        "key",
        "time",
        [asc("value")],
        hot_values,
    )
    expected = [
        (*change, end, end == OPEN_END) for change, end in zip(changes, end_times)
    ]
    assert_rows(timeline.changes(["value"]).intervals(), expected)


def test_timeline_without_hot_keys_shuffles_once(spark):
    timeline = Timeline.of(
        make_df(spark, VERSIONS_SCHEMA, generate_random_versions(5, 50)),
        "key",
        "time",
        [asc("value")],
    )
    assert count_shuffles(timeline.changes(["value"]).intervals()) == 1


@pytest.mark.parametrize("apart", [timedelta(minutes=1), timedelta(milliseconds=20)])
def test_timeline_distributes_hot_key_across_tasks(spark, as_if_large, apart):
    rows = [("hot", at("2025-01-01") + step * apart, step) for step in range(3_000)]
    assert (
        largest_task_share(
            Timeline.of(
                make_df(spark, VERSIONS_SCHEMA, rows), "key", "time"
            ).intervals()
        )
        < 0.3
    )


@pytest.mark.parametrize("hot_values", [[], ["hot", "a", None]])
def test_as_of_join_finds_latest_state(spark, hot_values):
    states = list({row[:2]: row for row in generate_random_versions(6, 60)}.values())
    events = [
        *generate_random_versions(7, 300, ("hot", "hot", "a", "b", "stateless", None)),
        ("hot", None, 1),
    ]

    def get_latest_state(key, time):
        candidates = [
            state[1:]
            for state in states
            if state[0] == key and time and state[1] <= time
        ]
        return max(candidates, default=(None, None))

    states_df = make_df(spark, "key string, since timestamp_ntz, state int", states)
    joined_df = as_of_join(
        make_df(spark, VERSIONS_SCHEMA, events),
        states_df,
        "key",
        "time",
        "since",
        hot_values,
    )
    assert_rows(
        joined_df, [(*event, *get_latest_state(*event[:2])) for event in events]
    )


def test_as_of_join_distributes_events_with_same_timestamp(spark):
    midnight = at("2025-01-01")
    events_df = make_df(
        spark, VERSIONS_SCHEMA, [("hot", midnight, index) for index in range(2000)]
    )
    changes = [("hot", at("2024-01-01"), 1), ("hot", midnight, 2)]
    states_df = make_df(spark, "key string, since timestamp_ntz, state int", changes)
    joined_df = as_of_join(events_df, states_df, "key", "time", "since", ["hot"])
    assert largest_task_share(joined_df) < 0.25
    assert_rows(joined_df.groupBy("state").count(), [(2, 2000)])


@pytest.mark.parametrize("days", [[12], [3, 12, 13, 25]])
def test_top_row_per_snapshot_uses_only_rows_before_snapshot(spark, days):
    rng = random.Random(8)
    snapshots = [on(f"2025-01-{day:02d}") for day in days]
    rows = [
        (rng.choice("hhhabcd"), on("2025-01-01") + timedelta(rng.randrange(30)), rank)
        for rank in range(60)
    ]
    expected = []
    for key in "habcd":
        for snapshot in snapshots:
            if prior_rows := [
                row for row in rows if row[0] == key and row[1] < snapshot
            ]:
                expected.append((*max(prior_rows, key=lambda row: row[2]), snapshot))
    df = make_df(spark, "key string, day date, rank int", rows)
    assert_rows(
        top_row_per_snapshot(df, ["key"], col("day"), [desc("rank")], snapshots),
        expected,
    )


def test_range_sums_include_start_and_exclude_end(spark):
    rng = random.Random(9)
    days = [on("2025-01-01") + timedelta(step) for step in range(12)]
    daily_amounts = [
        (key, day, rng.randrange(-9, 99)) for key in "ab" for day in rng.sample(days, 7)
    ]
    intervals = sorted(
        {(rng.choice("abc"), *sorted(rng.choices(days, k=2))) for _ in range(50)}
    )
    sums_df = with_range_sums(
        make_df(spark, "key string, start date, stop date", intervals),
        make_df(spark, "key string, day date, amount bigint", daily_amounts),
        "key",
        "day",
        inside=RangeSum("amount", "start", "stop"),
        so_far=RangeSum("amount", None, "stop"),
    )

    def sum_between(key, start, stop):
        return sum(
            amount
            for k, day, amount in daily_amounts
            if k == key and start <= day < stop
        )

    assert_rows(
        sums_df,
        [
            (
                *interval,
                sum_between(*interval),
                sum_between(interval[0], days[0], interval[2]),
            )
            for interval in intervals
        ],
    )


@pytest.mark.parametrize("batch_rows", ["5", "10000"])
def test_connected_components_handles_long_chains_and_hot_link_keys(spark, batch_rows):
    chain_edges = [
        (f"chain{index + offset:03d}", f"link{index}")
        for index in range(60)
        for offset in (0, 1)
    ]
    star_edges = [(f"crowd{index}", "shared") for index in range(200)]
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows
    ):
        labels_df = connected_components(
            make_df(
                spark,
                "node string, tie string",
                [*chain_edges, *star_edges, ("loner", "own")],
            )
        )
    components = {}
    for node, component in collect_rows(labels_df):
        components.setdefault(component, set()).add(node)
    assert sorted(components.values(), key=len) == [
        {node for node, _ in chain_edges},
        {node for node, _ in star_edges},
    ]
