"""Tests that compare each operator with a pure Python reference implementation on skewed data."""

import statistics
from collections import Counter, defaultdict
from itertools import combinations, groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelworks.operators import joins, ordering
from reelworks.operators.asof import join_next_event
from reelworks.operators.components import connected_components
from reelworks.operators.itemsets import frequent_subsets
from reelworks.operators.joins import Lookup, join_lookup, update_from
from reelworks.operators.moments import (
    merge_moments,
    moment_correlation,
    moment_aggregates,
)
from reelworks.operators.periods import build_validity_periods
from tests.compare import assert_rows_equal
from tests.rows import make_df

KEYS = ["hot"] * 6 + ["a", "b", "z"]


@pytest.fixture
def random() -> Random:
    return Random(11)


@pytest.fixture
def skewed(random) -> list[tuple]:
    """Return (key, value, serial) rows with skewed keys and values and a unique serial number."""
    return [
        (random.choice(KEYS), random.choice([5, 5, 5, random.randrange(30)]), serial)
        for serial in range(150)
    ]


def make_skewed_df(spark, rows):
    return make_df(spark, rows, key="string", value="int", serial="int")


def get_rows_for_key(rows, key) -> list[tuple]:
    return sorted(row for row in rows if row[0] == key)


def test_row_numbers_are_assigned_per_group(spark, skewed, any_size):
    actual_df = ordering.add_row_numbers(
        make_skewed_df(spark, skewed), ["key"], ["value", "serial"]
    )
    assert_rows_equal(
        actual_df,
        [
            (
                *row,
                get_rows_for_key(skewed, row[0]).index(row) + 1,
                len(get_rows_for_key(skewed, row[0])),
            )
            for row in skewed
        ],
    )


def test_median_row_predicates_match_reference_medians(spark, as_if_large):
    rows = [
        (str(size), value * value, value)
        for size in range(1, 7)
        for value in range(size)
    ]
    value = F.col("value")
    numbered_df = ordering.add_row_numbers(
        make_skewed_df(spark, rows), ["key"], ["value"]
    )
    medians_df = numbered_df.groupBy("key").agg(
        F.avg(F.when(ordering.is_median_row(), value)),
        F.max(F.when(ordering.is_lower_median(), value)),
    )
    values_by_key = {
        key: [row[1] for row in get_rows_for_key(rows, key)] for key, *_ in rows
    }
    assert_rows_equal(
        medians_df,
        [
            (k, float(statistics.median(v)), statistics.median_low(v))
            for k, v in values_by_key.items()
        ],
    )


def test_running_sums_accumulate_across_slices(spark, skewed, any_size):
    def prefix_sum(key, upper_bound):
        return sum(
            value
            for _, value, serial in get_rows_for_key(skewed, key)
            if serial < upper_bound
        )

    actual_df = ordering.add_running_sums(
        make_skewed_df(spark, skewed), ["key"], ["serial"], ["value"]
    )
    assert_rows_equal(
        actual_df,
        [
            (key, value, serial, prefix_sum(key, serial), prefix_sum(key, 999))
            for key, value, serial in skewed
        ],
    )


def test_value_ranks_count_equal_lower_and_higher_rows(spark, skewed, any_size):
    def compute_rank_counts(key, value):
        counts = Counter(
            (other > value) - (other < value)
            for _, other, _ in get_rows_for_key(skewed, key)
        )
        return key, value, counts[0], counts[-1], counts[1]

    actual_df = ordering.compute_value_ranks(
        make_skewed_df(spark, skewed), ["key"], "value"
    )
    assert_rows_equal(
        actual_df, {compute_rank_counts(key, value) for key, value, _ in skewed}
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join_semantics(
    spark, skewed, any_size, how, null_safe
):
    rows = [*skewed, (None, 0, 0)]
    labels = {"hot": 1, "a": 2, "unused": 3, None: 4}
    matched = [
        row for row in rows if row[0] in labels and (null_safe or row[0] is not None)
    ]
    unmatched = [row for row in rows if row not in matched]
    inner_rows = [(*row, labels[row[0]]) for row in matched]
    expected = {
        "inner": inner_rows,
        "left": inner_rows + [(*row, None) for row in unmatched],
        "semi": matched,
        "anti": unmatched,
    }
    lookup = Lookup.of(make_df(spark, labels.items(), key="string", label="int"))
    assert_rows_equal(
        join_lookup(make_skewed_df(spark, rows), lookup, ["key"], how, null_safe),
        expected[how],
    )


def test_hot_key_is_salted_when_lookup_exceeds_broadcast_threshold(spark, as_if_large):
    skewed_df = spark.range(8000, numPartitions=8).select(
        F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id")).alias("id")
    )
    joined_df = join_lookup(skewed_df, Lookup.of(spark.range(8000)), ["id"])
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 4000


@pytest.mark.parametrize(
    "value",
    ["repeat('x', 500)", "array(repeat('x', 500))", "map(1, struct(sequence(1, 70)))"],
)
def test_wide_rows_exceeding_byte_threshold_are_not_broadcast(
    spark, monkeypatch, value
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert Lookup.of(spark.range(1).selectExpr("id", f"{value} AS value")).is_small
    assert not Lookup.of(spark.range(2).selectExpr("id", f"{value} AS value")).is_small


def test_broadcast_hint_is_applied_only_to_small_dimensions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_DIMENSION_ROWS", 5)
    small_df = spark.range(5)
    large_df = spark.range(6)
    assert joins.broadcast_if_small(small_df) is not small_df
    assert joins.broadcast_if_small(large_df) is large_df


def test_update_allows_nulls_and_does_not_insert_rows(spark, any_size):
    target_df = make_df(
        spark,
        [("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)],
        key="string",
        value="int",
    )
    updates_df = make_df(
        spark, [("a", 9), ("b", None), ("d", 7), (None, 8)], key="string", value="int"
    )
    actual_df = update_from(target_df, Lookup.of(updates_df), ["key"], "value")
    assert_rows_equal(actual_df, [("a", 9), ("a", 9), ("b", None), ("c", 4), (None, 5)])


def test_validity_periods_start_when_value_changes(spark, random, any_size):
    rows = [
        (random.choice(KEYS), time, random.choice([None, 1, 1, 1, 1, 1, 1, 2]))
        for time in range(200)
    ]
    expected = []
    for key in set(KEYS):
        start_rows = [
            next(run)
            for _, run in groupby(get_rows_for_key(rows, key), key=lambda row: row[2])
        ]
        end_times = [time for _, time, _ in start_rows[1:]] + [None]
        expected += [
            (key, n + 1, value, time, end_times[n])
            for n, (_, time, value) in enumerate(start_rows)
        ]
    observations_df = make_df(spark, rows, key="string", valid_from="int", value="int")
    assert_rows_equal(
        build_validity_periods(observations_df, ["key"], "value"), expected
    )


def test_asof_join_matches_earliest_event_at_or_after_row(
    spark, skewed, random, any_size
):
    events = [
        ("hot", 5),
        ("hot", 5),
        *((random.choice(KEYS[:-1]), random.randrange(25)) for _ in range(8)),
    ]

    def find_next_event(key, row_time):
        return min(
            (
                time
                for event_key, time in events
                if event_key == key and time >= row_time
            ),
            default=None,
        )

    events_df = make_df(spark, events, key="string", event_at="int")
    actual_df = join_next_event(
        make_skewed_df(spark, skewed), events_df, "key", "value", "event_at"
    )
    assert_rows_equal(actual_df, [(*row, find_next_event(*row[:2])) for row in skewed])


def test_connected_components_on_chain_star_and_random_graphs(spark, random, any_size):
    chain = random.sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((2**40, leaf) for leaf in range(100, 160)),
        (7000, 7000),
    ]
    edges += [(vertex, vertex + 1) for vertex in range(1000, 1040)]
    edges += [tuple(random.sample(range(200, 300), 2)) for _ in range(60)] * 2
    expected: list[set] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [component for component in expected if component & edge]
        expected = [component for component in expected if not component & edge] + [
            edge.union(*overlapping)
        ]

    actual = defaultdict(list)
    for row in connected_components(
        make_df(spark, edges, a="bigint", b="bigint")
    ).collect():
        actual[row.component].append(row.vertex)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(label in vertices for label, vertices in actual.items())


def test_connected_components_is_empty_for_graph_without_edges(spark):
    assert (
        connected_components(make_df(spark, [], a="bigint", b="bigint")).collect() == []
    )
    assert (
        connected_components(make_df(spark, [(1, 1)], a="bigint", b="bigint")).collect()
        == []
    )


def test_frequent_subsets_returns_all_itemsets_meeting_min_support(spark, random):
    transactions = [
        (sorted(random.sample("abcdefg", random.randrange(7))), random.randrange(1, 4))
        for _ in range(40)
    ]
    support = Counter()
    for items, weight in transactions:
        support.update(
            {
                subset: weight
                for size in range(1, 8)
                for subset in combinations(items, size)
            }
        )
    actual_df = frequent_subsets(
        make_df(spark, transactions, items="array<string>", weight="int"),
        "items",
        "weight",
        8,
    )
    expected = [
        (list(subset), weight) for subset, weight in support.items() if weight >= 8
    ]
    assert_rows_equal(actual_df.groupBy("subset").sum("weight"), expected)


def test_merged_moments_match_global_moments_with_large_offset(spark, random):
    points = [
        (random.randrange(9), random.random(), 3e9 + random.randrange(5000))
        for _ in range(200)
    ]
    partial_moments_df = (
        make_df(spark, points, part="int", x="double", y="double")
        .groupBy("part")
        .agg(*moment_aggregates("x", "y"))
    )
    _, xs, ys = zip(*points)
    assert_rows_equal(
        merge_moments(partial_moments_df, []).select(
            "n", "mean_x", "mean_y", moment_correlation()
        ),
        [
            (
                200,
                statistics.fmean(xs),
                statistics.fmean(ys),
                statistics.correlation(xs, ys),
            )
        ],
    )
