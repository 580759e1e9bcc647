"""Tests comparing operators with brute-force implementations on random rows with nulls, duplicates and a hot key."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, zip_longest
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import LARGE_TABLE_CONF, assert_rows_equal
from tierhouse.operators.components import connected_components
from tierhouse.operators.joins import join_on, lookup, prefilter_by_keys
from tierhouse.operators.keys import (
    add_surrogate_key,
    build_surrogate_key_sql,
    add_stable_surrogate_key,
)
from tierhouse.operators.pairs import find_frequent_pairs
from tierhouse.operators.partitions import repeat_rows
from tierhouse.operators.quantiles import exact_quantiles
from tierhouse.operators.versions import (
    as_of_lookup,
    close_intervals,
    get_latest_per_key,
)
from tierhouse.session import session_settings
from tierhouse.sources.frames import create_summary_df

KEYS = [None, *[0] * 5, *range(1, 10)]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def random():
    return Random(5)


def day(number: int) -> date:
    return date(2024, 1, 1) + timedelta(days=number)


def nulls_first(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


@pytest.mark.parametrize("crowded_rows", [2, 1000])
def test_lookup_matches_left_join(spark, random, crowded_rows):
    rows = [(random.choice([*KEYS, 77]), row_id) for row_id in range(60)]
    lookup_rows = [(random.choice(KEYS), random.choice("ab")) for _ in range(20)]
    matches = group_by_key(row for row in lookup_rows if row[0] is not None)
    input_dfs = create_summary_df(spark, rows, "k int, no int"), create_summary_df(
        spark, lookup_rows, "k int, v string"
    )
    assert_rows_equal(
        lookup(*input_dfs, ["k"], crowded_rows=crowded_rows),
        [
            (key, row_id, *match)
            for key, row_id in rows
            for match in matches.get(key, [(None,)])
        ],
    )


def test_join_supports_null_safe_equality_and_mixed_integer_key_types(spark):
    left_df = create_summary_df(spark, [(1,), (2,), (None,)], "k int")
    right_df = create_summary_df(
        spark, [(1, "one"), (2**32 + 2, "wide"), (None, "none")], "k bigint, v string"
    )
    assert_rows_equal(
        join_on(left_df, right_df, ["k"]), [(1, "one"), (2, None), (None, None)]
    )
    assert_rows_equal(
        join_on(left_df, right_df, ["k"], nulls_match=True),
        [(1, "one"), (2, None), (None, "none")],
    )


def test_prefilter_applies_only_to_large_table_with_small_batch(spark):
    large_df = spark.range(200_000).toDF("k")
    small_df = create_summary_df(spark, [(7,), (7,), (None,), (-1,), (9,)], "k bigint")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert_rows_equal(
            prefilter_by_keys(large_df.union(large_df), small_df),
            [(7,), (7,), (9,), (9,)],
        )
        assert (
            prefilter_by_keys(large_df, large_df) is large_df
            and prefilter_by_keys(small_df, large_df) is small_df
        )


@pytest.mark.parametrize("size", [0, 1, 500])
def test_surrogate_key_numbers_rows_in_order(spark, random, size):
    rows = [
        (random.choice(KEYS), random.choice([None, "a", "B", "é"])) for _ in range(size)
    ]
    keyed_df = add_surrogate_key(
        create_summary_df(spark, rows, "k int, v string"), ["k", "v"], "key", first=10
    )
    assert_rows_equal(
        keyed_df,
        [
            (key, *row)
            for key, row in enumerate(sorted(rows, key=nulls_first), start=10)
        ],
    )


@pytest.mark.parametrize("earlier_size", [0, 60])
def test_stable_surrogate_key_preserves_natural_key_mapping(
    spark, random, earlier_size
):
    def make_row(extra_key):
        return random.choice([None, "a", "b"]), random.choice([*KEYS, extra_key])

    previous = {key: make_row(50) for key in random.sample(range(1, 100), earlier_size)}
    rows = [make_row(60) for _ in range(70)]
    previous_df = create_summary_df(
        spark,
        [(key, *values) for key, values in previous.items()],
        "key bigint, v string, k int",
    )
    keyed_df = add_stable_surrogate_key(
        create_summary_df(spark, rows, "v string, k int"),
        previous_df,
        [["k"]],
        ["v", "k"],
        "key",
        first_new=100,
    )
    current = {key: (v, k) for key, v, k in keyed_df.collect()}

    assert Counter(current.values()) == Counter(rows)
    unchanged = Counter(
        values for key, values in current.items() if previous.get(key) == values
    )
    assert unchanged == Counter(rows) & Counter(previous.values())
    reused = Counter(
        k
        for key, (_, k) in current.items()
        if key in previous and previous[key][1] == k
    )
    assert reused == Counter(k for _, k in rows) & Counter(
        k for _, k in previous.values()
    )
    assert sorted(current)[reused.total() :] == list(range(100, 170 - reused.total()))


@pytest.mark.parametrize(("size", "copies"), [(0, 1), (20_000, 1), (2, 120_000)])
def test_surrogate_key_sql_numbers_rows_and_duplicates_in_order(
    spark, random, size, copies
):
    rows = [
        (random.choice(KEYS), random.choice([None, *range(3000)])) for _ in range(size)
    ]
    create_summary_df(spark, rows, "k int, v int").createOrReplaceTempView("unnumbered")
    keyed_df = spark.sql(
        build_surrogate_key_sql(
            "SELECT * FROM unnumbered", ["k", "v"], ["k", "v"], "key", str(copies)
        )
    )
    assert_rows_equal(
        keyed_df,
        [
            (key, *row)
            for key, row in enumerate(sorted(rows * copies, key=nulls_first), start=1)
        ],
    )


def test_latest_per_key_drops_null_keys(spark, random):
    rows = [(random.choice(KEYS), random.randrange(5)) for _ in range(100)]
    latest_df = get_latest_per_key(
        create_summary_df(spark, rows, "k int, v int"), ["k"], [desc("v")]
    )
    assert_rows_equal(
        latest_df,
        [
            (key, *max(values))
            for key, values in group_by_key(rows).items()
            if key is not None
        ],
    )


def test_close_intervals_with_tied_and_null_start_dates(spark, random):
    rows = [
        (
            random.choice(KEYS),
            random.choice([None, *map(day, range(4))]),
            random.choice(KEYS),
        )
        for _ in range(600)
    ]
    expected = []
    for key, versions in group_by_key(rows).items():
        versions.sort(key=nulls_first)
        for version, (next_start, _) in zip_longest(
            versions, versions[1:], fillvalue=(None, None)
        ):
            expected.append(
                (key, *version, next_start and next_start - timedelta(days=1))
            )
    df = create_summary_df(spark, rows, "k int, start date, id int")
    assert_rows_equal(close_intervals(df, ["k"], "start", ["id"], "end"), expected)


@pytest.mark.parametrize("version_count", [0, 30, 900])
def test_as_of_lookup_with_short_and_long_histories(spark, random, version_count):
    versions = {
        (random.choice(KEYS), day(random.randrange(1000))) for _ in range(version_count)
    } | {(1, None)}
    events = [
        (random.choice(KEYS), day(random.randrange(-100, 1200))) for _ in range(500)
    ] + [(0, None)]

    def get_effective_start(key, as_of):
        starts = (
            start
            for k, start in versions
            if k == key and None not in (key, start, as_of) and start <= as_of
        )
        return max(starts, default=None)

    input_dfs = create_summary_df(spark, events, "k int, day date"), create_summary_df(
        spark, versions, "k int, start date"
    )
    assert_rows_equal(
        as_of_lookup(*input_dfs, "k", "day", "start"),
        [(*event, get_effective_start(*event)) for event in events],
    )


def test_exact_quantiles(spark, random):
    values = [
        None,
        0,
        0,
        2**62,
        2**62 + 1,
        *range(-300, 300, 7),
        *range(10**6, 10**6 + 50),
    ]
    rows = [(random.choice(KEYS), random.choice(values)) for _ in range(700)] + [
        (50, 1),
        (51, None),
    ]
    quantiles = {"low": Fraction(1, 10), "median": Fraction(1, 2), "top": Fraction(1)}
    groups = group_by_key(row for row in rows if row[1] is not None)
    assert_rows_equal(
        exact_quantiles(
            create_summary_df(spark, rows, "k int, v bigint"), ["k"], "v", quantiles
        ),
        [
            (
                k,
                *(
                    sorted(group)[ceil(q * len(group)) - 1][0]
                    for q in quantiles.values()
                ),
            )
            for k, group in groups.items()
        ],
    )


@pytest.mark.parametrize(("min_shared", "block_size"), [(3, 256), (3, 4), (1, 4)])
def test_frequent_pairs_are_exact_with_oversized_groups(
    spark, random, min_shared, block_size
):
    groups = [
        random.sample(range(40), size) for size in [40, 25, 25, 12, 9, 5, *[3] * 40, 1]
    ]
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    memberships = [
        (group_id, item) for group_id, items in enumerate(groups) for item in items
    ]
    assert_rows_equal(
        find_frequent_pairs(
            create_summary_df(spark, memberships, "group int, item int"),
            min_shared,
            block_size,
        ),
        [(*pair, count) for pair, count in pair_counts.items() if count >= min_shared],
    )


def test_connected_components_with_long_chains_and_high_degree_links(spark, random):
    chain_nodes = random.sample(range(60), 60)
    clique_nodes = range(100, 400)
    isolated_node = 1000
    memberships = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain_nodes)
        for offset in (0, 1)
    ]
    memberships += [(node, "crowd") for node in clique_nodes] + [
        (isolated_node, "alone")
    ] * 2
    nodes_df = create_summary_df(
        spark,
        ([node] for node in [*chain_nodes, *clique_nodes, isolated_node, -1]),
        "node bigint",
    )
    assert_rows_equal(
        connected_components(
            nodes_df, create_summary_df(spark, memberships, "node bigint, link string")
        ),
        [
            *((node, 0, 60) for node in chain_nodes),
            *((node, 100, 300) for node in clique_nodes),
            (isolated_node, isolated_node, 1),
            (-1, -1, 1),
        ],
    )


def test_repeat_rows_distributes_large_repeat_counts_across_partitions(spark):
    counts_df = create_summary_df(
        spark,
        [("none", 0), ("one", 1), ("many", 950_000)],
        "name string, copies bigint",
    )
    repeated_df = repeat_rows(counts_df, "copies", "no").withColumn(
        "task", spark_partition_id()
    )
    summary_df = repeated_df.groupBy("name").agg(
        F.count("*"), F.sum("no"), F.min("task") < F.max("task")
    )
    assert_rows_equal(
        summary_df, [("one", 1, 0, False), ("many", 950_000, sum(range(950_000)), True)]
    )
