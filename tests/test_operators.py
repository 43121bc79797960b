"""Test the operators against plain Python references on skewed data, where one key has about a third of the rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tallyhouse.operators import graph, itemsets
from tallyhouse.operators.ordered import (
    as_of_join,
    next_value,
    previous_non_null,
    scan,
    scan_in_ranges,
    preceding_sum,
)
from tallyhouse.operators.picking import first_row_per_group, top_n_per_group
from tallyhouse.operators.series import fill_missing_days
from tallyhouse.operators.sessions import merge_spans, aggregate_time_buckets
from tallyhouse.operators.skew import detect_hot_keys, over_groups, spread_join
from tallyhouse.operators.upsert import upsert, with_new_ids
from tests.brute_force import find_connected_components, compute_page_rank
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
)

KEYED_SCHEMA = "key int, place int, value int"


def generate_keyed_rows(count: int = 600) -> list[tuple]:
    rng = Random(3)
    keys = (
        rng.choice([0, 0, 0, None, *(rng.randrange(1, 200) for _ in range(5))])
        for _ in range(count)
    )
    return [
        (key, position, rng.choice([None, None, rng.randrange(-9, 9)]))
        for position, key in enumerate(keys)
    ]


def group_rows_by_key(rows: list[tuple]) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return list(groups.values())


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_detect_hot_keys_returns_only_skewed_keys_including_null(spark, as_if_large):
    df = create_df(spark, KEYED_SCHEMA, generate_keyed_rows())
    assert collect_sorted_tuples(
        df.filter(detect_hot_keys(df, ["key"])).select("key").distinct()
    ) == [(None,), (0,)]
    assert detect_hot_keys(df, ["place"]) is None
    assert detect_hot_keys(df.filter("place < 0"), ["key"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_spread_join_matches_standard_join(spark, either_size, how):
    df = create_df(spark, KEYED_SCHEMA, generate_keyed_rows())
    lookup_df = create_df(
        spark,
        "key int, label string",
        [(0, "a"), (0, "b"), (None, "c"), *enumerate("d" * 90)],
    )
    assert collect_sorted_tuples(
        spread_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_over_groups_adds_group_aggregates_to_each_row(spark, either_size):
    result_df = over_groups(
        create_df(spark, KEYED_SCHEMA, generate_keyed_rows()),
        ["key"],
        size=F.count("*"),
        first=F.min("place"),
    )
    expected = [
        (*row, len(group), group[0][1])
        for group in group_rows_by_key(generate_keyed_rows())
        for row in group
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("operator", [scan, scan_in_ranges])
def test_scans_match_python_reference(spark, either_size, operator):
    expected = []
    for group in group_rows_by_key(generate_keyed_rows()):
        for index, row in enumerate(group):
            preceding_values = [
                value for *_, value in group[:index] if value is not None
            ]
            next_position = group[index + 1][1] if index + 1 < len(group) else None
            expected.append(
                (
                    *row,
                    sum(preceding_values),
                    preceding_values[-1] if preceding_values else None,
                    next_position,
                )
            )
    value = col("value")
    measures = {
        "total": preceding_sum(value),
        "last": previous_non_null(value),
        "next": next_value(col("place")),
    }
    assert_same_rows(
        operator(
            create_df(spark, KEYED_SCHEMA, generate_keyed_rows()),
            ["key"],
            ["place"],
            **measures,
        ).collect(),
        expected,
    )


def test_previous_non_null_forward_fills_across_all_null_ranges(spark, as_if_large):
    df = spark.range(400).selectExpr("id", "IF(id = 3, 'mark', NULL) AS value")
    filled_df = scan_in_ranges(df, [], ["id"], last=previous_non_null(col("value")))
    assert collect_sorted_tuples(
        filled_df.filter("last = 'mark'"), "min(id)", "count(*)"
    ) == [(4, 396)]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: spread_join(df, df.selectExpr("id AS key", "id AS label"), ["key"]),
        lambda df: over_groups(df, ["key"], label=F.min("id")),
        lambda df: scan(df, ["key"], ["id"], label=preceding_sum(col("id"))),
    ],
    ids=["spread_join", "over_groups", "scan"],
)
def test_hot_key_is_split_across_partitions(spark, as_if_large, operator):
    df = spark.range(0, 60_000, 1, 32).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        partition_sizes = [
            size
            for _, size in operator(df)
            .groupBy(spark_partition_id())
            .agg(F.count("label"))
            .collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 6_000


def test_top_rows_are_limited_before_shuffle(spark):
    df = create_df(spark, KEYED_SCHEMA, generate_keyed_rows()).repartition(4)
    top_df = top_n_per_group(df, ["key"], [desc("place")], 2, "position")
    expected = [
        (*row, rank)
        for group in group_rows_by_key(generate_keyed_rows())
        for rank, row in enumerate(group[:-3:-1], start=1)
    ]
    assert_same_rows(top_df.collect(), expected)
    assert "row_number(), 1, Partial" in get_physical_plan(
        first_row_per_group(df, ["key"], ["place"])
    )


def test_as_of_join_matches_latest_event_at_or_before_row_time(spark, either_size):
    rows = generate_keyed_rows(400)[:200]
    events = generate_keyed_rows(400)[200:]
    joined_df = as_of_join(
        create_df(spark, KEYED_SCHEMA, rows),
        create_df(spark, KEYED_SCHEMA, events),
        ["key"],
        "value",
        match="event",
        prefer=["event.place"],
    )
    expected = []
    for key, position, time in rows:
        candidates = [
            (event_time, event_position)
            for event_key, event_position, event_time in events
            if None not in (key, time, event_time)
            and event_key == key
            and event_time <= time
        ]
        expected.append((position, max(candidates)[1] if candidates else None))
    assert collect_sorted_tuples(joined_df, "place", "event.place") == expected


def test_sessions_split_only_when_gap_is_exceeded(spark):
    gap = timedelta(minutes=30)
    start = datetime(1969, 12, 31, 23, 10)
    times = [
        start,
        start,
        start + gap,
        start + 2 * gap,
        start + 3 * gap + timedelta(microseconds=1),
    ]
    events_df = create_df(
        spark,
        "key int, time timestamp_ntz",
        [(1, time) for time in times] + [(2, start + gap)],
    )
    spans_df = aggregate_time_buckets(
        events_df, ["key"], "time", gap, F.count("*").alias("events")
    )
    assert collect_sorted_tuples(
        merge_spans(spans_df, ["key"], gap, F.sum("events"))
    ) == [
        (1, times[0], times[3], 4),
        (1, times[4], times[4], 1),
        (2, start + gap, start + gap, 1),
    ]


def test_fill_missing_days_fills_gaps_within_group_date_range(spark):
    days = [date(2024, 2, 28) + timedelta(days=offset) for offset in range(3)]
    series_df = create_df(
        spark,
        "key int, day date, value int",
        [(1, days[0], 5), (1, days[2], 6), (2, days[1], 7)],
    )
    expected = [(1, days[0], 5), (1, days[1], None), (1, days[2], 6), (2, days[1], 7)]
    assert (
        collect_sorted_tuples(fill_missing_days(series_df, "day", ["key"])) == expected
    )


def test_upsert_overwrites_with_nulls_and_preserves_existing_id(spark):
    target_df = create_df(
        spark, "id int, key int, value int", [(1, 1, 10), (2, 2, 20), (3, 3, None)]
    )
    updates_df = create_df(
        spark, "key int, value int, id int", [(2, None, 7), (3, 30, 8), (4, 40, 9)]
    )
    merged_df = upsert(target_df, updates_df, ["key"], keep=["id"])
    assert collect_sorted_tuples(merged_df) == [
        (1, 1, 10),
        (2, 2, None),
        (3, 3, 30),
        (9, 4, 40),
    ]
    assert collect_sorted_tuples(
        upsert(merged_df, updates_df, ["key"], keep=["id"])
    ) == collect_sorted_tuples(merged_df)


def test_new_ids_are_unique_compact_and_stable(spark):
    df, last_id = with_new_ids(spark.range(0, 1_000, 1, 7).toDF("key"), after=2**40)
    ids = [row.id for row in df.collect()]
    assert (
        len(set(ids)) == 1_000
        and 2**40 < min(ids)
        and max(ids) <= last_id < 2**40 + 1_010
    )
    assert collect_sorted_tuples(df.repartition(3)) == collect_sorted_tuples(df)
    assert with_new_ids(df.drop("id").filter("key < 0"), after=5)[1] == 5


def test_connected_components_with_long_chain_hub_and_random_edges(spark, either_size):
    rng = Random(5)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1_000, leaf) for leaf in range(900, 1_100)),
        (7_000, 7_000),
    ]
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(140)
    ]
    components_df = graph.connected_components(
        create_df(spark, "node bigint, parent bigint", edges)
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    )


def test_page_rank_with_sharded_hub_and_dangling_nodes(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_SHARD", 4)
    rng = Random(8)
    edge_weights = {
        (rng.choice([0, rng.randrange(20)]), rng.randrange(2, 28)): rng.randrange(1, 5)
        for _ in range(70)
    }
    scores_df = graph.page_rank(
        spark.range(30).toDF("node"),
        create_df(
            spark,
            "source bigint, target bigint, weight bigint",
            [(*edge, edge_weights[edge]) for edge in edge_weights],
        ),
        iterations=7,
    )
    assert_same_rows(
        scores_df.collect(),
        list(compute_page_rank(range(30), edge_weights, iterations=7).items()),
    )


@pytest.mark.parametrize(("narrow", "min_baskets"), [(32, 3), (3, 3), (3, 6), (3, 1)])
def test_frequent_itemsets_are_exact_for_any_basket_size(
    spark, monkeypatch, narrow, min_baskets
):
    monkeypatch.setattr(itemsets, "NARROW_BASKET", narrow)
    monkeypatch.setattr(itemsets, "MAX_HELD_BACK", 3)
    rng = Random(11)
    baskets = [
        sorted(rng.sample(range(14), size))
        for size in [14, 13, 6, 5, 5, 4, *[3, 2, 1] * 14]
    ]
    basket_items_df = create_df(
        spark,
        "basket int, item int",
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
    )
    support_counts = Counter(
        subset
        for items in baskets
        for size in (1, 2, 3)
        for subset in combinations(items, size)
    )
    actual = [
        row
        for level_df in itemsets.find_frequent_itemsets(
            basket_items_df, min_baskets, max_size=3
        )
        for row in level_df.collect()
    ]
    assert_same_rows(
        actual, [entry for entry in support_counts.items() if entry[1] >= min_baskets]
    )


def test_frequent_itemsets_avoid_pair_explosion_for_full_catalogue_basket(spark):
    items_df = spark.range(40_000)
    pair_baskets_df = items_df.selectExpr(
        "explode(array(id DIV 2, 100000 + id DIV 2)) AS basket", "id AS item"
    )
    _, pairs_df = itemsets.find_frequent_itemsets(
        pair_baskets_df.union(items_df.selectExpr("-1", "id")), 3, max_size=2
    )
    actual = [
        (key, len(list(group)))
        for key, group in groupby(
            collect_sorted_tuples(pairs_df, "items[1] - items[0]", "baskets")
        )
    ]
    assert actual == [((1, 3), 20_000)]
