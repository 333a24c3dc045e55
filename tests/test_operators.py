"""Test the generic operators against plain Python implementations, using synthetic data skewed towards one key."""

from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations, groupby, pairwise
from random import Random

import pytest

from dishledger.functions.times import epoch_micros
from dishledger.operators.components import connected_components
from dishledger.operators.history import (
    OPEN_END,
    as_of_join,
    backdate_first_versions,
    build_history,
    history_changes,
)
from dishledger.operators.keys import hash_key_expr, assign_surrogate_keys
from dishledger.operators.merge import (
    get_rows_to_insert,
    latest_per_key,
    filter_newer_rows,
    upsert,
    compute_upsert_changes,
)
from dishledger.operators.pairs import frequent_pairs
from dishledger.operators.pruning import (
    build_pruning_predicate,
    build_day_pruning_predicate,
)
from dishledger.operators.timeline import (
    Timeline,
    find_change_points,
    with_running_aggregate,
)
from tests.compare import collect_sorted_rows
from tests.samples import at, make_df

VERSIONS_SCHEMA = "key string, active_from timestamp_ntz, name string"


def test_latest_per_key_excludes_exempt_rows_from_deduplication(spark):
    df = make_df(
        spark,
        "key string, seq int, value int",
        [("a", 1, 1), ("a", 2, 2), ("a", 2, 2), ("a", 3, -1), ("a", 4, -1)],
    )
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["seq"]), "seq") == [(4,)]
    assert collect_sorted_rows(
        latest_per_key(df, ["key"], ["seq"], exempt="value < 0"), "seq"
    ) == [(2,), (3,), (4,)]


def test_upsert_on_composite_key_updates_only_listed_columns(spark):
    schema = "a int, b int, seq int, name string, note string"
    target_df = make_df(
        spark,
        schema,
        [(1, 1, 1, "x", "kept"), (1, 2, 1, None, "kept"), (1, 3, 1, "x", "kept")],
    )
    batch_df = make_df(
        spark,
        schema,
        [
            (1, 1, 3, None, "new"),
            (1, 1, 2, "x", "new"),
            (1, 2, 2, None, "new"),
            (2, 1, 2, "y", "new"),
        ],
    )
    assert collect_sorted_rows(
        compute_upsert_changes(
            target_df, batch_df, ["a", "b"], ["seq"], ["seq", "name"]
        )
    ) == [
        (1, 1, 3, None, "kept", "updated"),
        (1, 2, 2, None, "kept", "unchanged"),
        (2, 1, 2, "y", "new", "inserted"),
    ]


def test_insert_keeps_first_row_per_new_key_and_newer_filter_drops_stale_rows(spark):
    target_df = make_df(spark, "key string, seq int", [("a", 2)])
    batch_df = make_df(
        spark, "key string, seq int", [("a", 1), ("a", 2), ("a", 3), ("b", 5), ("b", 4)]
    )
    assert collect_sorted_rows(
        get_rows_to_insert(target_df, batch_df, ["key"], ["seq"])
    ) == [("b", 4)]
    assert collect_sorted_rows(
        filter_newer_rows(target_df, batch_df, ["key"], ["seq"])
    ) == [("a", 3), ("b", 4), ("b", 5)]


def generate_skewed_sequence():
    rng = Random(2)
    return sorted(
        (rng.choice("aaaabc"), seq, rng.choice([None, 1, 1, 2]))
        for seq in rng.sample(range(-200, 400), 300)
    )


@pytest.mark.parametrize("width", [1, 7, 25, 10_000])
def test_change_points_are_independent_of_bucket_width(spark, width):
    rows, expected = generate_skewed_sequence(), []
    for key, key_rows in groupby(rows, lambda row: row[0]):
        starts = [next(run)[1] for _, run in groupby(key_rows, lambda row: row[2])]
        expected += [
            (key, *triple)
            for triple in zip(starts, [None, *starts], [*starts[1:], None])
        ]
    timeline = Timeline.by_id(["key"], "seq", width)
    changes_df = find_change_points(
        make_df(spark, "key string, seq int, value int", rows),
        timeline,
        ["value"],
        ["seq"],
    )
    assert (
        collect_sorted_rows(changes_df, "key", "seq", "previous.seq", "following.seq")
        == expected
    )


@pytest.mark.parametrize("width", [1, 25, 10_000])
def test_running_aggregates_are_independent_of_bucket_width(spark, width):
    rows, expected = generate_skewed_sequence(), []
    for _, group in groupby(rows, lambda row: row[0]):
        key_rows = list(group)
        sums = accumulate(value or 0 for *_, value in key_rows)
        maxima = [
            max(filter(None, (value for *_, value in key_rows[:index])), default=None)
            for index in range(len(key_rows))
        ]
        expected += [
            (*row, running_sum or None, prior_max)
            for row, running_sum, prior_max in zip(key_rows, sums, maxima)
        ]
    timeline = Timeline.by_id(["key"], "seq", width)
    summed_df = with_running_aggregate(
        make_df(spark, "key string, seq int, value int", rows),
        timeline,
        "so_far",
        "sum",
        "value",
    )
    assert (
        collect_sorted_rows(
            with_running_aggregate(
                summed_df, timeline, "peak", "max", "value", include_current=False
            )
        )
        == expected
    )


def test_incremental_history_matches_full_build_and_is_idempotent(spark):
    start = at("2024-01-01")
    rows = [
        (key, start + timedelta(minutes=seq * 7), value and str(value))
        for key, seq, value in generate_skewed_sequence()
    ]
    earlier_df, later_df = (
        make_df(
            spark,
            VERSIONS_SCHEMA,
            [row for row in rows if (row[1] > start) == is_later],
        )
        for is_later in (False, True)
    )
    stored_df = make_df(
        spark,
        f"{VERSIONS_SCHEMA}, active_to timestamp_ntz",
        collect_sorted_rows(build_history(earlier_df, ["key"], ["name"])),
    )
    merged_rows = collect_sorted_rows(
        upsert(
            stored_df,
            history_changes(stored_df, later_df, ["key"], ["name"]),
            ["key", "active_from"],
        )
    )

    assert merged_rows == collect_sorted_rows(
        build_history(make_df(spark, VERSIONS_SCHEMA, rows), ["key"], ["name"])
    )
    for row, next_row in pairwise(merged_rows):
        assert row[3] == (
            next_row[1] - timedelta(microseconds=1)
            if row[0] == next_row[0]
            else OPEN_END
        )
    full_history_df = make_df(
        spark, f"{VERSIONS_SCHEMA}, active_to timestamp_ntz", merged_rows
    )
    assert history_changes(
        full_history_df, make_df(spark, VERSIONS_SCHEMA, rows), ["key"], ["name"]
    ).isEmpty()


def test_as_of_join_treats_active_from_as_inclusive(spark):
    history_df = make_df(
        spark,
        VERSIONS_SCHEMA,
        [("a", at("2024-01-01"), "old"), ("a", at("2024-02-01"), "new")],
    )
    timestamps = [
        "2023-12-31",
        "2024-01-01",
        "2024-01-31 23:59:59.999999",
        "2024-02-01",
        "2030-01-01",
    ]
    events = [
        *(("a", at(ts)) for ts in timestamps),
        ("a", None),
        ("b", at("2024-03-01")),
        (None, at("2024-03-01")),
    ]
    events_df = make_df(
        spark,
        "id int, key string, ts timestamp_ntz",
        [(index, *event) for index, event in enumerate(events)],
    )

    def get_matched_names(versions_df):
        return [
            name
            for _, name in collect_sorted_rows(
                as_of_join(events_df, versions_df, ["key"], "ts", "found", ["name"]),
                "id",
                "found.name",
            )
        ]

    assert get_matched_names(history_df) == [
        None,
        "old",
        "old",
        "new",
        "new",
        None,
        None,
        None,
    ]
    assert get_matched_names(backdate_first_versions(history_df, ["key"])) == [
        "old",
        "old",
        "old",
        "new",
        "new",
        None,
        None,
        None,
    ]


def test_hash_keys_do_not_collide_on_ambiguous_concatenation(spark):
    keys_df = make_df(
        spark,
        "a string, b string",
        [("ab", "c"), ("a", "bc"), ("", "abc"), ("a1:", "b"), ("a", "1:b")],
    )
    assert keys_df.selectExpr(hash_key_expr("a", "b")).distinct().count() == 5


def test_new_natural_keys_get_unused_surrogate_keys(spark):
    existing_df = make_df(spark, "key bigint, id bigint", [(1, 40), (2, 7)])
    ids_by_key = dict(
        collect_sorted_rows(
            assign_surrogate_keys(
                existing_df, spark.range(500).toDF("key"), ["key"], "id"
            )
        )
    )
    assert set(ids_by_key) == set(range(500)) - {1, 2}
    assert len(set(ids_by_key.values())) == 498 and min(ids_by_key.values()) > 40


def test_pruning_predicate_lists_lowest_values_and_uses_range_for_rest(spark):
    batch_df = make_df(spark, "id bigint", [(3,), (3,), (None,), (40,), (95,), (98,)])
    assert collect_sorted_rows(
        spark.range(100).filter(build_pruning_predicate(batch_df, "id", named=2))
    ) == [(3,), (40,), *zip(range(95, 100))]
    assert build_pruning_predicate(batch_df.limit(0), "id") == "false"
    days_df = make_df(
        spark, "day date", [(at(day).date(),) for day in ("2024-01-02", "2024-01-05")]
    )
    timestamps = [
        at(ts)
        for ts in (
            "2024-01-01 23:59",
            "2024-01-02",
            "2024-01-02 23:59",
            "2024-01-03",
            "2024-01-09",
        )
    ]
    pruned_df = make_df(spark, "ts timestamp_ntz", zip(timestamps)).filter(
        build_day_pruning_predicate(days_df, "day", epoch_micros("ts"), 1)
    )
    assert collect_sorted_rows(pruned_df) == [
        (timestamps[1],),
        (timestamps[2],),
        (timestamps[4],),
    ]


def test_connected_components_handles_long_chains_hubs_and_random_edges(spark):
    rng = Random(3)
    nodes = rng.sample(range(900), 900)
    edges = [*pairwise(nodes[:300]), *((nodes[300], spoke) for spoke in nodes[300:500])]
    edges += [tuple(rng.choices(nodes[500:], k=2)) for _ in range(230)]
    component = {node: {node} for node in nodes}
    for a, b in edges:
        component.update(
            dict.fromkeys(component[a] | component[b], component[a] | component[b])
        )
    expected = sorted(
        (node, min(members))
        for node, members in component.items()
        if node != min(members)
    )
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, "node int, other int", edges))
        )
        == expected
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_pair_counts_are_exact_with_large_baskets(spark, min_baskets):
    rng = Random(4)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 30, 30, 12, 9, 5, *[1, 2, 3, 4] * 15]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    expected = sorted(
        (a, b, item_counts[a], item_counts[b], count)
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )
    baskets_df = make_df(
        spark,
        "basket int, item int",
        [
            (basket_id, item)
            for basket_id, basket in enumerate(baskets)
            for item in basket
        ],
    )
    assert (
        collect_sorted_rows(frequent_pairs(baskets_df, min_baskets, block_size=4))
        == expected
    )


def test_oversized_basket_is_counted_without_pair_explosion(spark):
    large_basket_df = spark.range(200_000).selectExpr("0 AS basket", "int(id) AS item")
    small_baskets_df = make_df(
        spark, "basket int, item int", [(1, 5), (1, 6), (2, 5), (2, 6), (3, 6), (3, 7)]
    )
    assert collect_sorted_rows(
        frequent_pairs(large_basket_df.union(small_baskets_df), 3)
    ) == [(5, 6, 3, 4, 3)]
