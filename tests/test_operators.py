"""Check window, graph and basket operators against brute force, below and above their size thresholds."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from nextshelf.operators import components, cooccurrence, lookalikes, windows
from nextshelf.operators.asof import asof_join
from nextshelf.operators.chains import resolve_roots
from nextshelf.operators.components import connected_components
from nextshelf.operators.itemsets import frequent_itemsets
from nextshelf.operators.unowned import top_unowned_items
from nextshelf.sources.scratch import materialize
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def frame(spark):
    return lambda rows, schema: materialize(spark.createDataFrame(list(rows), schema))


@pytest.fixture
def members(frame):
    def make_basket_df(baskets):
        rows = (
            (basket, item) for basket, items in enumerate(baskets) for item in items
        )
        return frame(rows, "basket long, item long")

    return make_basket_df


@pytest.fixture(params=[False, True], ids=["small groups", "large groups"])
def large_groups(request, monkeypatch, spark):
    if request.param:
        monkeypatch.setattr(windows, "MAX_GROUP_ROWS", 10)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield request.param
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_number_rows(frame, large_groups):
    rng = Random(1)
    rows = [
        (rng.choice([1, 1, 1, 2, None]), rng.randrange(4), row_id)
        for row_id in range(300)
    ]
    rows += [(3, 0, 300), (3, 1, 301)]
    df = frame(rows, "key int, value int, id int")
    numbered = windows.number_rows(df, ["key"], [desc("value"), "id"], "position")
    assert (numbered.total, numbered.has_large_group) == (302, large_groups)
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    groups = [[row for row in sorted_rows if row[0] == key] for key in (1, 2, 3, None)]
    assert_rows_equal(
        numbered.rows,
        [(*row, position) for group in groups for position, row in enumerate(group, 1)],
    )


@pytest.mark.parametrize("count", [1, 3])
def test_top_unowned_items_for_all_ownership_combinations(frame, large_groups, count):
    # Each owner ID is a bitmask of owned items. Item 11 is not a candidate, and group 2 has no candidates.
    owners = [(owner, 1) for owner in range(2**12)] + [(-1, 2)]
    owned = [
        (owner, group, item)
        for owner, group in owners
        for item in range(12)
        if owner >> item & 1
    ]
    result_df = top_unowned_items(
        frame(owners, "owner int, peers int"),
        frame(owned, "owner int, peers int, item int"),
        frame([(1, item) for item in range(11)], "peers int, item int"),
        owner=["owner"],
        group=["peers"],
        item="item",
        order=["item"],
        count=count,
        rank="rank",
    )
    expected = []
    for owner in range(2**12):
        unowned = [item for item in range(11) if not owner >> item & 1]
        expected += [
            (owner, item, rank) for rank, item in enumerate(unowned[:count], 1)
        ]
    assert collect_sorted_rows(result_df, "owner", "item", "rank") == expected


def test_running_sum(frame, large_groups):
    rng = Random(2)
    rows = [
        (rng.choice([1, 1, 2]), ts, rng.choice([None, -2, 5])) for ts in range(-50, 50)
    ]
    df = frame(rows, "key int, at int, value int")
    result_df = windows.with_running_aggregate(
        df, "so_far", col("value"), F.sum, keys=["key"], order=["at"]
    )

    def sum_preceding(key, current_ts):
        values = [
            value
            for row_key, ts, value in rows
            if row_key == key and ts < current_ts and value is not None
        ]
        return sum(values) if values else None

    assert_rows_equal(
        result_df, [(key, ts, value, sum_preceding(key, ts)) for key, ts, value in rows]
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(frame, large_groups, forward):
    rng = Random(3)

    def make_rows(count, keys):
        timestamps = [
            datetime(1970, 1, 1) + timedelta(minutes=20 * step)
            for step in range(-20, 20)
        ]
        return [
            (rng.choice(keys), rng.choice(timestamps), row_id)
            for row_id in range(count)
        ]

    rows = make_rows(150, [1, 1, 2, 3]) + make_rows(3, [4])
    events = make_rows(40, [1, 1, 2, 4]) * 2
    input_dfs = (
        frame(side, "key int, at timestamp_ntz, id int") for side in (rows, events)
    )
    result_df = asof_join(
        *input_dfs,
        "event",
        keys=["key"],
        time="at",
        event=["at", "id"],
        forward=forward
    )

    def find_match(key, row_ts):
        key_events = [
            (ts, event_id) for event_key, ts, event_id in events if event_key == key
        ]
        candidates = [
            (ts, event_id)
            for ts, event_id in key_events
            if (ts >= row_ts if forward else ts <= row_ts)
        ]
        return (min if forward else max)(candidates)[1] if candidates else None

    assert_rows_equal(
        result_df.select("id", "event.id"),
        [(row_id, find_match(key, ts)) for key, ts, row_id in rows],
    )


@pytest.mark.parametrize("large_groups", [True], indirect=True)
def test_asof_join_splits_hot_key_with_identical_timestamps_across_partitions(
    spark, large_groups
):
    df = spark.range(8000).selectExpr("id", "1 AS key", "5 AS at")
    events_df = spark.createDataFrame([(1, 4), (1, 5), (1, 6)], "key int, at int")
    result_df = asof_join(df, events_df, "event", keys=["key"], time="at", event=["at"])
    partition_counts = collect_sorted_rows(
        result_df.groupBy(spark_partition_id(), "event.at").count()
    )
    assert {ts for _, ts, _ in partition_counts} == {5}
    assert max(count for _, _, count in partition_counts) < 4000


@pytest.mark.parametrize("task_links", [0, 100, 1000])
def test_connected_components_with_long_path_star_self_loop_and_pair(
    frame, monkeypatch, task_links
):
    monkeypatch.setattr(components, "MAX_TASK_LINKS", task_links)
    path = [(node, node + 1) for node in range(200)]
    star = [(1500, leaf) for leaf in range(1000, 1400)]
    edges = [*path, *star, (-5, -5), (2**62, -9), (-9, 2**62)]
    Random(4).shuffle(edges)
    expected_components = [range(201), [1500, *range(1000, 1400)], [-5], [-9, 2**62]]
    expected = [
        (node, min(nodes), len(nodes))
        for nodes in expected_components
        for node in nodes
    ]
    assert_rows_equal(connected_components(frame(edges, "a long, b long")), expected)


def test_resolve_roots_with_long_chains_and_cycles(frame):
    chain = {node: node + 1 for node in range(70)}
    edge_cases = {
        100: 100,
        101: 100,
        110: 111,
        111: 112,
        112: 110,
        113: 112,
        114: 113,
        120: None,
    }
    roots_df = resolve_roots(
        frame((chain | edge_cases).items(), "id long, parent long"),
        "id",
        "parent",
        "head",
    )
    assert_rows_equal(
        roots_df, [(node, 69) for node in chain] + [(node, node) for node in edge_cases]
    )


def random_baskets(seed, count=60, items=25):
    rng = Random(seed)
    baskets = [{-1, *rng.sample(range(items), rng.randrange(6))} for _ in range(count)]
    return [*baskets, set(range(items)), {2**50}]


@pytest.fixture(params=[False, True], ids=["one tile", "tiny tiles"])
def tile_sizes(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(cooccurrence, "TILE_WIDTH", 4)
        monkeypatch.setattr(cooccurrence, "CELLS_PER_STEP", 10)


def test_count_cooccurrences(members, tile_sizes):
    baskets = random_baskets(5)
    counts = Counter(pair for basket in baskets for pair in product(basket, basket))
    expected = [
        (n, a, b, counts[a, a], counts[b, b])
        for (a, b), n in counts.items()
        if a != b and n >= 2
    ]
    assert_rows_equal(
        cooccurrence.symmetrize_pairs(
            cooccurrence.count_cooccurrences(members(baskets), 2)
        ),
        expected,
    )


def test_count_cross_cooccurrences(members, tile_sizes):
    left = random_baskets(6)
    right = random_baskets(7, count=50)
    counts = Counter(
        pair
        for left_items, right_items in zip(left, right)
        for pair in product(left_items, right_items)
    )
    expected = [(*pair, count) for pair, count in counts.items()]
    assert_rows_equal(
        cooccurrence.count_cross_cooccurrences(members(left), members(right)), expected
    )


def test_frequent_itemsets(members):
    baskets = random_baskets(8, items=12) + [{20, 21, 22, 23, 24}] * 3
    support_counts = Counter(
        itemset
        for items in baskets
        for size in range(2, 13)
        for itemset in combinations(sorted(items), size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 3
    ]
    assert_rows_equal(frequent_itemsets(members(baskets), 3), expected)


@pytest.mark.parametrize("max_bucket", [256, 2])
@pytest.mark.parametrize("hashes_per_band", [5, 8])
def test_similar_owners_have_no_false_positives_and_high_recall(
    members, monkeypatch, max_bucket, hashes_per_band
):
    monkeypatch.setattr(lookalikes, "MAX_BUCKET", max_bucket)
    rng = Random(9)
    item_pools = [rng.sample(range(200), 16) for _ in range(12)]
    baskets = [
        {-1, *rng.sample(pool, rng.randint(8, 15))}
        for pool in item_pools
        for _ in range(10)
    ]
    baskets += [set(item_pools[0])] * 6
    exact_pairs = {
        (a, b, len(items_a & items_b), len(items_a & items_b) / len(items_a | items_b))
        for (a, items_a), (b, items_b) in combinations(enumerate(baskets), 2)
        if min(len(items_a), len(items_b)) >= 10
        and 5 * len(items_a & items_b) >= 3 * len(items_a | items_b)
    }
    actual = collect_sorted_rows(
        lookalikes.find_similar_owners(members(baskets), 0.6, 10, hashes_per_band)
    )
    assert set(actual) <= exact_pairs
    assert len(set(actual)) == len(actual) >= 0.98 * len(exact_pairs) > 100
