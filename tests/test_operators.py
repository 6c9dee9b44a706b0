"""Tests for the generic operators against brute-force references, on both the default and skew-handling paths."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordersift.operators.components import connected_components
from ordersift.operators.joins import (
    GROUP_ROWS,
    bucket_mates,
    lookup_join,
    with_group_aggregates,
)
from ordersift.operators.ordering import OrderedGroups, exact_median, weighted_mode
from ordersift.operators.scratch import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    scratch_scope,
    materialize,
)
from ordersift.operators.typos import typo_keys
from ordersift.session import using_settings
from tests.builders import make_df, values
from tests.compare import assert_same_rows


@pytest.fixture
def uncoalesced(spark):
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def get_largest_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_scratch_tables_report_size_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        materialized = materialize(
            make_df(spark, "text string", [("x" * 1000,), (None,)])
        )
        file = Path(urlparse(materialized.rows.inputFiles()[0]).path)
        assert (materialized.count, materialized.size_bytes, file.exists()) == (
            2,
            1016,
            True,
        )
    assert not file.parent.exists() and file.parent.parent.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(cluster_session)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_native_join(spark, at_any_scale, how):
    keys = ["hot"] * 60 + ["unmatched"] * 20 + [None] * 20 + list("abc")
    df = make_df(
        spark, "key string, n int", [(key, n % 2) for n, key in enumerate(keys)]
    )
    lookup_df = make_df(
        spark, "key string, found int", [("hot", 1), ("a", 2), ("z", 3), (None, 4)]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_lookup_join_distributes_hot_key_duplicates_across_partitions(
    spark, at_scale, uncoalesced
):
    duplicates_df = materialize(
        spark.range(3200, numPartitions=32).select(F.lit("hot").alias("key"))
    ).rows
    assert (
        get_largest_partition_share(
            lookup_join(
                duplicates_df,
                make_df(spark, "key string, found int", [("hot", 1)]),
                "key",
            )
        )
        <= 0.5
    )


def test_bucket_self_join_finds_all_pairs_across_blocks(spark):
    buckets = {"large": range(23), "overlapping": range(20, 25), "single": [99]}
    members_df = make_df(
        spark,
        "bucket string, n int",
        [(name, n) for name, numbers in buckets.items() for n in numbers],
    )
    expected = sorted(
        pair for numbers in buckets.values() for pair in combinations(numbers, 2)
    )
    assert values(bucket_mates(members_df, "bucket", "n", block_size=4)) == expected


def test_ordered_groups_match_window_functions(spark, at_any_scale):
    rng = random.Random(3)
    keys = ["hot"] * 300 + [None] * 100 + ["a", "b", "b"]
    # Filtering out the long run of zeros leaves entire slices empty.
    rows = [
        (key, position, 0 if 50 < position < 220 else rng.randrange(3))
        for position, key in enumerate(keys)
    ]
    df = make_df(spark, "key string, place int, n int", rng.sample(rows, len(rows)))
    n = F.col("n")
    groups = (
        OrderedGroups.of(df, ["key"], ["place"])
        .with_previous("before", n)
        .filter(n > 0)
    )
    groups = (
        groups.with_next("after", n)
        .with_running_total("through", n)
        .with_total("total", n)
    )

    window = Window.partitionBy("key").orderBy("place")
    expected_df = df.withColumn("before", F.lag(n).over(window)).filter(n > 0)
    totals = {
        "through": F.sum(n).over(window),
        "total": F.sum(n).over(Window.partitionBy("key")),
    }
    expected_df = expected_df.withColumns({"after": F.lead(n).over(window), **totals})
    assert_same_rows(
        groups.rows.select(expected_df.columns).collect(), expected_df.collect()
    )


def test_large_group_is_ranked_across_multiple_partitions(spark, at_scale, uncoalesced):
    ranked_df = (
        OrderedGroups.of(spark.range(1, 4001), [], ["id"])
        .with_running_total("rank", F.lit(1))
        .rows
    )
    assert ranked_df.filter("id = rank").count() == 4000
    assert get_largest_partition_share(ranked_df) < 0.5


def test_slices_match_window_ordering_for_nulls_and_special_floats(spark, at_scale):
    numbers = [None, float("nan"), float("inf"), float("-inf"), 0.0, -0.0, 1.5]
    df = make_df(spark, "x double, id int", [(numbers[n % 7], n) for n in range(1400)])
    with using_settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        actual_df = (
            OrderedGroups.of(df, [], ["x", "id"])
            .with_running_total("rank", F.lit(1))
            .rows
        )
    expected_df = df.withColumn("rank", F.row_number().over(Window.orderBy("x", "id")))
    assert values(actual_df, "id", "rank") == values(expected_df, "id", "rank")


def test_exact_median(spark, at_any_scale):
    rng = random.Random(4)
    groups = {
        size: [float(rng.randrange(1, 30)) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 6, 200, 201)
    }
    groups[0] = [1.5e308, 1.7e308]
    df = make_df(
        spark,
        "key int, x double",
        [(key, x) for key, numbers in groups.items() for x in numbers],
    )
    expected = {key: statistics.median(numbers) for key, numbers in groups.items()} | {
        0: 1.6e308
    }
    assert dict(exact_median(df, ["key"], "x").collect()) == expected


def test_weighted_mode_breaks_ties_by_code_point_and_ignores_nulls(spark):
    df = make_df(
        spark, "text string, weight int", [(None, 9), ("b", 2), ("Z", 2), ("A", 1)]
    )
    assert df.agg(weighted_mode("text", "weight")).first()[0] == "Z"


def test_connected_components_handles_long_chains_and_stars(spark):
    nodes = random.Random(5).sample(range(10_000), 1200)
    chain = nodes[:1000]
    star = nodes[1000:1195]
    clique = nodes[1195:]
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star),
        *combinations(clique, 2),
        (-1, -1),
    ]
    components = defaultdict(list)
    for node, component_id in connected_components(
        make_df(spark, "a int, b int", edges)
    ).collect():
        components[component_id].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, clique))
    )
    assert all(component_id in members for component_id, members in components.items())


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def test_typo_keys_match_exactly_the_pairs_at_edit_distance_one(spark, at_any_scale):
    texts = {
        "".join(chars)
        for length in range(6)
        for chars in product("a🎁 ", repeat=length)
    }
    long_text = "".join(random.Random(6).choices("abé", k=900))
    for pos in (0, 29, 30, 31, 450, 899):
        texts |= {
            long_text,
            long_text[:pos] + long_text[pos + 1 :],
            f"{long_text[:pos]}x{long_text[pos:]}",
            f"{long_text[:pos]}x{long_text[pos + 1 :]}",
        }
    df = make_df(spark, "text string", [(text,) for text in texts]).withColumn(
        "id", F.col("text")
    )
    pairs_df = bucket_mates(typo_keys(df, "id", "text"), "typo_key", "id").distinct()
    assert values(pairs_df) == [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]


def test_group_aggregates_are_joined_to_all_rows_of_qualifying_groups(
    spark, at_any_scale
):
    df = make_df(
        spark,
        "key string, n int",
        [*(("hot", n) for n in range(20)), ("two", 5), ("two", 5), ("one", 1)],
    )
    actual_df = with_group_aggregates(
        df, "key", F.sum("n").alias("total"), having=F.col(GROUP_ROWS) > 1
    )
    assert values(actual_df) == [
        *(("hot", n, 190) for n in range(20)),
        *[("two", 5, 10)] * 2,
    ]
