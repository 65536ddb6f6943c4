"""Tests for generic operators against brute-force results, covering ties, nulls and hot keys."""

import random
import re
from collections import Counter
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystar.operators import ranking, reshape, similarity
from tallystar.operators.clustering import refine_clusters
from tallystar.operators.components import connected_components
from tallystar.operators.lookup import Lookup
from tallystar.storage.scratch import materialize
from tests import brute_force
from tests.compare import assert_same_rows, physical_plan


@pytest.fixture
def skewed(spark):
    """Return a 32-partition DataFrame where a third of the keys are 7 and a sixth are null."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 500)
    return spark.range(48_000, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def names(spark):
    return spark.range(400).select(F.col("id").alias("key"), F.hex("id").alias("name"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(no_broadcasts, skewed, names, how):
    salted_df = Lookup(names, ["key"]).join_to(skewed, how)
    assert "lookup_salt" in physical_plan(salted_df)
    assert Counter(salted_df.collect()) == Counter(
        skewed.join(names, "key", how).collect()
    )


def test_salted_lookup_distributes_hot_and_null_keys(
    configure, no_broadcasts, skewed, names
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = Lookup(names, ["key"]).join_to(skewed, "left")
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 48_000 / 4


def test_hot_key_threshold_depends_on_shuffle_partitions(
    configure, no_broadcasts, spark, names
):
    df = spark.range(200_000).select(
        F.when(F.col("id") % 200 > 0, F.col("id")).otherwise(7)
    )
    key_hash = str(spark.range(7, 8).select(F.xxhash64("id")).first()[0])
    for num_partitions, is_salted in [(8, False), (2000, True)]:
        configure("spark.sql.shuffle.partitions", num_partitions)
        plan = physical_plan(Lookup(names, ["key"]).join_to(df.toDF("key")))
        assert (key_hash in plan) == is_salted


def test_lookup_with_precomputed_counts_distributes_hot_keys(
    configure, no_broadcasts, skewed
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    counts_df = materialize(skewed.groupBy("key").count())
    joined_df = Lookup(counts_df, ["key"], partners="count").join_to(skewed, "left")
    rows_per_task = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 48_000 and max(rows_per_task) < 48_000 / 4


def test_lookup_respects_broadcast_threshold(configure, skewed, names):
    lookup_df = materialize(names)
    assert "BroadcastHashJoin" in physical_plan(
        Lookup(lookup_df, ["key"]).join_to(skewed)
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "100")
    assert "Broadcast" not in physical_plan(Lookup(lookup_df, ["key"]).join_to(skewed))


def test_running_totals_match_sequential_sum(spark):
    rng = random.Random(0)
    rows = [(n % 2, n, Decimal(rng.randint(-5000, 90_000)) / 100) for n in range(2000)]
    df = spark.createDataFrame(rows, "grp int, id int, value decimal(18,4)")
    value = F.col("value")
    totals_df = ranking.with_running_totals(
        df, ["grp"], ranking.magnitude_bucket(value), [value, "id"], {"sum": value}
    )

    expected = []
    for group in (0, 1):
        group_rows = sorted((value, n) for g, n, value in rows if g == group)
        running_total = 0
        group_total = sum(value for value, _ in group_rows)
        for amount, n in group_rows:
            expected.append((n, running_total, group_total))
            running_total += amount
    assert_same_rows(
        totals_df.select("id", "sum_before", "sum_overall").collect(), expected
    )


@given(
    st.lists(st.integers(-3, 6) | st.integers(-(10**9), 10**9), min_size=1, max_size=60)
)
def test_quantile_is_based_on_count_of_strictly_smaller_values(spark, values):
    df = spark.createDataFrame([(0, value) for value in values], "grp int, value long")
    bounds = ranking.compute_quantile_boundaries(
        df, ["grp"], {"limits": F.col("value")}, bands=5
    )
    quantile = ranking.assign_quantile(F.col("value"), F.col("limits"), bands=5)
    expected = [
        (v, 1 + 5 * sum(other < v for other in values) // len(values)) for v in values
    ]
    assert_same_rows(
        df.join(bounds, "grp").select("value", quantile).collect(), expected
    )


def test_top_k_per_group_applies_limit_before_shuffle(skewed):
    plan = physical_plan(
        ranking.top_k_per_group(skewed.withColumn("n", F.rand(1)), ["key"], 3, "n")
    )
    assert "row_number(), 3, Partial" in plan


def test_gaps_are_filled_within_each_group_only(spark):
    series_df = spark.createDataFrame(
        [("a", 1, 5), ("a", 4, 7), ("b", 9, 1)], ["g", "t", "v"]
    )
    filled = reshape.fill_gaps(series_df, ["g"], "t", "v").collect()
    assert_same_rows(
        filled, [("a", 1, 5), ("a", 2, 0), ("a", 3, 0), ("a", 4, 7), ("b", 9, 1)]
    )


def test_combine_single_rows_returns_nulls_for_empty_side(spark):
    combined_df = reshape.combine_single_rows(
        spark.range(5, 6).toDF("a"), spark.range(0).toDF("b")
    )
    assert combined_df.collect() == [(5, None)]


@pytest.mark.parametrize("task_edges", [0, 400])
def test_connected_components_on_chain_hub_and_random_edges(spark, task_edges):
    rng = random.Random(1)
    chain_edges = [(n, n + 1) for n in range(1500)]
    hub_edges = [(-(2**63), 2**63 - 1 - n) for n in range(1500)]
    random_edges = [
        (rng.randrange(5000, 6000), rng.randrange(6000, 7000)) for _ in range(900)
    ]
    edges = chain_edges + hub_edges + random_edges + random_edges[:50] + [(3, 3)]
    edges_df = spark.createDataFrame(edges, "node long, neighbour long")
    labels = connected_components(edges_df, task_edges)
    node_labels = labels.table.select("node", "component").collect()

    assert brute_force.group_by_label(node_labels) == brute_force.components(edges)
    assert len(node_labels) == len({node for edge in edges for node in edge})


# Every string of up to four letters from an alphabet with one-, two- and four-byte characters.
WORDS = [
    "".join(letters) for n in range(5) for letters in product("aé\U0001f30d", repeat=n)
]
WORDS += ["kitten", "sitten", "sitting", "iktten", "tten", "kitt"]
WORDS += ["x" * 300, "x" * 150 + "y" + "x" * 150]


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    words_df = spark.createDataFrame([(word,) for word in WORDS], "a string")
    matches_df = similarity.join_within_edit_distance(
        words_df, "a", words_df.toDF("b"), "b", limit
    )
    distances = (
        (a, b, brute_force.edit_distance(a, b)) for a, b in product(WORDS, WORDS)
    )
    assert_same_rows(
        matches_df.collect(), [pair for pair in distances if pair[2] <= limit]
    )


def test_one_edit_join_matches_brute_force_within_join_key(spark):
    left_df = spark.createDataFrame([(1, word) for word in WORDS], "key int, a string")
    right_df = spark.createDataFrame(list(product((1, 2), WORDS)), "key int, b string")
    matches_df = similarity.join_within_one_edit(left_df, "a", right_df, "b", ["key"])
    expected_pairs = [
        (a, b) for a, b in product(WORDS, WORDS) if brute_force.within_one_edit(a, b)
    ]
    assert_same_rows(
        matches_df.collect(), [(1, a, b, int(a != b)) for a, b in expected_pairs]
    )
    exchanges = re.findall(r"Exchange\nInput.*", physical_plan(matches_df))
    signature_exchanges = [e for e in exchanges if "signature" in e]
    assert signature_exchanges and not any(
        re.search(r"\b[ab]#", e) for e in signature_exchanges
    )


def test_one_edit_join_does_not_broadcast_signatures_of_materialized_input(spark):
    df = materialize(
        spark.createDataFrame([(1, word) for word in WORDS], "key int, a string")
    )
    matches_df = similarity.join_within_one_edit(
        df, "a", df.toDF("key", "b"), "b", ["key"]
    )
    joins = re.findall(
        r"(\w+Join).*\nLeft keys \[1\]: \[signature", physical_plan(matches_df)
    )
    assert joins == ["SortMergeJoin"]


def test_clustering_recovers_from_empty_initial_clusters(spark):
    rng = random.Random(2)
    blobs = [
        (b, 10.0 * b + rng.random(), rng.random()) for b in range(3) for _ in range(30)
    ]
    points_df = materialize(
        spark.createDataFrame(blobs, "blob int, x double, y double")
    )
    cluster = refine_clusters(points_df, ["x", "y"], start=F.lit(0), k=3)
    pairs = points_df.select("blob", cluster).distinct().collect()
    assert (
        sorted(blob for blob, _ in pairs)
        == sorted(label for _, label in pairs)
        == [0, 1, 2]
    )


def test_clustering_raises_when_not_converged(spark):
    points_df = spark.range(100).select(F.col("id").cast("double").alias("x"))
    with pytest.raises(RuntimeError, match="not settled"):
        refine_clusters(
            points_df, ["x"], (F.col("x") > 0).cast("int"), k=2, max_steps=1
        )
