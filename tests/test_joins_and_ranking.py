import random
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aerogrid.operators import joins, ranking
from aerogrid.session import create_local_dataframe
from aerogrid.sources.parquet import sort_with_salt
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.limits import broadcasting_up_to


def create_skewed_df(spark, num_rows):
    """Create a DataFrame with key 0 in a third of the rows and a null key in a tenth of the rest."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 10 != 1, row_id % 500)
    return spark.range(num_rows, numPartitions=8).withColumn("key", key)


def get_largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def create_facts_df(spark, per_key):
    df = spark.range(300 * per_key).withColumn("key", (F.col("id") % 300).cast("int"))
    return df.withColumnRenamed("id", "fact")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, either_size, how):
    skewed_df = create_skewed_df(spark, 30_000)
    facts_df = create_facts_df(spark, per_key=2)
    joined_df = joins.Audience(skewed_df, ["key"], "id").join(facts_df, how)
    assert_same_rows(
        joined_df, collect_sorted_rows(skewed_df.join(facts_df, "key", how))
    )


def test_fan_out_and_lookup_joins_match_plain_join(spark, either_size):
    skewed_df = create_skewed_df(spark, 9000)
    facts_df = create_facts_df(spark, per_key=5)
    lookup_df = create_facts_df(spark, per_key=1)
    columns = ("id", "key", "fact")
    fan_out_df = joins.Audience(skewed_df, ["key"], "id").multiply(facts_df)
    assert collect_sorted_rows(fan_out_df, *columns) == collect_sorted_rows(
        skewed_df.join(facts_df, "key"), *columns
    )
    enriched_df = joins.lookup_join(skewed_df, lookup_df, ["key"], "id", index_rows=300)
    assert collect_sorted_rows(enriched_df, *columns) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left"), *columns
    )


def test_facts_are_joined_on_shared_key_columns(spark):
    rows = [(1, 7, "a"), (2, 7, "a"), (3, 7, "b")]
    df = create_local_dataframe(spark, rows, "id int, key int, zone string")
    audience = joins.Audience(df, ["key", "zone"], "id")
    facts_df = create_facts_df(spark, per_key=1)
    assert collect_sorted_rows(audience.wanted(facts_df), "fact") == [(7,)]
    assert collect_sorted_rows(audience.per_key(facts_df), "fact", "zone") == [
        (7, "a"),
        (7, "b"),
    ]


def test_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(500).withColumnRenamed("id", "key")
    assert (
        get_largest_partition_share(
            joins.Audience(create_skewed_df(spark, 90_000), ["key"], "id").join(
                facts_df
            )
        )
        < 0.22
    )


def test_hot_keys_on_either_side_are_distributed_when_broadcast_is_disabled(spark):
    row_id = F.col("id")
    df = spark.range(90_000).withColumn(
        "key", F.when(row_id < 30_000, 0).otherwise(row_id)
    )
    facts_df = spark.range(180_000, numPartitions=64).select(
        F.when(row_id % 3 == 1, 30_000).otherwise(row_id % 90_000).alias("key")
    )
    with broadcasting_up_to(spark, "-1"):
        audience, salted_facts_df = joins.Audience(df, ["key"], "id").in_lanes(facts_df)
        joined_df = audience.multiply(salted_facts_df)
        assert collect_sorted_rows(joined_df, "id", "key") == collect_sorted_rows(
            df.join(facts_df, "key"), "id", "key"
        )
        assert get_largest_partition_share(joined_df.filter("key = 30000")) < 0.5
        assert get_largest_partition_share(joined_df) < 0.25


def test_repartition_evenly_distributes_identical_rows(spark):
    duplicates_df = spark.range(64_000, numPartitions=64).select(F.lit(0).alias("key"))
    assert (
        get_largest_partition_share(joins.repartition_evenly(duplicates_df, ["key"]))
        < 0.25
    )


def test_salted_sort_splits_hot_key_across_partitions(spark):
    skewed_df = create_skewed_df(spark, 600_000).dropna()
    sorted_df = sort_with_salt(skewed_df, ["key"]).checkpoint()
    keys = sorted_df.toArrow()["key"].to_pylist()
    assert keys == sorted(keys)
    assert get_largest_partition_share(sorted_df) < 0.3


@pytest.mark.parametrize("limit", ["1024", "1024b", "1k", "1KB"])
def test_only_tables_within_threshold_are_broadcast(spark, limit):
    with broadcasting_up_to(spark, limit):
        for num_rows, strategy in ((128, "BroadcastHashJoin"), (129, "SortMergeJoin")):
            joined_df = spark.range(99).join(
                joins.hint_by_size(spark.range(num_rows)), "id"
            )
            assert strategy in get_physical_plan(joined_df)


def test_large_audience_broadcasts_only_its_bitmap(spark):
    def get_broadcast_columns(result_df):
        exchanges = re.findall(
            r"\) BroadcastExchange\nInput.*", get_physical_plan(result_df)
        )
        return [re.findall(r"(\w+)#", exchange) for exchange in exchanges]

    df = spark.range(129).withColumn("key", F.col("id"))
    facts_df = create_facts_df(spark, per_key=1)
    with broadcasting_up_to(spark, "1k"):
        audience = joins.Audience(df, ["key"], "id")
        for operation in (audience.wanted, audience.per_key):
            assert get_broadcast_columns(operation(facts_df)) == [["_word", "_bits"]]
        for operation in (audience.join, audience.multiply):
            assert "Broadcast" not in get_physical_plan(operation(facts_df))
        assert "Broadcast" not in get_physical_plan(
            joins.lookup_join(df, facts_df, ["key"], "id", index_rows=300)
        )


@pytest.mark.parametrize(
    "limit, most_kept", [("-1", 20_000), ("16", 20_000), ("1k", 2000)]
)
def test_bitmap_prefilter_keeps_each_match_once_with_bounded_false_positives(
    spark, limit, most_kept
):
    df = spark.range(20_000).withColumnRenamed("id", "key")
    keys_df = df.filter("key % 100 = 0").select(F.col("key").cast("int"))
    with broadcasting_up_to(spark, limit):
        candidate_rows = collect_sorted_rows(
            joins.bitmap_prefilter(df, keys_df.union(keys_df), ["key"])
        )
        pruned_rows = collect_sorted_rows(
            joins.bitmap_prefilter(df, keys_df, ["key"], inverse=True)
        )
    assert sorted(candidate_rows + pruned_rows) == collect_sorted_rows(df)
    assert set(collect_sorted_rows(keys_df)) <= set(candidate_rows)
    assert len(candidate_rows) == len(set(candidate_rows)) <= most_kept


@pytest.mark.parametrize("size", [0, 1, 200_000])
def test_ids_are_consecutive_and_in_key_order(spark, size):
    df = spark.range(size).select(F.xxhash64("id").alias("key"))
    ids = [
        row_id
        for _, row_id in collect_sorted_rows(ranking.assign_ids(df, "key", start=41))
    ]
    assert ids == list(range(41, 41 + size))


def test_duplicate_rows_get_distinct_row_numbers(spark, either_size):
    rng = random.Random(1)
    rows = [(rng.choice("aab"), rng.randrange(5), rng.randrange(3)) for _ in range(300)]
    expected = [
        (*row, position)
        for key in "ab"
        for position, row in enumerate(sorted(row for row in rows if row[0] == key), 1)
    ]
    df = create_local_dataframe(spark, rows, "key string, major int, minor int")
    assert_same_rows(
        ranking.add_position_per_key(df, ["key"], "major", "minor"), expected
    )


def test_weighted_summary_matches_summary_of_expanded_samples(spark):
    rng = random.Random(2)
    samplers = (lambda: rng.uniform(-5, 5), lambda: rng.uniform(100, 101), lambda: 1.0)
    rows = [
        (rng.randrange(150), rng.choice(samplers)(), rng.choice([1, 1, 2, 7]))
        for _ in range(600)
    ]
    samples_by_key = defaultdict(list)
    for key, value, weight in rows:
        samples_by_key[key] += [value] * weight
    expected = [
        (
            key,
            len(samples),
            statistics.fmean(samples),
            statistics.median(samples),
            max(samples),
        )
        for key, samples in samples_by_key.items()
    ]
    df = create_local_dataframe(spark, rows, "key int, value double, weight int")
    assert_same_rows(
        ranking.compute_weighted_summary(df, ["key"], "value", "weight"), expected
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_downstream_join_is_not_pushed_below_bitmap_prefilter(spark, how):
    df = spark.range(1000)
    keys_df = spark.range(0, 1000, 7)
    joined_df = joins.bitmap_prefilter(df, keys_df, ["id"]).join(
        keys_df.hint("merge"), "id", how
    )
    plan_tree = get_physical_plan(joined_df).partition("\n\n")[0]
    assert plan_tree.index("SortMergeJoin") < plan_tree.index("BroadcastHashJoin")
