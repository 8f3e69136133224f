"""Test the physical plan properties that determine job performance at scale."""

import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators import skew
from gustline.plans import gold, silver
from gustline.queries import inputs, steps
from gustline.scratch import materialize
from tests.odd_fleet import HOT_TURBINE_ID
from tests.rows import make_df, values


def _get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the hash partitioning columns of each shuffle."""
    matches = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in matches]


def _keys(**counts: int) -> DataFrame:
    rows = [
        (None if key == "null" else key, n)
        for key in counts
        for n in range(counts[key])
    ]
    return make_df("key string, n int", rows)


def _count_by_key_and_form(df: DataFrame) -> list[tuple]:
    def tag_branch(branch: str) -> skew.Transform:
        return lambda branch_df: branch_df.withColumn("form", F.lit(branch))

    routed_df = skew.route_by_skew(df, "key", tag_branch("ordinary"), tag_branch("hot"))
    return values(routed_df.groupBy("key", "form").count(), "key", "form", "count")


def test_raw_to_anomalies_plan_has_one_shuffle_and_no_joins(spark, odd_archive):
    plan = _get_executed_plan(
        inputs.read_valid(spark, str(odd_archive), then=gold.anomalies)
    )
    assert _get_shuffle_keys(plan) == [["turbine_id"]]
    assert "Join" not in plan and "Python" not in plan


def test_hot_key_is_excluded_from_shuffle_by_turbine(spark, flooded_archive):
    plan = _get_executed_plan(
        inputs.read_valid(spark, str(flooded_archive), then=gold.flagged_series)
    )
    assert _get_shuffle_keys(plan).count(["turbine_id"]) == 1
    assert len(re.findall(r"FileScan parquet \[source_file", plan)) == 1
    assert re.search(rf"Filter .*NOT .*{HOT_TURBINE_ID}", plan)


def test_read_valid_scans_once_each_for_hot_and_ordinary_keys(spark, flooded_archive):
    plan = _get_executed_plan(inputs.read_valid(spark, str(flooded_archive)))
    assert plan.count("FileScan") == 2
    assert _get_shuffle_keys(plan) == [["turbine_id"], ["turbine_id", "timestamp"]]
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_partial_deduplication_runs_before_shuffle(spark, odd_archive):
    plan = _get_executed_plan(steps.deduplicate_samples(spark, str(odd_archive)))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_expected_grid_prunes_unused_columns(spark, odd_archive):
    plan = _get_executed_plan(steps.expected_grid(spark, str(odd_archive)))
    assert (
        "ReadSchema: struct<data_group:string,turbine_id:string,timestamp:timestamp>"
        in plan
    )


def test_standardize_does_not_shuffle(spark, odd_archive):
    assert "Exchange" not in _get_executed_plan(
        silver.standardize(inputs.read_bronze_rows(spark, str(odd_archive)))
    )


def test_rows_are_routed_by_key_row_count(set_conf):
    set_conf(skew.MAX_KEY_ROWS, 3)
    assert _count_by_key_and_form(_keys(null=4, a=3, b=5)) == [
        (None, "hot", 4),
        ("a", "ordinary", 3),
        ("b", "hot", 5),
    ]
    assert _count_by_key_and_form(_keys(null=1, b=5)) == [
        (None, "ordinary", 1),
        ("b", "hot", 5),
    ]


def test_ordinary_key_routing_is_unchanged_with_too_many_hot_keys_to_list(
    spark, set_conf
):
    set_conf(skew.MAX_KEY_ROWS, 1)
    key = F.expr("CASE WHEN id < 2 THEN NULL WHEN id < 2400 THEN id DIV 2 ELSE id END")
    df = spark.range(3000).withColumn("key", key)
    assert Counter(row[1:] for row in _count_by_key_and_form(df)) == {
        ("hot", 2): 1200,
        ("ordinary", 1): 600,
    }

    def with_group_size(branch_df: DataFrame) -> DataFrame:
        return skew.with_group_values(branch_df, "key", ["key"], size=F.count("*"))

    routed_df = skew.apply_colocated(df, "key", with_group_size)
    assert _get_shuffle_keys(_get_executed_plan(routed_df)) == [["key"]]
    assert Counter(values(routed_df, "size")) == {2: 2400, 1: 600}
    assert skew.join_lookup(df, spark.range(2500).toDF("key"), "key").count() == 2498


def test_key_larger_than_average_partition_is_hot_even_below_row_limit(spark):
    key = F.expr(
        "CASE WHEN id < 500000 THEN -1 WHEN id < 650000 THEN -2 ELSE id % 1000 END"
    )
    assert skew.hot_keys(
        spark.range(1_500_000).withColumn("key", key), "key"
    ).values == ["-1"]


def test_small_lookup_is_broadcast_and_large_lookup_uses_skew_join(spark, set_conf):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, id)")
    )
    lookup_df = spark.range(60_000).select(
        F.col("id").alias("key"), F.hash("id").alias("value")
    )

    def join_and_aggregate() -> DataFrame:
        return (
            skew.SizeAwareLookup(lookup_df, ["key"])
            .join(df)
            .groupBy("key")
            .sum("id", "value")
        )

    assert "BroadcastHashJoin" in _get_executed_plan(join_and_aggregate())
    set_conf(skew.MAX_BROADCAST_BYTES, 1_000)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    assert "SortMergeJoin(skew=true)" in _get_executed_plan(join_and_aggregate())


def test_materialize_writes_to_cluster_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )
