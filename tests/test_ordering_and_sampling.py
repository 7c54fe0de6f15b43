import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, lit, spark_partition_id, when

from tests.compare import assert_same_rows, collect_rows
from tests.made_up import frame
from tonemill.operators import ordering, sampling
from tonemill.operators.joins import salted_join

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    groups = (
        ["hot"] * 600 + [None] * 400 + [f"g{rng.randrange(60)}" for _ in range(300)]
    )
    rows = [(group, 7 * i % 1301, rng.randrange(9)) for i, group in enumerate(groups)]
    return frame(spark, "g string, k bigint, x bigint", rows)


def max_partition_fraction(df):
    sizes = [size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("by", [["g"], []])
def test_range_partitioned_windows_match_builtin_windows(skewed, by):
    x = col("x")
    sparse_x = when(col("k") % 97 == 0, col("x"))
    window = Window.partitionBy(*by)
    result = ordering.Stripes.cut(skewed, by, ["k"]).with_columns(
        so_far=ordering.running_sum(x),
        total=ordering.group_sum(x),
        top=ordering.running_max(sparse_x),
        after=ordering.lead(x, col("k")),
    )
    expected_df = skewed.select(
        "*",
        F.sum(x).over(window.orderBy("k")).alias("so_far"),
        F.sum(x).over(window).alias("total"),
        F.max(sparse_x).over(window.orderBy("k")).alias("top"),
        lead(x).over(window.orderBy("k")).alias("after"),
    )
    assert_same_rows(result.rows, collect_rows(expected_df))


def test_row_numbering_distributes_skewed_group_across_partitions(spark):
    numbered_df = ordering.with_row_number(
        spark.range(20_000).withColumn("g", lit(1)), ["g"], ["id"], "n"
    )
    assert numbered_df.filter("n <> id").isEmpty()
    assert max_partition_fraction(numbered_df.filter("n >= 0")) < 0.25


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_head_keeps_first_rows_per_group(skewed, settings, threshold):
    row_number = F.row_number().over(Window.partitionBy("g").orderBy("k"))
    expected = collect_rows(skewed.withColumn("place", row_number).filter("place <= 3"))
    with settings({"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        assert_same_rows(ordering.head(skewed, ["g"], ["k"], 3), expected)


def test_row_numbering_handles_empty_input(skewed):
    assert ordering.with_row_number(skewed.filter("k < 0"), ["g"], ["k"], "n").isEmpty()


def test_salted_join_matches_left_join_and_distributes_hot_and_null_keys(spark):
    join_key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    df = spark.range(90_000).withColumn("key", join_key)
    lookup_df = spark.range(1, 60_000, 2).selectExpr("int(id) AS key", "-id AS value")
    salted_df = salted_join(df, lookup_df, "key", "id")
    unsalted_df = df.join(lookup_df, "key", "left")
    assert salted_df.count() == 90_000 and salted_df.exceptAll(unsalted_df).isEmpty()
    assert max_partition_fraction(salted_df) < 0.3 < max_partition_fraction(unsalted_df)


def test_salted_join_salts_every_hot_key(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr("tonemill.operators.joins._ROWS_PER_SALT", 20)
    df = spark.range(1_000_000).selectExpr("id", "id % 1000 AS key")
    salted_df = salted_join(
        df, spark.range(1000).selectExpr("id AS key", "-id AS value"), "key", "id"
    )
    partition_counts_df = (
        salted_df.select("value", spark_partition_id())
        .distinct()
        .groupBy("value")
        .count()
    )
    assert partition_counts_df.filter("count > 1").count() == 1000


@pytest.mark.parametrize(
    ("n", "share", "held_out"),
    [(0, 0.2, 0), (1, 0.2, 1), (35, 0.2, 7), (100, 0.07, 7), (11, 0.3, 4)],
)
def test_split_sizes_are_exact(spark, n, share, held_out):
    splits = [
        split
        for _, split in collect_rows(
            sampling.train_test_split(spark.range(n), "id", share)
        )
    ]
    assert (splits.count("test"), splits.count("train")) == (held_out, n - held_out)


def test_split_is_deterministic_per_seed_and_uniform_over_ids(spark):
    def get_test_ids(df, seed):
        split_df = sampling.train_test_split(df, "id", 0.25, seed)
        return {i for i, split in collect_rows(split_df) if split == "test"}

    test_ids = get_test_ids(spark.range(8000), 42)
    assert test_ids == get_test_ids(spark.range(7999, -1, -1).repartition(5), 42)
    assert test_ids != get_test_ids(spark.range(8000), 43)
    assert all(
        420 < sum(i // 2000 == quartile for i in test_ids) < 580
        for quartile in range(4)
    )


def test_sample_size_is_exact_with_multi_pass_cutoff_search(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_MAX_TICKETS_FETCHED", 2)
    assert sampling.sample_n(spark.range(100_000), "id", 12_345).count() == 12_345


@pytest.mark.parametrize("share", [0, 1, -0.1, 1.5, math.nan])
def test_split_rejects_out_of_range_fraction(spark, share):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.train_test_split(spark.range(5), "id", share)


def test_sample_returns_requested_size_or_all_rows(skewed):
    assert [sampling.sample_n(skewed, "k", n).count() for n in (0, 200, 9999)] == [
        0,
        200,
        1300,
    ]
    sizes_df = sampling.sample_n(skewed, "k", 6, by=["g"]).groupBy("g").count()
    assert_same_rows(
        sizes_df, [(g, min(n, 6)) for g, n in collect_rows(skewed.groupBy("g").count())]
    )


def test_only_last_batch_is_partial(spark):
    batches_df = sampling.assign_batches(spark.range(0, 700, 7), "id", 32)
    assert_same_rows(batches_df, [(7 * i, i // 32, i % 32) for i in range(100)])
