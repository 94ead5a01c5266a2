"""Tests for salted joins on skewed data, where one join key accounts for a third of all rows."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from candlemill.operators.skew import salted_join
from candlemill.session import session_setting
from tests.compare import assert_same_rows


@pytest.fixture
def sides(spark):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 100 != 1, col("id") % 997)
    lookup_df = spark.range(0, 1_000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    return spark.range(30_000).withColumn("key", join_key), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(sides, how):
    skewed_df, lookup_df = sides
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], "id", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, sides):
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", False),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(spark, "spark.sql.shuffle.partitions", 32),
    ):
        joined_df = salted_join(*sides, ["key"], "id").withColumn(
            "task", spark_partition_id()
        )
        partition_counts = joined_df.filter("key = 0").groupBy("task").count().collect()
    assert max(row_count for _, row_count in partition_counts) <= 10_000 / 3
