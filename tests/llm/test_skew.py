"""Test that skew-aware joins and prefix sums match their standard equivalents and keep partitions balanced."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.comparing import assert_rows_equal
from tickerpulse.llm import key_filter, skew
from tickerpulse.session import clone_session


def make_skewed_df(spark):
    """Build a DataFrame in which half of the rows have key 0."""
    return spark.range(8000).withColumn("key", col("id") % 2 * (col("id") % 100))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    session = clone_session(spark, shuffle_join_conf)
    skewed_df = make_skewed_df(session)
    lookup_df = session.range(50).selectExpr("id AS key", "-id AS value")
    joined_df = skew.salted_join(skewed_df, lookup_df, "key", ["id"])
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2000
    )


def test_prefix_sums_match_window_sum(spark):
    spark = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    skewed_df = make_skewed_df(spark)
    window = Window.partitionBy("key").orderBy(desc("id"))
    actual_df = skew.with_prefix_sums(
        skewed_df, [desc("id")], {"total": col("id")}, within=["key"]
    )
    assert_rows_equal(
        actual_df.select("id", "key", "total"),
        skewed_df.withColumn("total", F.sum("id").over(window) - col("id")),
    )


@pytest.mark.parametrize(
    "max_words, least_passed", [(key_filter.MAX_WORDS, 8900), (1, 0)]
)
def test_key_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_words, least_passed
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    unmatched_df, candidates_df = key_filter.split_by_keys(
        spark.range(10_000), spark.range(1000), "id"
    )
    assert candidates_df.filter("id < 1000").count() == 1000
    assert least_passed <= unmatched_df.count() == 10_000 - candidates_df.count()
