"""Test the physical plan properties that jobs need in order to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from tests.made_up import local_time
from tickerpulse.functions.clock import timestamp_lit, add_seconds
from tickerpulse.operators import comments, matching
from tickerpulse.plans.catalog import JOBS
from tickerpulse.plans.inputs import Inputs
from tickerpulse.session import clone_session
from tickerpulse.sources.tables import Table


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    def explain(df_or_job: DataFrame | str) -> str:
        (
            JOBS[df_or_job](spark, str(data_dirs["odd"]))
            if isinstance(df_or_job, str)
            else df_or_job
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "text_preprocess",
        "sentiment_rules",
        "sentiment_idioms",
        "sentiment_raw_text_full",
    ],
)
def test_text_jobs_avoid_hash_shuffles_joins_and_python_udfs(plan_of, job):
    assert not re.search("hashpartitioning|Join|Python", plan_of(job))


def test_mentions_shuffle_once_after_column_pruning_and_partial_deduplication(plan_of):
    plan = plan_of("symbol_mentions")
    (shuffled_columns,) = re.findall(
        r"Exchange\nInput .*\nArguments: hashpartitioning", plan
    )
    assert not re.search("body|tokens|final", shuffled_columns)
    assert re.search(r"WindowGroupLimit\n.*\nArguments: .*Partial", plan)
    assert "permalink" not in plan


@pytest.mark.parametrize("job", ["mention_asof_quote", "ticker_co_mentions"])
def test_jobs_use_equi_joins_and_avoid_python_udfs(plan_of, job):
    assert not re.search("CartesianProduct|NestedLoop|Python", plan_of(job))


def test_publisher_time_range_filter_is_pushed_down(spark, data_dirs, plan_of):
    comments_df = Inputs(spark, data_dirs["odd"]).table("forum_comments")
    plan = plan_of(
        comments.filter_created_between(
            comments_df, local_time("09:30"), local_time("16:00")
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(created_utc.*LessThan\(created_utc", plan
    )


def test_forward_returns_prune_bar_columns_and_prefilter_mentions_before_shuffle(
    spark, data_dirs, plan_of
):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(JOBS["mention_forward_returns"](session, str(data_dirs["odd"])))
    hourly_shuffle_inputs = re.findall(
        r"Exchange\nInput (.*)\nArguments: hashpartitioning\(ticker#\d+, _hour", plan
    )
    assert set(re.findall(r"(\w+)#", str(hourly_shuffle_inputs))) == {
        "ticker",
        "datetime",
        "quote",
        "_hour",
    }
    assert plan.index("SortMergeJoin Inner") < plan.index("BroadcastHashJoin LeftSemi")


def test_skew_join_splits_hot_minute_across_tasks(spark, plan_of):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    session = clone_session(spark, skew_conf)
    start = timestamp_lit(local_time("10:00"))
    row_id = col("id")
    mentions_df = session.range(200_000).withColumns(
        {"ticker": row_id % 1, "created_est": add_seconds(start, row_id % 60)}
    )
    bars_df = session.range(100).select(
        (row_id % 2).alias("ticker"), add_seconds(start, row_id * 30).alias("datetime")
    )
    result_df = matching.join_current_quote(mentions_df, bars_df).agg(
        F.sum("id"), count("datetime")
    )
    assert result_df.collect()[0][1] == 200_000
    assert "skew=true" in plan_of(result_df)
