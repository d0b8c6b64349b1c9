"""Community analysis jobs: threads, authors, campaigns and the ticker co-mention graph."""

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.operators import co_mentions, community, sketches
from tickerpulse.operators.comments import get_latest_versions
from tickerpulse.plans.inputs import Inputs


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each thread's size, time span, sentiment, top ticker and highest-voted comment."""
    deliveries = Inputs(spark, data_dir).deliveries(tickers=True, scored=True)
    return community.summarise_threads(
        get_latest_versions(community.with_thread(deliveries))
    )


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each author's activity, repetitiveness, ticker focus and sentiment to identify bots and promoters."""
    return community.author_profiles(
        _load_comments_with_text_key(spark, data_dir, scored=True)
    )


def repeated_text_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate texts about a ticker posted by multiple accounts on the same day."""
    return community.detect_campaigns(
        _load_comments_with_text_key(spark, data_dir, scored=True)
    )


def author_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts connected by posting the same texts."""
    return community.find_author_rings(
        _load_comments_with_text_key(spark, data_dir, scored=False)
    )


def ticker_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs mentioned in the same comments and compute their lift."""
    return co_mentions.compute_pair_metrics(_load_baskets(spark, data_dir))


def ticker_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's centrality in the co-mention graph."""
    return co_mentions.compute_centrality(_load_baskets(spark, data_dir))


def ticker_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers that are frequently mentioned together."""
    return co_mentions.groups(_load_baskets(spark, data_dir))


def approx_shared_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs with high author overlap, even if they are mentioned in different comments."""
    return sketches.find_audience_overlaps(
        Inputs(spark, data_dir).mentions(scored=False)
    )


def _load_comments_with_text_key(
    spark: SparkSession, data_dir: str, scored: bool
) -> DataFrame:
    deliveries = Inputs(spark, data_dir).deliveries(tickers=True, scored=scored)
    return get_latest_versions(community.with_text_key(deliveries))


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_mentions.build_baskets(
        Inputs(spark, data_dir).current_comments(tickers=True)
    )
