"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of input volume."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count_if,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from tickerpulse.functions import clock
from tickerpulse.functions.aggregates import count_rows, approx_percentiles
from tickerpulse.workspace import materialize

# A frequent-items sketch that tracks m items has a count error of at most 3.5/m of the total item count.
_FREQUENT_ITEMS_ERROR = 3.5
_MAX_TRACKED_ITEMS = 1 << 18


def build_daily_author_sketches(
    mentions: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Build a HyperLogLog `sketch` of authors and count `mentions` per `ticker` and `day`, excluding null authors.

    At the default precision, a sketch takes at most 16 kB and has a standard error of 0.8%.
    """
    return (
        mentions.filter(isnotnull("author"))
        .groupBy("ticker", clock.to_date("created_est").alias("day"))
        .agg(
            count_rows("mentions"),
            hll_sketch_agg(xxhash64("author"), lg_config_k).alias("sketch"),
        )
    )


def estimate_distinct_authors(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct `authors` per ticker by day, week and month from the output of `build_daily_author_sketches`."""
    return (
        daily_sketches.select(
            "*", clock.explode_periods("day", clock.CALENDAR_UNITS, "date")
        )
        .groupBy("unit", "period_start", "ticker")
        .agg(
            F.sum("mentions").alias("mentions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("authors"),
        )
    )


def estimate_sentiment_quantiles(
    mentions: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of sentiment per ticker and week."""
    return mentions.groupBy("ticker", clock.week_start("created_est")).agg(
        count_rows("mentions"), *approx_percentiles("sentiment", (10, 50, 90), accuracy)
    )


def find_frequent_tokens(
    comments: DataFrame,
    min_support: float = 0.01,
    error: float = 0.001,
    length: int = 500,
) -> DataFrame:
    """Find every token that occurs in at least a `min_support` fraction of a week's comments.

    Counts are off by at most `error` times the week's comment count, so no token below `min_support - 2 * error`
    is returned. This holds while a week's comments average at most `length` distinct tokens; beyond that, the error
    grows proportionally. In a single pass, tokens are sharded by hash into a fixed number of fixed-size sketches per week.
    """
    required_capacity = math.ceil(_FREQUENT_ITEMS_ERROR * length / error)
    num_shards = math.ceil(required_capacity / _MAX_TRACKED_ITEMS)
    shard_capacity = min(required_capacity, _MAX_TRACKED_ITEMS)
    k = min(shard_capacity, math.ceil(length / (min_support - 2 * error)))
    # Append one null sentinel per comment. Nulls go to a separate shard, which gives the week's comment count.
    tokens = explode(
        array_append(array_distinct("tokens"), lit(None).cast("string"))
    ).alias("token")
    shard = when(isnotnull("token"), pmod(F.hash("token"), lit(num_shards))).alias(
        "shard"
    )
    top_k = expr(f"approx_top_k(token, {k}, {shard_capacity})").alias("top")
    return (
        comments.select(clock.week_start("created_est"), tokens)
        .groupBy("week_start", shard)
        .agg(top_k, count_if(isnull("token")).alias("week_comments"))
        .withColumn(
            "week_comments",
            F.sum("week_comments").over(Window.partitionBy("week_start")),
        )
        .select("week_start", inline("top").alias("token", "comments"), "week_comments")
        .filter(
            isnotnull("token")
            & (col("comments") >= (min_support - error) * col("week_comments"))
        )
    )


def find_audience_overlaps(
    mentions: DataFrame,
    min_similarity: float = 0.2,
    min_authors: int = 10,
    recall: float = 0.99,
) -> DataFrame:
    """Find ticker pairs whose author sets have a Jaccard similarity of at least `min_similarity`.

    MinHash LSH with two rows per band selects a pair at the threshold as a candidate with probability `recall`,
    and more similar pairs with higher probability. Theta sketches, exact up to 4,096 authors, then estimate each
    candidate's similarity. There is no self-join on author, so accounts that mention every ticker cause no
    quadratic blow-up, and after the first aggregation the cost depends only on the number of tickers.
    """
    num_bands = math.ceil(math.log(1 - recall) / math.log(1 - min_similarity**2))
    ticker_authors = materialize(
        mentions.filter(isnotnull("author"))
        .select("ticker", xxhash64("author").alias("author"))
        .distinct()
    )
    audiences = materialize(
        ticker_authors.groupBy("ticker")
        .agg(count_rows("authors"), theta_sketch_agg("author").alias("sketch"))
        .filter(col("authors") >= min_authors)
    )
    min_hashes = [F.min(xxhash64("author", "band", lit(row))) for row in range(2)]
    buckets = materialize(
        ticker_authors.join(audiences.select("ticker", "authors"), "ticker")
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("ticker", "authors", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
    size_filter = least("authors_a", "authors_b") >= min_similarity * greatest(
        "authors_a", "authors_b"
    )
    candidate_pairs = (
        buckets.toDF("ticker_a", "authors_a", "bucket")
        .join(buckets.toDF("ticker_b", "authors_b", "bucket"), "bucket")
        .filter((col("ticker_a") < col("ticker_b")) & size_filter)
        .select("ticker_a", "ticker_b")
        .distinct()
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b"))
    similarity = least(intersection_size / union_size, lit(1.0)).alias("similarity")
    return (
        candidate_pairs.join(
            audiences.toDF("ticker_a", "authors_a", "sketch_a"), "ticker_a"
        )
        .join(audiences.toDF("ticker_b", "authors_b", "sketch_b"), "ticker_b")
        .select("ticker_a", "ticker_b", "authors_a", "authors_b", similarity)
        .filter(col("similarity") >= min_similarity)
    )
