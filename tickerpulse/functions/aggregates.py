"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    percentile_approx,
    stddev_pop,
    try_divide,
    when,
)

from tickerpulse.functions.polarity import classify_sentiment

# Values whose range is below this tolerance are treated as constant: they differ only by floating-point noise.
CONSTANT_TOLERANCE = 1e-9


def count_rows(output_col: str) -> Column:
    return count(lit(1)).alias(output_col)


def mean_sentiment() -> Column:
    return avg("sentiment").alias("mean_sentiment")


def mention_totals() -> list[Column]:
    """Return the additive aggregates `mentions` and `sentiment_sum` for a group of mentions."""
    return [count_rows("mentions"), F.sum("sentiment").alias("sentiment_sum")]


def merge_mention_totals() -> list[Column]:
    """Roll up partial `mention_totals` aggregates into group totals."""
    return [F.sum(name).alias(name) for name in ("mentions", "sentiment_sum")]


def mean_sentiment_from_totals() -> Column:
    """Compute `mean_sentiment` from a row's `mention_totals`, or null if there are no mentions."""
    return try_divide("sentiment_sum", "mentions").alias("mean_sentiment")


def polarity_counts() -> list[Column]:
    """Count the `positive` and `negative` mentions in a group."""
    polarity = classify_sentiment(col("sentiment"))
    return [
        count_if(polarity == 1).alias("positive"),
        count_if(polarity == -1).alias("negative"),
    ]


def has_variation(column: str) -> Column:
    return F.max(column) - F.min(column) >= CONSTANT_TOLERANCE


def safe_corr(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant and `corr` would divide by zero."""
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_variation(x) & has_variation(y), pearson).alias("correlation")


def approx_percentiles(
    column: Column | str, percentiles: tuple[int, ...], accuracy: int
) -> list[Column]:
    """Return percentile columns such as `p50` from a single sketch with relative rank error at most 1/`accuracy`."""
    quantiles = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], accuracy
    )
    return [
        quantiles[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    ]
