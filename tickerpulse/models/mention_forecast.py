"""Forecast next-hour mention counts for frequently discussed tickers."""

import datetime as dt
import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    cos,
    floor,
    greatest,
    hour,
    lag,
    lead,
    least,
    lit,
    posexplode,
    rint,
    row_number,
    sequence,
    sin,
    sqrt,
    when,
)

from tickerpulse.functions import clock
from tickerpulse.functions.aggregates import count_rows
from tickerpulse.functions.clock import HOUR
from tickerpulse.models.store import ModelFolder
from tickerpulse.operators.frames import spread_by
from tickerpulse.workspace import materialize

_DAY, _WEEK = 24, 168


def forecast_mentions(
    mentions: DataFrame,
    test_start: dt.date,
    folder: ModelFolder,
    min_mentions: int = 20,
) -> DataFrame:
    """Return one-hour-ahead forecasts from `test_start` on, with the `actual` count and a `naive` 24-hour-lag baseline.

    A single linear regression is fitted in one pass on the earlier hours of all tickers with at least `min_mentions`
    by then. Counts are square-root transformed to stabilise the variance across low- and high-volume tickers.
    """
    first_test_hour = (test_start - clock.EPOCH.date()).days * _DAY
    examples = materialize(
        _with_lag_features(
            _count_hourly_mentions(mentions, first_test_hour, min_mentions)
        )
    )
    seasonal_features = array(
        *[sqrt("usual") * term for term in _calendar_features("hour_start")]
    )
    features = array_to_vector(concat("history", seasonal_features))
    examples = examples.withColumns({"features": features, "label": sqrt("actual")})
    training, test = (
        examples.filter((col("hour") < first_test_hour) == is_training)
        for is_training in (True, False)
    )
    output_cols = ["ticker", "hour_start", "actual", "naive"]
    if training.isEmpty():
        return test.select(*output_cols, lit(0.0).alias("forecast"))

    predictions = folder.keep_model(
        LinearRegression(solver="normal", regParam=1e-4).fit(training)
    ).transform(test)
    # Round the forecast: counts are integers, so the value that minimises absolute error is also an integer.
    forecasts = predictions.select(
        *output_cols, rint(greatest("prediction", lit(0.0)) ** 2).alias("forecast")
    )
    metrics = forecasts.agg(
        *[
            avg(F.abs(col(name) - col("actual"))).alias(f"{name}_error")
            for name in ("forecast", "naive")
        ]
    )
    folder.report(**metrics.first().asDict())
    return forecasts


def _count_hourly_mentions(
    mentions: DataFrame, first_test_hour: int, min_mentions: int
) -> DataFrame:
    """Count mentions per `ticker` and `hour` as `actual`, for tickers with at least `min_mentions` in training.

    Missing hours are zero-filled from the ticker's first mention to the last mention of any ticker.
    """
    counts = materialize(
        mentions.groupBy(
            "ticker", clock.period_index("created_est", HOUR).alias("hour")
        ).agg(count_rows("actual"))
    )
    window = Window.partitionBy("ticker")
    training_mentions = F.sum(when(col("hour") < first_test_hour, col("actual"))).over(
        window
    )
    fill_end_hour = coalesce(
        lead("hour").over(window.orderBy("hour")) - 1, col("last_hour")
    )
    return (
        spread_by(counts, "ticker")
        .withColumn("last_hour", counts.agg(F.max("hour")).scalar())
        .withColumns({"in_training": training_mentions, "until": fill_end_hour})
        .filter(col("in_training") >= min_mentions)
        .select(
            "ticker",
            "actual",
            posexplode(sequence("hour", "until")).alias("silent_for", "hour"),
        )
        .select(
            "ticker",
            "hour",
            when(col("silent_for") == 0, col("actual")).otherwise(0).alias("actual"),
        )
    )


def _with_lag_features(counts: DataFrame) -> DataFrame:
    """Add the `naive` baseline, expanding mean `usual` and rolling-mean features `history`, from earlier hours only."""
    window = Window.partitionBy("ticker").orderBy("hour")
    counts = counts.withColumn("so_far", F.sum("actual").over(window) - col("actual"))
    elapsed_hours = row_number().over(window) - 1

    def sqrt_mean(total: Column, periods: int, available_periods: Column) -> Column:
        return sqrt(total / greatest(least(lit(periods), available_periods), lit(1)))

    def seasonal_sqrt_mean(period_hours: int, periods: int) -> Column:
        lags = [
            lag("actual", period_hours * (step + 1), 0).over(window)
            for step in range(periods)
        ]
        return sqrt_mean(sum(lags), periods, floor(elapsed_hours / period_hours))

    rolling_features = [
        sqrt_mean(
            col("so_far") - lag("so_far", hours, 0).over(window), hours, elapsed_hours
        )
        for hours in (1, 3, _DAY, _WEEK)
    ]
    return counts.select(
        "ticker",
        "hour",
        clock.from_epoch_seconds(col("hour") * HOUR).alias("hour_start"),
        "actual",
        lag("actual", _DAY, 0).over(window).alias("naive"),
        (col("so_far") / greatest(elapsed_hours, lit(_DAY))).alias("usual"),
        array(
            *rolling_features, seasonal_sqrt_mean(_DAY, 7), seasonal_sqrt_mean(_WEEK, 2)
        ).alias("history"),
    )


def _calendar_features(timestamp_col: str) -> list[Column]:
    """Return Fourier terms for daily seasonality, their weekday interactions and a trading-hours indicator."""
    angle = hour(timestamp_col) * (2 * math.pi / _DAY)
    fourier_terms = [
        lit(1.0),
        *[trig_fn(angle * harmonic) for harmonic in (1, 2) for trig_fn in (sin, cos)],
    ]
    is_weekday = clock.is_weekday(timestamp_col).cast("double")
    is_trading_hour = clock.is_trading_time(
        clock.add_seconds(timestamp_col, HOUR // 2)
    ).cast("double")
    return [
        *fourier_terms,
        *[is_weekday * term for term in fourier_terms],
        is_trading_hour,
    ]
