"""Test whether an hour's mentions, sentiment and return predict the next hour's price direction."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, avg, col, isnotnull, lead, lit, log, when

from tickerpulse.functions import clock
from tickerpulse.functions.aggregates import count_rows, mean_sentiment
from tickerpulse.models.store import ModelFolder
from tickerpulse.operators import prices
from tickerpulse.workspace import materialize


def build_hourly_examples(mentions: DataFrame, bars: DataFrame) -> DataFrame:
    """Build one example per ticker and hour, labelled with whether the price `went_up` in the next hour.

    Only hours with mentions, price bars, and price bars in the next hour are included.
    """
    mention_stats = mentions.groupBy(
        "ticker", clock.period_start("created_est", "hour").alias("hour_start")
    ).agg(count_rows("mentions"), mean_sentiment())
    window = Window.partitionBy("ticker").orderBy("period_start")
    has_next_hour = lead("period_start").over(window) == clock.add_seconds(
        "period_start", clock.HOUR
    )
    returns = prices.build_candles(bars, ("hour",)).select(
        "ticker",
        col("period_start").alias("hour_start"),
        (col("close") / col("open") - 1).alias("hour_return"),
        when(has_next_hour, lead(col("close") > col("open")).over(window)).alias(
            "went_up"
        ),
    )
    return mention_stats.join(
        returns.filter(isnotnull("went_up")), ["ticker", "hour_start"]
    )


def train_and_test(
    examples: DataFrame,
    test_start: dt.date,
    folder: ModelFolder,
    penalty: float = 0.005,
) -> DataFrame:
    """Fit a logistic regression on the examples before `test_start` and return the rest with `p_up` added.

    The loss is the mean log loss plus `penalty` times the squared weights (L2). If the training set does not
    contain both classes, no model is fitted and `p_up` is null.
    """
    features = array_to_vector(
        array("mean_sentiment", log("mentions"), 100 * col("hour_return"))
    )
    labelled = materialize(examples).withColumns(
        {"features": features, "label": col("went_up").cast("int")}
    )
    is_test = col("hour_start") >= clock.timestamp_lit(test_start)
    training = labelled.filter(~is_test)
    test = labelled.filter(is_test)
    positive_rate = training.agg(avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        return test.select(*examples.columns, lit(None).cast("double").alias("p_up"))

    estimator = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=1e-12, maxIter=500
    )
    predictions = folder.keep_model(estimator.fit(training)).transform(test)
    metrics = predictions.agg(
        count_rows("test_examples"),
        avg((col("prediction") == col("label")).cast("int")).alias("accuracy"),
        avg((col("went_up") == (positive_rate > 0.5)).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    folder.report(**metrics.first().asDict())
    return predictions.select(
        *examples.columns, vector_to_array("probability")[1].alias("p_up")
    )
