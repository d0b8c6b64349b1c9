"""A sentiment classifier trained on human-labelled comments to capture forum-specific slang."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    concat,
    isnotnull,
    lit,
    mode,
    size,
    zip_with,
)

from tickerpulse.functions.aggregates import count_rows
from tickerpulse.models.store import ModelFolder
from tickerpulse.operators.vocabulary import LABELS, with_labels
from tickerpulse.workspace import materialize

PROBABILITY_COLUMNS = ("p_negative", "p_neutral", "p_positive")


def train_and_score(
    comments: DataFrame,
    labels: DataFrame,
    folder: ModelFolder,
    test_fold: int = 0,
    num_features: int = 2**15,
) -> DataFrame:
    """Fit a multinomial logistic regression with `test_fold` held out, and score every tokenised comment.

    Unigrams and bigrams are hashed into `num_features` buckets, so the model size is fixed.
    Reports accuracy on the test fold alongside a majority-class baseline.
    """
    labelled = materialize(
        with_labels(comments.select("id", "tokens"), labels, how="left")
    )
    is_labelled = isnotnull("label")
    is_held_out = col("fold").eqNullSafe(test_fold)
    labelled = labelled.withColumn("trained_on", is_labelled & ~is_held_out)
    training = labelled.filter("trained_on")
    num_examples, majority_label = training.agg(
        count_rows("examples"), mode("label", deterministic=True)
    ).first()
    if not num_examples:
        null_scores = {name: lit(None).cast("double") for name in PROBABILITY_COLUMNS}
        return training.select(
            "id", "trained_on", col("label").alias("predicted")
        ).withColumns(null_scores)

    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(LABELS)}}
    target = (col("label") - LABELS[0]).alias("target", metadata=label_metadata)
    estimator = LogisticRegression(
        labelCol="target",
        family="multinomial",
        regParam=3 / num_examples,
        standardization=False,
        maxIter=30,
    )
    model = folder.keep_model(
        estimator.fit(_with_features(training, num_features).select("features", target))
    )

    metrics = score(labelled.filter(is_labelled & is_held_out), model).agg(
        count_rows("test_comments"),
        avg((col("predicted") == col("label")).cast("int")).alias("accuracy"),
        avg((col("label") == majority_label).cast("int")).alias("baseline_accuracy"),
    )
    folder.report(training_comments=num_examples, **metrics.first().asDict())
    return score(labelled, model).select(
        "id", "trained_on", "predicted", *PROBABILITY_COLUMNS
    )


def score(comments: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the `predicted` label and the three class probabilities to tokenised comments (batch or streaming)."""
    probabilities = vector_to_array("probability")
    return model.transform(_with_features(comments, model.numFeatures)).select(
        *comments.columns,
        (col("prediction") + LABELS[0]).cast("int").alias("predicted"),
        *[probabilities[i].alias(name) for i, name in enumerate(PROBABILITY_COLUMNS)],
    )


def _with_features(comments: DataFrame, num_features: int) -> DataFrame:
    next_tokens = F.slice("tokens", 2, size("tokens"))
    bigrams = array_compact(
        zip_with("tokens", next_tokens, lambda a, b: concat(a, lit(" "), b))
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(comments.withColumn("terms", concat("tokens", bigrams)))
