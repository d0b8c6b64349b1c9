"""Learn a sentiment lexicon from human labels by ridge regression of the label on a comment's distinct words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    monotonically_increasing_id,
)

from tickerpulse.functions.aggregates import count_rows
from tickerpulse.functions.text import drop_single_char_words
from tickerpulse.operators.vocabulary import with_labels
from tickerpulse.operators.word_table import with_word_sums
from tickerpulse.workspace import materialize, make_rolling_materializer


def fit_word_weights(
    comments: DataFrame, labels: DataFrame, penalty: float = 10.0, min_comments: int = 5
) -> DataFrame:
    """Return `token`, `comments` and the fitted `weight` for every word in at least `min_comments` labelled comments.

    The weights minimise the squared errors plus `penalty` times the squared weights (L2), with no intercept.
    """
    words = drop_single_char_words(array_distinct("tokens")).alias("words")
    text_id = monotonically_increasing_id().alias("text_id")
    examples = materialize(
        with_labels(comments, labels).select(
            text_id, words, col("label").cast("double")
        )
    )
    vocabulary = materialize(
        examples.select(explode("words").alias("token"), "label")
        .groupBy("token")
        .agg(count_rows("comments"), F.sum("label").alias("label_sum"))
        .filter(col("comments") >= min_comments)
    )
    weights = _solve_conjugate_gradient(examples, vocabulary, penalty)
    return vocabulary.join(weights, "token").select("token", "comments", "weight")


def to_lexicon(weights: DataFrame) -> DataFrame:
    """Convert word weights to the lexicon schema (`token`, `valence`)."""
    return weights.select("token", col("weight").alias("valence"))


def _solve_conjugate_gradient(
    examples: DataFrame, vocabulary: DataFrame, penalty: float, tolerance: float = 5e-4
) -> DataFrame:
    """Solve the normal equations by Jacobi-preconditioned conjugate gradient, with one row per word.

    The stopping criterion uses the squared residual norm divided by the penalty, an upper bound on how far the loss
    is from its minimum. In exact arithmetic, convergence takes at most one iteration per word.
    """
    residual = col("residual")
    direction = col("direction")
    preconditioned_residual = residual / (col("comments") + penalty)
    state = vocabulary.withColumns(
        {"weight": lit(0.0), "residual": col("label_sum"), "direction": lit(0.0)}
    )
    loss = examples.agg(F.sum(col("label") ** 2)).first()[0] or 0.0
    prev_rho = float("inf")
    materialize_state = make_rolling_materializer()
    for _ in range(2 * vocabulary.count() + 1):
        residual_norm_sq, rho = state.agg(
            F.sum(residual**2), F.sum(residual * preconditioned_residual)
        ).first()
        if (residual_norm_sq or 0.0) / penalty <= tolerance * loss:
            return state.select("token", "weight")
        state = state.withColumn(
            "direction", preconditioned_residual + rho / prev_rho * direction
        )
        directions = state.select(
            col("token").alias("word"), direction.alias("value"), "comments"
        )
        gram_product = (
            with_word_sums(examples, "words", directions, "predicted")
            .select(explode("words").alias("token"), "predicted")
            .groupBy("token")
            .agg(F.sum("predicted").alias("response"))
        )
        state = materialize_state(state.join(gram_product, "token"))
        matvec = col("response") + penalty * direction
        step_size = rho / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "weight": col("weight") + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        ).drop("response")
        loss, prev_rho = loss - step_size * rho, rho
    raise ArithmeticError("the word weights did not converge")
