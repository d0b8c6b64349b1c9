"""Discover discussion themes with a latent Dirichlet allocation (LDA) topic model.

Individual comments are too short to capture word co-occurrence, so comments are pooled into one document per
ticker and week (Mehrotra et al., SIGIR 2013). Pooling sums term counts, so even the most popular ticker's
document holds only one count per term. Comments without a ticker are pooled into their own weekly document.
"""

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tickerpulse.functions.aggregates import count_rows
from tickerpulse.functions.clock import week_start
from tickerpulse.models import contexts
from tickerpulse.models.store import ModelFolder
from tickerpulse.operators.frames import first_per_group, create_empty_df
from tickerpulse.operators.text import explode_distinct_words
from tickerpulse.operators.vocabulary import with_terms
from tickerpulse.operators.word_table import WordTable
from tickerpulse.workspace import materialize

_DOCUMENT_KEY = ["ticker", "week_start"]
_RESULT_SCHEMA = "ticker string, week_start date, theme int, words array<string>, share double, mentions bigint"
_NO_TICKER = ""
_WORDS_PER_THEME = 8


def fit_weekly_themes(
    comments: DataFrame,
    listed_tickers: WordTable,
    folder: ModelFolder,
    themes: int = 8,
    num_features: int = 1 << 14,
    max_iter: int = 25,
) -> DataFrame:
    """Fit LDA and return the top `words`, `share` and weekly `mentions` per ticker, week and `theme`.

    Shares sum to 1 per ticker and week, and are uniform if no term co-occurs with the ticker. Terms are weighted by
    salience and log frequency so that one popular ticker cannot dominate every theme. Writes the model and the
    `vocabulary` and `themes` tables to `folder`.
    """
    tickers = (
        when(size("tickers") > 0, col("tickers"))
        .otherwise(array(lit(_NO_TICKER)))
        .alias("tickers")
    )
    comment_terms = materialize(
        with_terms(comments, listed_tickers).select(
            week_start("created_est"), tickers, "terms"
        )
    )
    mentions = explode_distinct_words(comment_terms, "tickers", "ticker")
    counts = materialize(contexts.count_terms(mentions, _DOCUMENT_KEY))
    vocabulary = folder.keep_table(
        contexts.build_vocabulary(counts, num_features), "vocabulary"
    )
    if vocabulary.isEmpty():
        return create_empty_df(comments.sparkSession, _RESULT_SCHEMA)

    weights = counts.join(vocabulary, "term").withColumn(
        "weight", col("salience") * log2(1 + col("uses"))
    )
    documents = contexts.to_feature_vectors(weights, _DOCUMENT_KEY, num_features)
    # Summed over this many features, the default prior and random initialisation would outweigh a small theme's terms.
    lda = LDA(
        k=themes,
        maxIter=max_iter,
        subsamplingRate=1.0,
        learningOffset=0.001,
        topicConcentration=0.01,
        seed=1,
    )
    model = folder.keep_model(lda.fit(documents))
    weekly_mentions = (
        mentions.filter(col("ticker") != _NO_TICKER)
        .groupBy(*_DOCUMENT_KEY)
        .agg(count_rows("mentions"))
    )
    doc_topics = model.transform(documents).select(
        *_DOCUMENT_KEY, vector_to_array("topicDistribution").alias("shares")
    )
    return (
        weekly_mentions.join(doc_topics, _DOCUMENT_KEY, "left")
        .select(
            "*",
            posexplode(coalesce("shares", lit([1 / themes] * themes))).alias(
                "theme", "share"
            ),
        )
        .join(folder.keep_table(_get_top_words(model, vocabulary), "themes"), "theme")
        .select(*_DOCUMENT_KEY, "theme", "words", "share", "mentions")
    )


def _get_top_words(model: LDAModel, vocabulary: DataFrame) -> DataFrame:
    """Return each theme's top words, representing each hash bucket by its highest-weighted term."""
    bucket_terms = first_per_group(
        vocabulary, ["index"], [(col("salience") * col("term_uses")).desc(), "term"]
    )
    return (
        model.describeTopics(_WORDS_PER_THEME)
        .select(
            col("topic").alias("theme"),
            posexplode("termIndices").alias("rank", "index"),
        )
        .join(bucket_terms, "index", "left")
        .groupBy("theme")
        .agg(
            array_compact(
                sort_array(collect_list(struct("rank", "term")))["term"]
            ).alias("words")
        )
    )
