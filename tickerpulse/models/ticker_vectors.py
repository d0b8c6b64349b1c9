"""Learn ticker embeddings and find the tickers discussed in the most similar terms.

The embeddings are the principal components of positive pointwise mutual information, which is what
skip-gram training approximates (Levy and Goldberg, NIPS 2014). Unlike skip-gram, this needs only one counting
pass over the comments; the remaining work depends only on the number of tickers.
"""

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, Normalizer, StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    from_json,
    lit,
    log1p,
    pmod,
    posexplode,
    size,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from tickerpulse.functions.aggregates import count_rows
from tickerpulse.functions.polarity import array_sum
from tickerpulse.models import contexts
from tickerpulse.models.store import ModelFolder
from tickerpulse.operators.frames import (
    create_empty_df,
    top_per_group,
    with_global_row_number,
)
from tickerpulse.operators.text import explode_distinct_words
from tickerpulse.operators.vocabulary import with_terms
from tickerpulse.operators.word_table import WordTable
from tickerpulse.workspace import materialize

_VECTOR_SCHEMA = "ticker string, texts bigint, vector array<double>"
_NEIGHBOUR_SCHEMA = (
    "ticker string, texts bigint, similar_ticker string, similarity double"
)
_SHRINKAGE_PRIOR_TEXTS = 3


def learn_ticker_vectors(
    comments: DataFrame,
    listed_tickers: WordTable,
    folder: ModelFolder,
    dimensions: int = 12,
    num_features: int = 512,
) -> DataFrame:
    """Return the number of distinct `texts` and an embedding `vector` for each `ticker` with a co-occurring term.

    Each vector's norm is below 1 and grows with the text count, which down-weights spurious similarities for rarely
    mentioned tickers. Duplicate texts count once. Writes the `vocabulary` and `vectors` tables to `folder`.
    """
    comment_terms = with_terms(comments.where(size("tickers") > 0), listed_tickers)
    mentions = explode_distinct_words(
        materialize(comment_terms.select("tickers", "terms").distinct()),
        "tickers",
        "ticker",
    )
    counts = materialize(contexts.count_terms(mentions, ["ticker"]))
    vocabulary = folder.keep_table(
        contexts.build_vocabulary(counts, num_features), "vocabulary"
    )
    weights = materialize(_compute_term_weights(counts, vocabulary))
    text_counts = mentions.groupBy("ticker").agg(count_rows("texts"))
    norms = weights.groupBy("ticker").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    shrinkage_factor = col("texts") / (col("texts") + _SHRINKAGE_PRIOR_TEXTS)
    scaled = weights.join(norms.join(text_counts, "ticker"), "ticker").withColumn(
        "weight", shrinkage_factor * col("weight") / col("length")
    )
    feature_vectors = contexts.to_feature_vectors(
        scaled, ["ticker", "texts"], num_features
    )
    if feature_vectors.count() < 2:
        return create_empty_df(comments.sparkSession, _VECTOR_SCHEMA)

    stages = [
        PCA(inputCol="features", outputCol="reduced", k=dimensions),
        StandardScaler(
            inputCol="reduced", outputCol="centred", withMean=True, withStd=False
        ),
        Normalizer(inputCol="centred", outputCol="direction"),
    ]
    unit_vectors = (
        Pipeline(stages=stages).fit(feature_vectors).transform(feature_vectors)
    )
    vector = transform(
        vector_to_array("direction"), lambda value: shrinkage_factor * value
    )
    return folder.keep_table(
        unit_vectors.select("ticker", "texts", vector.alias("vector")), "vectors"
    )


def find_nearest_tickers(
    vectors: DataFrame, top: int = 5, block_size: int = 1000, num_orderings: int = 24
) -> DataFrame:
    """Return each ticker's `top` approximate nearest neighbours by dot product, with its own `texts` count.

    Each ordering sorts tickers by a random-hyperplane LSH signature (Charikar, 2002), so similar tickers end up
    close together. Orderings are split into blocks of at most `block_size`. Dot products are exact within a block,
    and each task emits only the top matches, so the work scales linearly with the number of tickers.
    """
    num_tickers, dimensions = vectors.agg(
        count_rows("tickers"), coalesce(F.max(size("vector")), lit(1))
    ).first()
    num_blocks = num_tickers // block_size + 1
    planes = np.random.default_rng(0).normal(
        size=(num_orderings, num_blocks.bit_length() + 4, dimensions)
    )
    signatures = vectors.select(
        "*", posexplode(_planes_literal(planes)).alias("order", "planes")
    ).select(
        "ticker",
        "texts",
        "vector",
        "order",
        transform("planes", _is_above_plane).alias("sides"),
    )
    block_id = floor((col("position") - 1) * num_blocks / max(num_tickers, 1))

    def find_block_neighbours(block_pdf: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(block_pdf["vector"])
        similarities = matrix @ matrix.T
        np.fill_diagonal(similarities, -np.inf)
        ticker_ranks = np.broadcast_to(block_pdf["ticker"].rank(), similarities.shape)
        top_indices = np.lexsort((ticker_ranks, -similarities))[
            :, : min(top, len(block_pdf) - 1)
        ]
        return block_pdf.loc[
            block_pdf.index.repeat(top_indices.shape[1]), ["ticker", "texts"]
        ].assign(
            similar_ticker=block_pdf["ticker"].to_numpy()[top_indices.ravel()],
            similarity=np.take_along_axis(similarities, top_indices, axis=1).ravel(),
        )

    candidates = (
        with_global_row_number(signatures, ["order", "sides", "ticker"])
        .groupBy(block_id.alias("block"))
        .applyInPandas(find_block_neighbours, _NEIGHBOUR_SCHEMA)
        .groupBy("ticker", "texts", "similar_ticker")
        .agg(F.max("similarity").alias("similarity"))
    )
    ranked = top_per_group(
        candidates, ["ticker"], [desc("similarity"), "similar_ticker"], top
    )
    return ranked.select("ticker", "position", "similar_ticker", "similarity", "texts")


def _compute_term_weights(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute a `weight` per ticker and term from the term's salience and its observed-to-expected count ratio."""
    ticker_totals = counts.groupBy("ticker").agg(F.sum("uses").alias("ticker_uses"))
    expected_count = (
        col("ticker_uses") / counts.agg(F.sum("uses")).scalar() * col("term_uses")
    )
    # Use signed feature hashing so that colliding terms tend to cancel out instead of accumulating.
    sign = 2 * pmod(xxhash64("term"), lit(2)) - 1
    weight = sign * col("salience") * log1p(col("uses") / expected_count)
    return (
        counts.join(vocabulary, "term")
        .join(ticker_totals, "ticker")
        .select("ticker", "index", weight.alias("weight"))
    )


def _planes_literal(planes: np.ndarray) -> Column:
    return from_json(lit(str(planes.tolist())), "array<array<array<double>>>")


def _is_above_plane(plane: Column) -> Column:
    return array_sum(zip_with(plane, "vector", lambda a, b: a * b)) > 0
