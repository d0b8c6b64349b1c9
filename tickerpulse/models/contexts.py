"""Vectorise the terms that co-occur with tickers, as input to the theme model and the ticker vectors.

Feature hashing maps terms to vector indices, so every term contributes while the model size stays fixed.
"""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    from_json,
    greatest,
    lit,
    log,
    pmod,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tickerpulse.functions.aggregates import count_rows
from tickerpulse.sources.scans import ensure_parallelism
from tickerpulse.workspace import materialize

# Weight of a term used at the same rate for all tickers. The most discriminative terms have weight 1.
_MIN_SALIENCE = 0.005


def count_terms(mentions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count mentions per `keys` and `term` as `uses`. Each mention must include its comment's `terms`."""
    return (
        mentions.select(*keys, explode("terms").alias("term"))
        .groupBy(*keys, "term")
        .agg(count_rows("uses"))
    )


def build_vocabulary(counts: DataFrame, num_features: int) -> DataFrame:
    """Return each `term` with its hashed `index` below `num_features`, its `term_uses` and a `salience` in (0, 1].

    Salience grows with the evidence that a term's usage differs between tickers: the log-likelihood ratio of its
    ticker distribution against that of all terms, minus a Bayesian information criterion (BIC) penalty per ticker.
    It is about 0.5 at the root mean square of all terms' evidence, regardless of corpus size.
    """
    uses = F.sum("uses")
    pair_counts = counts.groupBy("ticker", "term").agg(uses.alias("uses"))
    ticker_totals = counts.groupBy("ticker").agg(uses.alias("ticker_uses"))
    shares = ticker_totals.select(
        "ticker", (col("ticker_uses") / counts.agg(uses).scalar()).alias("share")
    )
    log_likelihood_ratio = F.sum(
        col("uses") * log(col("uses") / col("share"))
    ) - uses * log(uses)
    evidence = greatest(
        log_likelihood_ratio - count("ticker") * log(uses) / 2 + log(F.min("share")),
        lit(0.0),
    )
    terms = materialize(
        pair_counts.join(shares, "ticker")
        .groupBy("term")
        .agg(uses.alias("term_uses"), (evidence**2).alias("strength"))
    )
    relative_strength = col("strength") / (
        col("strength") + terms.agg(avg("strength")).scalar() + 1
    )
    salience = _MIN_SALIENCE + (1 - _MIN_SALIENCE) * relative_strength
    index = pmod(F.hash("term"), lit(num_features))
    return terms.select(
        "term", "term_uses", salience.alias("salience"), index.alias("index")
    )


def to_feature_vectors(
    weights: DataFrame, keys: Sequence[str], num_features: int
) -> DataFrame:
    """Aggregate (`index`, `weight`) rows by `keys` into sparse `features` vectors, partitioned for training."""
    vectors = (
        weights.groupBy(*keys, "index")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("index", "weight"))).alias("entries"))
        .select(
            *keys,
            _sparse_vector(
                num_features, col("entries.index"), col("entries.weight")
            ).alias("features")
        )
    )
    return ensure_parallelism(materialize(vectors))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via a JSON round trip, since Spark has no built-in function to construct one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]
