"""Cluster authors to distinguish regular users, promoters and bots."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tickerpulse.functions.aggregates import count_rows, has_variation
from tickerpulse.models.store import ModelFolder
from tickerpulse.workspace import materialize

FEATURE_COLUMNS = ("z_activity", "z_variety", "z_breadth", "z_mood")

_MAX_FIT_ATTEMPTS = 10


def segment_authors(
    profiles: DataFrame,
    folder: ModelFolder,
    num_segments: int = 5,
    min_comments: int = 3,
) -> DataFrame:
    """Return each author's four standardised features and k-means `segment`.

    `profiles` comes from `community.author_profiles`. Writes each cluster's centroid and size to the
    `segments` table in `folder`.
    """
    authors = _standardise_features(profiles.filter(col("comments") >= min_comments))
    features = array_to_vector(array(*FEATURE_COLUMNS))
    # Many authors have identical features. Collapse them into one weighted point to avoid duplicate initial centroids.
    points = materialize(
        authors.groupBy(*FEATURE_COLUMNS).agg(count_rows("authors"))
    ).withColumn("features", features)
    k = min(num_segments, points.count())
    if k < 2:
        assigned = authors.withColumn("segment", lit(0))
    else:
        assigned = (
            _fit_kmeans(points, k)
            .transform(authors.withColumn("features", features))
            .drop("features")
        )
    centroids = assigned.groupBy("segment").agg(
        *[avg(name).alias(name) for name in FEATURE_COLUMNS], count_rows("authors")
    )
    folder.keep_table(centroids, "segments")
    return assigned


def _standardise_features(profiles: DataFrame) -> DataFrame:
    raw = materialize(
        profiles.select(
            "author",
            log("comments"),
            col("distinct_texts") / col("comments"),
            coalesce(try_divide("tickers", "mentions"), lit(0.0)),
            "mean_sentiment",
        ).toDF("author", *FEATURE_COLUMNS)
    )
    stats = raw.agg(
        *[
            struct(avg(name), when(has_variation(name), stddev_pop(name)))
            for name in FEATURE_COLUMNS
        ]
    ).first()
    return raw.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
        }
    )


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with different initial centroids if any cluster ends up empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_segments,
            weightCol="authors",
            predictionCol="segment",
            initMode="random" if attempt else "k-means||",
            seed=attempt,
            tol=1e-3,
            maxIter=300,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    return model
