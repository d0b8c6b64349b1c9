"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.llm import exact_dedup, mixing, quality, sentence_pieces, simhash
from tickerpulse.sources.files import Location
from tickerpulse.workspace import make_rolling_materializer, make_unique_name

_COMPLETE = "_COMPLETE"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, such as null or empty texts. Duplicate rows get the same result."""
    return quality.drop_low_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster (3-word shingles, linked at Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, cycling weights 1, 2 and 3 over the sorted sources (nulls last)."""
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs)).documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, with a round-trip check. A null text produces no ids."""
    return sentence_pieces.encode(docs, sentence_pieces.load_model())


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output as Parquet.

    By default, a stage's output stays in the shared directory until the next stage completes. With `work_dir`, all
    outputs are retained and a rerun resumes after the last completed stage. Use a new `work_dir` if the input changes.

    Texts are never truncated, extra columns pass through all but the last stage, and empty input gives empty output.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    materialize = make_rolling_materializer()
    for name, stage in STAGES:
        compute = partial(stage, spark, docs, sf_dir)
        docs = (
            _load_or_compute(spark, f"{work_dir}/{name}", compute)
            if work_dir
            else materialize(compute())
        )
    return docs


def _load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the output of a completed attempt in `folder`, computing and writing it first if none exists."""
    stage_dir = Location(spark, folder)
    attempt = next(
        (name for name in stage_dir.names() if (stage_dir / name / _COMPLETE).exists()),
        None,
    )
    if attempt is None:
        attempt = make_unique_name("attempt")
        compute().write.parquet(str(stage_dir / attempt))
        (stage_dir / attempt / _COMPLETE).touch()
    return spark.read.parquet(str(stage_dir / attempt))
