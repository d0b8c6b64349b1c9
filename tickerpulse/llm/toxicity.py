"""Score documents for toxicity with the `subword_model` classifier.

Training runs in a single task on a bounded sample of labelled documents and returns only the fixed-size model.
Scoring runs on the full text of every document, in the same stage as the scan.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from tickerpulse.llm.buffers import slice_batches
from tickerpulse.llm.columns import valid_utf8_text
from tickerpulse.llm.skew import with_prefix_sums
from tickerpulse.llm.subword_model import SubwordModel, train
from tickerpulse.workspace import materialize

THRESHOLD = 0.5
_SLICE_BYTES = 1 << 21
_PARAMETERS_SCHEMA = "values array<float>, shape array<int>"


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 1 << 25,
) -> SubwordModel:
    """Train the classifier from a table of `doc_id` and `toxic` (0 or 1), using only the text as features.

    Training uses a deterministic pseudo-random sample of untruncated texts, capped at `max_examples` ids and
    `max_bytes`, with at most half of each limit per label. Null labels and ids are dropped, conflicting labels
    resolve to 1, and duplicate rows count once. With no training examples, every score is just below the threshold.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (all_batches := list(batches)):
            return
        examples = pa.Table.from_batches(all_batches)
        model = train(examples["text"].combine_chunks(), examples["label"].to_numpy())
        params = model.embeddings, model.weights, model.bias
        shapes = pa.array([param.shape for param in params], pa.list_(pa.int32()))
        yield pa.record_batch(
            {"values": pa.array([param.ravel() for param in params]), "shape": shapes}
        )

    # Sampling depends on the high bits of the `draw` hash, so sort by the low bits to interleave the labels.
    sample = sample_training_data(docs, labels, max_examples, max_bytes).repartition(1)
    shuffled = sample.sortWithinPartitions(
        col("draw").bitwiseAND(0xFFFFFFFF), "draw", "text"
    ).drop("draw")
    values, shapes = (
        shuffled.mapInArrow(fit_partition, _PARAMETERS_SCHEMA).toArrow().columns
    )
    return (
        SubwordModel(*map(np.reshape, values.to_numpy(), shapes.to_pylist()))
        if len(values)
        else train([], [])
    )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return the training sample for `fit`: `text`, `label` and the sampling hash `draw`."""
    label = col("toxic").cast("int")
    doc_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    labelled = doc_labels.join(docs.select("doc_id").distinct(), "doc_id").withColumn(
        "draw", xxhash64("doc_id")
    )
    benign, toxic = (
        labelled.filter(f"label = {label}").orderBy("draw").limit(max_examples // 2)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    examples = materialize(
        texts.join(broadcast(benign.union(toxic)), "doc_id").distinct()
    )
    text_bytes = octet_length("text") + 1
    order = ["draw", xxhash64("text")]
    cumulative = with_prefix_sums(
        examples.filter(text_bytes <= max_bytes // 2),
        order,
        {"before": text_bytes},
        ["label"],
    )
    return cumulative.filter(col("before") + text_bytes <= max_bytes // 2).select(
        "text", "label", "draw"
    )


def score(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` (1 if the score is at least 0.5) for each input row.

    Null, empty and blank texts are scored from the model's bias alone. Long texts are averaged over all their words,
    and short texts are padded to about 100 words. Duplicate rows are preserved, and empty input returns no rows.
    """

    @arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches, _SLICE_BYTES):
            yield pa.array(model.scores(texts), pa.float64())

    scored = docs.select("doc_id", score_texts(valid_utf8_text()).alias("score"))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
