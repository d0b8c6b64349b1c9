"""SentencePiece encoding and decoding of documents, using the transducer in `piece_transducer`.

Both are narrow transformations and need no shuffle. The compiled model is serialized with the tasks; its size
depends only on the vocabulary.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, size
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tickerpulse.llm.buffers import slice_batches
from tickerpulse.llm.columns import valid_utf8_text
from tickerpulse.llm.piece_transducer import PieceTransducer

DEFAULT_MODEL = "piece_bpe_32k.model"
_SLICE_SIZE = 1 << 21


def load_model(path: str | os.PathLike | None = None) -> PieceTransducer:
    """Compile a unigram or BPE model with byte fallback: by default `DEFAULT_MODEL` in the folder TOKENIZER_DIR."""
    return _compile_model(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def encode(docs: DataFrame, model: PieceTransducer) -> DataFrame:
    """Tokenize each row, returning `doc_id`, token `ids`, `n_tokens` and whether the ids decode to the original text.

    The ids match SentencePiece's output for the full text, at any length, without BOS or EOS tokens. Null and empty
    texts produce no ids. `round_trips` is false only when normalisation is lossy, such as when the text contains
    the whitespace marker U+2581. Duplicate rows are preserved, and empty input returns no rows.
    """

    @arrow_udf("ids array<int>, round_trips boolean")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches, _SLICE_SIZE):
            ids = model.encode(texts)
            yield pa.StructArray.from_arrays(
                [ids, pc.equal(model.decode(ids), texts)], ["ids", "round_trips"]
            )

    encoded_df = docs.select(
        "doc_id", encode_batches(valid_utf8_text()).alias("pieces")
    )
    n_tokens = size("pieces.ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "pieces.ids", n_tokens, "pieces.round_trips")


def decode(encoded_df: DataFrame, model: PieceTransducer) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id` and `text`.

    A null or empty list decodes to an empty string, and control ids are skipped. Null and out-of-vocabulary ids
    decode as the unknown token. Each fallback byte that is not valid UTF-8 becomes U+FFFD.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(model.decode, slice_batches(batches, _SLICE_SIZE))

    return encoded_df.select("doc_id", decode_batches("ids").alias("text"))


@lru_cache(maxsize=4)
def _compile_model(model_file: bytes) -> PieceTransducer:
    return PieceTransducer(ModelProto.FromString(model_file))
