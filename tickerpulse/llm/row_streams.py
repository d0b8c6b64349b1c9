"""Stream each partition's sorted rows through a generator, holding only a few hundred as Python objects at a time."""

from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 256


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `transform` like `mapInArrow`, but with rows as dictionaries. Keys not in `schema` are dropped."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = transform(row for chunk in chunks for row in chunk.to_pylist())
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(transform_partition, schema)
