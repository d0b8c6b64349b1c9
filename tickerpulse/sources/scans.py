"""Repartition small inputs to use all cores. Parsing their text costs far more than the shuffle."""

from pyspark.sql import DataFrame


def ensure_parallelism(df: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan that has too few partitions; return larger scans unchanged.

    A stream has no partition count, so pass a batch scan of the same files as `sized_like` to estimate it.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if sized_like is None else sized_like).rdd.getNumPartitions()
    return df.repartition(parallelism) if 0 < 2 * num_partitions < parallelism else df
