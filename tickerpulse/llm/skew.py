"""Join and window helpers that tolerate data skew, where a hot key accounts for a large fraction of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tickerpulse.llm.columns import unique_column_name
from tickerpulse.workspace import materialize

BROADCAST_ROWS = 100_000
_SALTS_PER_PARTITION = 4


def salted_join(
    df: DataFrame, table: DataFrame, key: str, salt_by: Sequence[str]
) -> DataFrame:
    """Left join `df` to a lookup table of any size that has one row per join key.

    Each key's rows are spread across all partitions by hashing the `salt_by` columns. Lookup rows are replicated
    only for the salts that occur, so rare keys add no overhead. `df` is read twice.
    """
    num_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_col = unique_column_name(df, "salt")
    salted = df.withColumn(salt_col, pmod(xxhash64(*salt_by), lit(num_salts)))
    salts_per_key = salted.groupBy(key).agg(collect_set(salt_col).alias(salt_col))
    replicated_lookup = table.join(salts_per_key, key).withColumn(
        salt_col, explode(salt_col)
    )
    return salted.join(replicated_lookup, [key, salt_col], "left").drop(salt_col)


def broadcast_or_salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    salt_by: Sequence[str],
    table_row_count: int,
) -> DataFrame:
    """Broadcast join a narrow lookup table if `table_row_count` is at most `BROADCAST_ROWS`, else use `salted_join`."""
    if table_row_count <= BROADCAST_ROWS:
        return df.join(broadcast(table), key, "left")
    return salted_join(df, table, key, salt_by)


def group_round_robin(df: DataFrame, number: str, num_groups: int) -> GroupedData:
    """Group by the id column `number` (below `num_groups`), partitioning round-robin since hashing would be uneven."""
    num_partitions = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    repartitioned = df.withColumn(number, col(number).cast("int")).repartitionById(
        num_partitions, number
    )
    return repartitioned.groupBy(number)


def first_row_per_key(df: DataFrame, key: str, order_by: Column) -> DataFrame:
    """Return the first row for each key. Each task shuffles at most one row per key."""
    row_number_col = unique_column_name(df, "place")
    ranked = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key).orderBy(order_by))
    )
    return ranked.filter(col(row_number_col) == 1).drop(row_number_col)


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_exprs: dict[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum column for each entry in `value_exprs`, grouped by the `within` columns.

    Rows are range-partitioned evenly and each partition is summed separately, so a large group spans many tasks.
    Only one group can carry over into a partition, so the broadcast offsets have at most one row per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    preceding_ranges = (
        Window.partitionBy(*within)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy("range", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("range", *within)
        .agg(*[F.sum(value).alias(name) for name, value in value_exprs.items()])
        .withColumns({name: F.sum(name).over(preceding_ranges) for name in value_exprs})
        .dropna(how="all", subset=list(value_exprs))
    )
    prefix_sums = {
        name: coalesce(name, lit(0))
        + coalesce(F.sum(value).over(preceding_rows), lit(0))
        for name, value in value_exprs.items()
    }
    return (
        partitioned.join(broadcast(offsets), ["range", *within], "left")
        .withColumns(prefix_sums)
        .drop("range")
    )
