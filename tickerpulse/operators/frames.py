"""General-purpose DataFrame helpers that are robust to data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from tickerpulse.workspace import materialize


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. Unlike `createDataFrame([])`, reading it does not start a Python worker."""
    fields = StructType.fromDDL(schema).fields
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in fields]
    )


def spread_by(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input before a fan-out. Adaptive execution would otherwise coalesce it into one task."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating expensive expressions in downstream filters.

    Catalyst pushes a filter below a projection by copying the projected expression into it, once per
    use. It cannot push one below a generator, so values that come out of a one-row generator are
    computed exactly once.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select(
        *[name for name in rows.columns if name not in columns], inline(array(values))
    )


def top_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `position`.

    Spark plans this as a `WindowGroupLimit`: every task passes at most `k` rows per group to the shuffle.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= k)


def first_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. As in `top_per_group`, every task limits its rows before the shuffle."""
    return top_per_group(rows, group_by, order_by, 1).drop("position")


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `position`, a global row number starting at 1, without moving all rows to a single partition.

    Rows are range-partitioned and numbered within each partition. Only the partition row counts go
    through a single task, to compute the offsets.
    """
    partitioned_rows = materialize(
        rows.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows_before = coalesce(F.sum("count").over(preceding_window), lit(0)).alias(
        "rows_before"
    )
    offsets = partitioned_rows.groupBy("range").count().select("range", rows_before)
    local_row_number = row_number().over(Window.partitionBy("range").orderBy(*order_by))
    return partitioned_rows.join(offsets, "range").select(
        *rows.columns, (col("rows_before") + local_row_number).alias("position")
    )
