"""Result tables: partitioned Parquet tables in Spark's catalog, with idempotent writes.

A table supports one writer at a time. Writes overwrite whole partitions and are not atomic across them,
so a concurrent reader may see a mix of old and new partitions.
"""

import hashlib
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit
from pyspark.sql.types import StructType

from tickerpulse.sources.files import Location
from tickerpulse.workspace import make_unique_name

# Partition column for appendable tables, holding the ID of the batch that wrote the row.
DELIVERY_COLUMN = "delivery"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning and sort order.

    `derived` maps partition columns that are hidden from readers to their SQL expressions.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = (DELIVERY_COLUMN,)
    sort_by: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)


def daily_log_layout(name: str, schema: str, ts_col: str) -> TableLayout:
    """Build the layout of an appendable table partitioned by `event_date` (derived from `ts_col`) and batch ID."""
    return TableLayout(
        name,
        schema,
        ("event_date", DELIVERY_COLUMN),
        derived={"event_date": f"CAST({ts_col} AS DATE)"},
    )


class Table:
    """An external table stored under `folder` and registered in the catalog as `name`."""

    def __init__(self, spark: SparkSession, folder: str, layout: TableLayout):
        self.spark = spark
        self.layout = layout
        self.folder = Location(spark, folder).qualified()
        self.name = f"{layout.name}_{hashlib.sha256(str(self.folder).encode()).hexdigest()[:12]}"
        self._fields = StructType.fromDDL(layout.schema).fields

    def create(self) -> "Table":
        """Create the table if it does not exist. Data from earlier runs is preserved, even with a new catalog."""
        data_dir = self._files()
        if not self.spark.catalog.tableExists(self.name):
            empty_df = self.spark.range(0).select(
                *[lit(None).alias(column.name) for column in self._fields]
            )
            columns_ddl = self._as_stored(empty_df, None).schema.toNullable().toDDL()
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet "
                "OPTIONS (partitionOverwriteMode 'dynamic') "
                f"PARTITIONED BY ({', '.join(self.layout.partition_by)}) "
                f"LOCATION {_quote_sql_string(str(data_dir.ensure_folder()))}"
            )
            if data_dir.names():
                self.spark.catalog.recoverPartitions(self.name)
        self._finish_interrupted_rewrites()
        return self

    def drop(self) -> "Table":
        """Drop the table if it exists. Its files are soft-deleted: a recreated table uses a new generation folder."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        data_dir = self._files()
        if data_dir.exists():
            (data_dir / "_DROPPED").touch()
        return self

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the table, optionally filtered by `predicate`, which may also reference hidden partition columns."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return (df if predicate is None else df.filter(predicate)).select(
            *[column.name for column in self._fields]
        )

    def read_partitions(self, partitions: list[tuple[str, ...]]) -> DataFrame:
        """Read the given partitions. The per-column filters enable partition pruning in the catalog."""
        dtypes = dict(self.spark.table(self.name).dtypes)
        column_filters = [
            col(name).isin(
                [lit(value).cast(dtypes[name]) for value in sorted(set(values))]
            )
            for name, values in zip(self.layout.partition_by, zip(*partitions))
        ]
        exact_match = concat_ws("/", *self._partition_values()).isin(
            ["/".join(values) for values in partitions]
        )
        return self.read(reduce(and_, column_filters, exact_match))

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append a batch idempotently: a replayed batch overwrites its own rows. Usable as a streaming sink."""
        if DELIVERY_COLUMN not in self.layout.partition_by:
            raise ValueError(f"table {self.layout.name} is not laid out for appending")
        self._overwrite(self._as_stored(df, batch_id))

    def withdraw(self, batch_id: str) -> None:
        """Delete the rows that `append` wrote for `batch_id`, if any."""
        self.spark.catalog.refreshTable(self.name)
        batch_df = self.spark.table(self.name).filter(col(DELIVERY_COLUMN) == batch_id)
        for values in batch_df.select(*self._partition_values()).distinct().collect():
            self._empty_partition(values)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._overwrite(self._as_stored(df, None))

    def upsert(
        self, updates_df: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions present in `updates_df` with `merge(existing_df, updates_df)`."""
        self.rewrite(
            self.partitions_of(updates_df),
            lambda existing_df: merge(existing_df, updates_df),
        )

    def partitions_of(self, df: DataFrame) -> list[tuple[str, ...]]:
        """Return the distinct partition values of `df` as string tuples. `df` must have the table's columns."""
        partitions_df = (
            self._as_stored(df, None).select(*self._partition_values()).distinct()
        )
        return [tuple(row) for row in partitions_df.collect()]

    def rewrite(
        self,
        partitions: list[tuple[str, ...]],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the given partitions with `transform(existing_df)`, even if that leaves some empty.

        The new data is fully staged before any partition is modified. If the overwrite is
        interrupted, the next `create` or `rewrite` completes it from the staged copy.
        """
        if not partitions:
            return
        self._finish_interrupted_rewrites()
        existing_df = self.read_partitions(partitions)
        if existing_df.isEmpty():
            self.replace_partitions(transform(existing_df))
            return
        staging_dir = self._files() / "_rewrites" / make_unique_name("rewrite")
        (staging_dir / "partitions.json").write_json(partitions)
        self._as_stored(transform(existing_df), None).write.parquet(
            str(staging_dir / "rows")
        )
        self._apply_rewrite(staging_dir)
        staging_dir.remove()

    def _finish_interrupted_rewrites(self) -> None:
        rewrites_dir = self._files() / "_rewrites"
        for staging_dir in (rewrites_dir / name for name in rewrites_dir.names()):
            if (staging_dir / "rows/_SUCCESS").exists() and not (
                staging_dir / "_APPLIED"
            ).exists():
                self._apply_rewrite(staging_dir)

    def _apply_rewrite(self, staging_dir: Location) -> None:
        staged_df = self.spark.read.parquet(str(staging_dir / "rows"))
        self.replace_partitions(staged_df)
        target_partitions = {
            tuple(values) for values in (staging_dir / "partitions.json").read_json()
        }
        for values in target_partitions - set(self.partitions_of(staged_df)):
            self._empty_partition(values)
        (staging_dir / "_APPLIED").touch()

    def _empty_partition(self, values: tuple[str, ...]) -> None:
        partition_spec = ", ".join(
            f"{name} = {_quote_sql_string(value)}"
            for name, value in zip(self.layout.partition_by, values)
        )
        nulls = ", ".join(
            "NULL"
            for column in self._fields
            if column.name not in self.layout.partition_by
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
        )

    def _overwrite(self, df: DataFrame) -> None:
        # Rebalance to keep the file count per partition low while still splitting very large partitions.
        rebalance_cols = [
            name for name in self.layout.partition_by if name != DELIVERY_COLUMN
        ]
        if rebalance_cols:
            df = df.hint("rebalance", *rebalance_cols).sortWithinPartitions(
                *rebalance_cols, *self.layout.sort_by
            )
        df.write.insertInto(self.name, overwrite=True)

    def _as_stored(self, df: DataFrame, batch_id: str | None) -> DataFrame:
        """Conform `df` to the declared types and the catalog's column order, with partition columns last."""
        typed_df = df.select(
            *[col(column.name).cast(column.dataType) for column in self._fields]
        )
        hidden_cols = {name: expr(sql) for name, sql in self.layout.derived.items()}
        hidden_cols[DELIVERY_COLUMN] = lit(batch_id).cast("string")
        data_cols = [
            name for name in typed_df.columns if name not in self.layout.partition_by
        ]
        return typed_df.withColumns(hidden_cols).select(
            *data_cols, *self.layout.partition_by
        )

    def _partition_values(self) -> list[Column]:
        return [col(name).cast("string") for name in self.layout.partition_by]

    def _files(self) -> Location:
        """Return the data folder of the table's current generation. Each `drop` ends a generation."""
        suffixes = [name.removeprefix("generation-") for name in self.folder.names()]
        generation = max(
            (int(suffix) for suffix in suffixes if suffix.isdigit()), default=1
        )
        latest_dir = self.folder / f"generation-{generation}"
        return (
            self.folder / f"generation-{generation + 1}"
            if (latest_dir / "_DROPPED").exists()
            else latest_dir
        )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
