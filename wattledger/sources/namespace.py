"""Stored Parquet tables in a catalog namespace.

Plain Parquet has no transactions, so each table must have one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, trunc, xxhash64

from wattledger.session import small_splits
from wattledger.sources.files import ClusterPath
from wattledger.sources.schemas import BUCKET_COLUMN, PARTITION_COLUMN
from wattledger.sources.workspace import new_temp_path, is_cluster

SITE_BUCKETS = 32

Partition = dt.date | int

_DAILY = "_DAILY"
_READY = "_READY"
_APPENDING = "_APPENDING"
_PUBLISHED = "_PUBLISHED"

# The task that publishes a staged file sorts it by partition, so the file should fit in memory.
_STAGED_FILE_ROWS = 2_000_000

# Maps each partition column to its SQL type and a parser for its values in folder names.
_PARTITION_TYPES = {
    PARTITION_COLUMN: ("date", dt.date.fromisoformat),
    BUCKET_COLUMN: ("int", int),
}


def site_bucket() -> Column:
    """Return the hash bucket of a row's `facility_id`."""
    return pmod(xxhash64("facility_id"), lit(SITE_BUCKETS)).cast("int")


class Namespace:
    """A catalog namespace, created if missing at `location` or else in the session's warehouse.

    Either its name or its location can be used as a source. A cluster can't use Spark's default
    warehouse, which is local to one machine.

    Hourly and daily tables are partitioned by month, or by day if the namespace was created with
    `daily`. Merges read and rewrite whole partitions, so daily partitioning suits portfolios with
    enough data per day to fill a file.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        daily: bool = False,
    ):
        if not all(part.isidentifier() for part in name.split(".")):
            raise ValueError(f"Not a valid namespace: {name!r}")
        self.spark = spark
        self.name = name
        requested_location = location and str(ClusterPath(spark, location))
        if (
            not requested_location
            and _lacks_shared_warehouse(spark)
            and not spark.catalog.databaseExists(name)
        ):
            raise ValueError(
                f"Give {name} a shared location, or set spark.sql.warehouse.dir"
            )
        location_clause = (
            f"LOCATION {requested_location!r}" if requested_location else ""
        )
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} {location_clause}")
        self.location = ClusterPath(
            spark, unquote(spark.catalog.getDatabase(name).locationUri)
        )
        if requested_location and requested_location != str(self.location):
            raise ValueError(f"Namespace {name} already exists at {self.location}")
        daily_marker = self.location / _DAILY
        if daily and not daily_marker.exists():
            if self.location.has_data():
                raise ValueError(
                    f"Namespace {name} already holds tables partitioned by month"
                )
            daily_marker.touch()
        self._is_daily = daily_marker.exists()

    def period_of(self, day: Column) -> Column:
        """Return the partition value for a date in an hourly or daily table."""
        return day if self._is_daily else trunc(day, "month")

    def table(
        self,
        name: str,
        partition_expr: Column | None = None,
        partition_column: str = PARTITION_COLUMN,
    ) -> StoredTable:
        """Open a table for writing, first recovering any write interrupted in an earlier run."""
        folders = self.folder(name), self.location / f"_staging/{name}"
        table = StoredTable(
            self.spark,
            f"{self.name}.{name}",
            *folders,
            partition_expr,
            partition_column,
        )
        table.recover()
        return table

    def site_table(self, name: str) -> StoredTable:
        """Open a table partitioned by `site_bucket` for writing. See `table`."""
        return self.table(name, site_bucket(), BUCKET_COLUMN)

    def folder(self, table: str) -> ClusterPath:
        """Return the path of a table's data folder."""
        return self.location / f"{table}.parquet"

    def read(self, name: str) -> DataFrame:
        """Refresh and read a table, dropping its partition column."""
        self.spark.catalog.refreshTable(f"{self.name}.{name}")
        return self.spark.table(f"{self.name}.{name}").drop(*_PARTITION_TYPES)

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, colocated with its tables to keep them in sync."""
        return f"{self.location}/_checkpoints/{stream_name}"


def _lacks_shared_warehouse(spark: SparkSession) -> bool:
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    return (
        is_cluster(spark)
        and unquote(warehouse_dir) == f"file:{Path('spark-warehouse').absolute()}"
    )


@contextmanager
def scratch_namespace(spark: SparkSession, daily: bool = False) -> Iterator[Namespace]:
    """Create a temporary namespace in the shared folder, and drop it with its tables on exit."""
    namespace = Namespace(
        spark, f"wattledger_{uuid.uuid4().hex}", str(new_temp_path(spark)), daily
    )
    try:
        yield namespace
    finally:
        spark.sql(f"DROP NAMESPACE {namespace.name} CASCADE")


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A table in a namespace. `partition` is the expression that computes partition `column`."""

    spark: SparkSession
    name: str
    folder: ClusterPath
    staging: ClusterPath
    partition: Column | None
    column: str

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def has_files(self) -> bool:
        """Return whether the table may contain rows. Unlike a count, this runs no Spark job."""
        return self.folder.has_data()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Refresh and read the table, or only `partitions`, dropping the partition column."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if partitions is not None:
            df = df.where(col(self.column).isin(*partitions))
        return df.drop(self.column)

    def partitions(self, months: Collection[dt.date] | None = None) -> set[Partition]:
        """List existing partitions, optionally only those in the same month as a `months` date."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = self._values(spec for (spec,) in partition_rows)
        if months is None:
            return values
        month_starts = {day.replace(day=1) for day in months}
        return {day for day in values if day.replace(day=1) in month_starts}

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values of `df`, bounded by the date or bucket count."""
        return {row[0] for row in df.select(self.partition).distinct().collect()}

    def neighbours_of(self, df: DataFrame) -> DataFrame:
        """Read the stored rows in the partitions affected by `df`."""
        return self.read(None if self.partition is None else self.partitions_of(df))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema. `df` must not be derived from this table."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self._write(self._balanced(df), "overwrite", partitionOverwriteMode="static")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions affected by `df`, or the whole table if it is unpartitioned."""
        self._replace(self._balanced(df))

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it doesn't exist."""
        self._write(self._balanced(df), "append")

    def append_whole(self, df: DataFrame) -> None:
        """Append rows so that a partial write can be recovered. None of them may be stored yet.

        Spark commits an append's files one at a time. The rows are therefore staged first, and if
        only some of them were committed, `recover` appends the rest.
        """
        with self._staged(df, _APPENDING) as staged_df:
            self.append(staged_df)

    def clear(self, partitions: Collection[Partition]) -> None:
        """Truncate the given partitions by overwriting them with an empty DataFrame."""
        empty_df = self.read().limit(0)
        for value in partitions:
            empty_df.write.parquet(
                str(self.folder / f"{self.column}={value}"), "overwrite"
            )

    def rewrite(self, df: DataFrame, kept: DataFrame | None = None) -> None:
        """Like `overwrite_partitions`, but safe when `df` is derived from this table.

        `kept` holds existing rows to retain alongside `df`. They are already grouped by partition,
        so they are copied without a shuffle regardless of their size.
        """
        rebalanced_df = self._balanced(df)
        self._stage_and_replace(
            rebalanced_df
            if kept is None
            else self._placed(kept).unionByName(rebalanced_df)
        )

    def compact(self, partitions: Collection[dt.date], order_by: Sequence[str]) -> None:
        """Compact the given partitions into evenly sized files, range-partitioned by `order_by`."""
        self._stage_and_replace(
            self._placed(self.read(partitions)), [self.column, *order_by]
        )

    def recover(self) -> None:
        """Complete interrupted writes and register any files missing from the catalog."""
        for entry in self.staging.entries():
            staging_path = self.staging / entry
            for marker, publish in (
                (_READY, self._replace),
                (_APPENDING, self._append_missing),
            ):
                if (staging_path / marker).exists() and not (
                    staging_path / _PUBLISHED
                ).exists():
                    with small_splits(self.spark):
                        publish(self.spark.read.parquet(str(staging_path)))
                    (staging_path / _PUBLISHED).touch()
        self._register_files()

    def _append_missing(self, df: DataFrame) -> None:
        self._register_files()
        if (
            self.has_files()
            and not df.intersect(stored_df := self.neighbours_of(df)).isEmpty()
        ):
            self.append(df.exceptAll(stored_df))

    def _register_files(self) -> None:
        if self.has_files():
            reader = self.spark.read
            stored_df = (
                reader.table(self.name)
                if self.exists()
                else reader.parquet(str(self.folder))
            )
            self._register(stored_df)

    def _placed(self, df: DataFrame) -> DataFrame:
        return (
            df if self.partition is None else df.withColumn(self.column, self.partition)
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Add the partition column, if any, and rebalance on it for evenly sized output files."""
        if self.partition is None:
            return df
        return self._placed(df).hint("rebalance", self.column)

    def _stage_and_replace(self, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Overwrite via staging, so a failure leaves the old data or a full copy for `recover`."""
        with self._staged(df, _READY) as staged_df, small_splits(self.spark):
            self._replace(staged_df.orderBy(*order_by) if order_by else staged_df)

    @contextmanager
    def _staged(self, df: DataFrame, marker: str) -> Iterator[DataFrame]:
        """Stage `df` with a marker file and yield the copy, which is kept if the block raises."""
        staging_path = self.staging / uuid.uuid4().hex
        df.write.option("maxRecordsPerFile", _STAGED_FILE_ROWS).parquet(
            str(staging_path)
        )
        (staging_path / marker).touch()
        yield self.spark.read.schema(df.schema).parquet(str(staging_path))
        # Delete the marker first so that a partially deleted folder is never treated as complete.
        (staging_path / marker).remove()
        staging_path.remove()

    def _replace(self, df: DataFrame) -> None:
        overwrite_mode = "static" if self.partition is None else "dynamic"
        self._write(df, "overwrite", partitionOverwriteMode=overwrite_mode)

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        if not self.folder.exists() and not self.staging.exists() and self.exists():
            raise ValueError(
                f"{self.name} is not stored in {self.folder}; overwrite it first"
            )
        partition_by = None if self.partition is None else self.column
        df.write.options(**options).parquet(str(self.folder), mode, partition_by)
        self._register(df)

    def _register(self, df: DataFrame) -> None:
        """Sync the catalog with the files, creating the table from `df`'s schema if needed."""
        is_partitioned = self.partition is not None and self.column in df.columns
        columns_ddl = df.drop(self.column).schema.toNullable().toDDL()
        partition_type, _ = _PARTITION_TYPES[self.column]
        partition_clause = (
            f"PARTITIONED BY ({self.column} {partition_type})" if is_partitioned else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet {partition_clause} "
            f"LOCATION {str(self.folder)!r}"
        )
        if is_partitioned and (
            new_partitions := self._values(self.folder.entries()) - self.partitions()
        ):
            specs = " ".join(
                f"PARTITION ({self.column} = '{value}')" for value in new_partitions
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")
        self.spark.catalog.refreshTable(self.name)

    def _values(self, folder_names: Iterable[str]) -> set[Partition]:
        _, parse = _PARTITION_TYPES[self.column]
        return {parse(name.partition("=")[2]) for name in folder_names}
