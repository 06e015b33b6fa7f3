"""Schema-enforcing batch and streaming readers for the input tables.

A source is either the name of a catalog namespace, or a folder that holds each table as a Parquet
file or directory called `<table>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.files import ClusterPath
from wattledger.sources.schemas import conform_to_schema, schema_ddl


def has_table(spark: SparkSession, source: str, table: str) -> bool:
    """Return whether the table exists in the source."""
    if _is_namespace(spark, source):
        return spark.catalog.tableExists(f"{source}.{table}")
    return ClusterPath(spark, f"{source}/{table}.parquet").exists()


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table and conform it to its fixed schema, raising if a column is missing."""
    if _is_namespace(spark, source):
        return conform_to_schema(spark.table(f"{source}.{table}"), table)
    return conform_to_schema(spark.read.parquet(f"{source}/{table}.parquet"), table)


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table's files as a stream with its fixed schema.

    Each micro-batch processes at most `files_per_batch` files. Existing files are checked for
    missing columns first.
    """
    if ClusterPath(spark, f"{folder}/{table}.parquet").has_data():
        read_table(spark, folder, table)
    reader = spark.readStream.schema(schema_ddl(table))
    # The braces make the path a glob, which lets the file stream source accept a single file too.
    glob_pattern = f"{folder}/{{{table}.parquet}}"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(glob_pattern)


def _is_namespace(spark: SparkSession, source: str) -> bool:
    is_identifier = all(part.isidentifier() for part in str(source).split("."))
    return is_identifier and spark.catalog.databaseExists(source)
