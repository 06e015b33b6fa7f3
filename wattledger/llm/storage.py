"""Checkpoint intermediate tables to shared cluster storage so that they survive executor loss."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.workspace import new_temp_path, short_lived

# A row can hold megabytes of packed arrays, so page size checks start at the first row.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_to_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write rows to a new folder, by default under `spark.checkpoint.dir`, and read them again.

    Nothing needs the shuffle files behind them any more, so Spark is told to release those at
    once: a job then takes the disk space of its largest step, not of all its steps together.
    """
    spark = df.sparkSession
    path = path or str(new_temp_path(spark))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_step_result(
    spark: SparkSession, step: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of `step` and delete the intermediate tables that it wrote."""
    path = str(new_temp_path(spark))
    with short_lived():
        return checkpoint_to_parquet(step(), path)
