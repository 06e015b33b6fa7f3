"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Each application works in a subfolder of its own, which goes away when the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.files import ClusterPath

_application_folders: dict[str, ClusterPath] = {}
_scoped_folders: ContextVar[list[ClusterPath] | None] = ContextVar(
    "scoped_folders", default=None
)


def is_cluster(spark: SparkSession) -> bool:
    """Return whether executors may run on machines other than the driver."""
    return spark.sparkContext.master.partition("[")[0] != "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may leave it unset."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_cluster(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="wattledger-"))
    return spark_context.getCheckpointDir()


def new_temp_path(spark: SparkSession) -> ClusterPath:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        app_folder = ClusterPath(
            spark, f"{get_shared_folder(spark)}/wattledger-{uuid.uuid4().hex}"
        )
        app_folder.make_temporary_folder()
        _application_folders[app_id] = app_folder
    folder = _application_folders[app_id] / uuid.uuid4().hex
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


def materialize(df: DataFrame, by: str | None = None) -> DataFrame:
    """Eagerly write `df` to the shared folder as Parquet and read it back.

    The result survives executor loss and can be reused without recomputation. Spark also gets
    accurate size statistics, so joins broadcast it only when it is actually small enough.
    If `by` is given, the output is partitioned by that column to enable partition pruning.
    """
    spark = df.sparkSession
    folder = str(new_temp_path(spark))
    (df if by is None else df.hint("rebalance", by)).write.parquet(
        folder, partitionBy=by
    )
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running jobs don't accumulate it."""
    folders: list[ClusterPath] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()
