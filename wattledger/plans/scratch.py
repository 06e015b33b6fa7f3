"""Run jobs without persisting their output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattledger.portfolio import Portfolio
from wattledger.sources.namespace import Namespace, scratch_namespace
from wattledger.sources.workspace import materialize


def run_in_scratch_namespace(
    spark: SparkSession, source: str, job: Callable[[Portfolio, Namespace], DataFrame]
) -> DataFrame:
    """Run a job on the source tables in a scratch namespace, keeping only its result."""
    with scratch_namespace(spark) as namespace:
        return materialize(job(Portfolio.load(spark, source), namespace))
