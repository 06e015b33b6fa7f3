"""Helpers for inspecting Spark physical plans and stage metrics."""

import re
from contextlib import contextmanager
from itertools import takewhile
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

SOURCE_OPERATORS = {"Exchange", "FileScan", "Scan"}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_broadcast_operators(plan):
    """Yield the operators between each broadcast exchange and its upstream scan or shuffle."""
    operators = re.findall(r"^[ :+-]*(\w+)", plan, re.MULTILINE)
    for index, operator in enumerate(operators):
        if operator == "BroadcastExchange":
            yield from takewhile(
                lambda op: op not in SOURCE_OPERATORS, operators[index:]
            )


def assert_no_bottleneck(plan):
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)
    assert "Generate" not in get_broadcast_operators(plan), plan


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written to Parquet inside the block."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield plans


@contextmanager
def measured(spark):
    """Collect metrics for the stages run inside the block.

    `rows_read`, `rows_shuffled`, `bytes_shuffled` and `rows_per_scan_task` are set on the yielded
    object only after the block exits.
    """
    jvm_sc = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()

    def get_next_stage_id():
        return jvm_sc.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    yield metrics
    jvm_sc.listenerBus().waitUntilEmpty()
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, get_next_stage_id()),
    )
    stages = list(map(jvm_sc.statusStore().lastStageAttempt, tracked_stage_ids))
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes_shuffled = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.rows_per_scan_task = max(
        (
            stage.inputRecords() / stage.numTasks()
            for stage in stages
            if stage.numTasks()
        ),
        default=0,
    )
