"""Order-dependent operations on tables or groups that are too large for a single task.

Rows are range-partitioned by the sort order. A window function runs within each partition, and one
summary per partition carries state forward to the following partitions.

The sort order must have no ties, and its values must be deterministic across task retries:
materialize unrounded sums before ordering by them.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from wattledger.sources.workspace import materialize

SortOrder = Sequence[Column | str]

_PARTITION_ID_COLUMN = "order_slice"


def with_row_number(rows: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add a global row number, starting at 1."""
    return with_running_totals(rows, order, **{output_col: lit(1)})


def with_running_totals(
    rows: DataFrame, order: SortOrder, **amounts: Column
) -> DataFrame:
    """Add an inclusive running total for each keyword argument. Amounts must be non-null."""
    partitioned = _range_partition(rows, order)
    # At most one row per shuffle partition is collected to the driver.
    sums = partitioned.groupBy(_PARTITION_ID_COLUMN).agg(
        *(F.sum(a).alias(name) for name, a in amounts.items())
    )
    partition_sums = {row[_PARTITION_ID_COLUMN]: row for row in sums.collect()}
    partition_ids = range(max(partition_sums, default=0))
    running_window = (
        Window.partitionBy(_PARTITION_ID_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def running_total(name: str) -> Column:
        offsets = accumulate(
            (
                partition_sums[n][name] if n in partition_sums else 0
                for n in partition_ids
            ),
            initial=0,
        )
        return get(lit(list(offsets)), _PARTITION_ID_COLUMN) + F.sum(
            amounts[name]
        ).over(running_window)

    return partitioned.withColumns(
        {name: running_total(name) for name in amounts}
    ).drop(_PARTITION_ID_COLUMN)


def forward_fill(
    rows: DataFrame, group_col: str, order: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in `columns` with the last preceding non-null value in the same group."""
    partitioned = _range_partition(rows, [group_col, *order])
    partition_window = Window.partitionBy(group_col, _PARTITION_ID_COLUMN).orderBy(
        *order
    )
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy(_PARTITION_ID_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def last_non_null(column: str) -> Column:
        return last(column, ignorenulls=True)

    last_values = partitioned.groupBy(group_col, _PARTITION_ID_COLUMN).agg(
        *(max_by(c, when(isnotnull(c), struct(*order))).alias(c) for c in columns)
    )
    initial_values = struct(
        *(last_non_null(c).over(preceding_window).alias(c) for c in columns)
    )
    return (
        partitioned.withColumns(
            {c: last_non_null(c).over(partition_window) for c in columns}
        )
        .join(
            last_values.select(
                group_col, _PARTITION_ID_COLUMN, initial_values.alias("opening")
            ),
            [group_col, _PARTITION_ID_COLUMN],
        )
        .withColumns({c: coalesce(c, f"opening.{c}") for c in columns})
        .select(*rows.columns)
    )


def _range_partition(rows: DataFrame, order: SortOrder) -> DataFrame:
    # Range bounds are sampled, so materialize the result to give every consumer the same partitions.
    return materialize(
        rows.repartitionByRange(*order).withColumn(
            _PARTITION_ID_COLUMN, spark_partition_id()
        )
    )
