"""Helpers for running NumPy kernels over bounded-size batches of a DataFrame.

A kernel takes Arrow data and yields zero or more dictionaries mapping column names to values.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.llm.arrays import find_run_starts

Columns = dict[str, Any]
Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2 << 20


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run a kernel on each partition's iterator of non-empty record batches."""
    output_schema = arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in kernel(batch for batch in batches if batch.num_rows):
            yield from pa.table(columns, output_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run a kernel on batch slices with about `slice_bytes` of `text`. Texts are never split."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            for sub_batch in _split_by_label(batch, cumulative_bytes // slice_bytes):
                yield from kernel(sub_batch)

    return map_batches(df, process_partition, schema)


def map_rows(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run a kernel on one row at a time. Intended for rows that hold large arrays."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                yield from kernel(batch.slice(row_index, 1))

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Callable[[Batches], Iterable[Columns]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Group by an integer key and stream each group to a kernel, so it need not fit in memory."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        sub_batches = (
            sub_batch
            for batch in batches
            for sub_batch in _split_by_label(batch, batch[key].to_numpy())
        )
        for _, group in groupby(
            sub_batches, lambda sub_batch: sub_batch[key][0].as_py()
        ):
            yield from kernel(group)

    return map_batches(
        repartition_by_group(df, key).sortWithinPartitions(key, *order),
        process_partition,
        schema,
    )


def repartition_by_group(df: DataFrame, key: str) -> DataFrame:
    """Repartition so that all rows with the same key are in the same partition.

    An `int` key is treated as an index of equally sized groups, which are assigned round-robin
    because hashing would give some tasks twice the average load. Other keys are hash-partitioned.
    """
    if dict(df.dtypes)[key] != "int":
        return df.repartition(key)
    return df.repartitionById(get_shuffle_partitions(df), key)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def take_columns(
    batch: pa.RecordBatch | pa.Table,
    names: Sequence[str],
    indices: Sequence[int] | None = None,
) -> Columns:
    """Select the named columns, optionally taking only the rows at `indices`."""
    if indices is None:
        return {name: batch[name] for name in names}
    return {name: batch[name].take(pa.array(indices, pa.int64())) for name in names}


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _split_by_label(batch: pa.RecordBatch, labels: np.ndarray) -> Batches:
    for start, end in pairwise([*find_run_starts(labels).tolist(), batch.num_rows]):
        yield batch.slice(start, end - start)
