"""Aggregations and lookups over datasets with one record per word of a corpus.

Stored as Spark rows, these records would be many times the size of the text. Instead, all records
from one `source` to one `target` are packed into a single row, called a cell, whose binary columns
hold NumPy arrays. Spark shuffles the cells. Each source emits a key only once, so even the hottest
key has at most one record per source, and each target processes its cells as a stream.

A packed table has one row per target, called a shard.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from wattledger.llm.arrays import find_run_starts
from wattledger.llm.kernels import (
    Batches,
    Columns,
    arrow_schema,
    repartition_by_group,
    map_groups,
)

ROUTING_SCHEMA = "source int, target int"

Cells = pa.RecordBatch | pa.Table


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Partition 64-bit hashes into equal ranges, so that sorted hashes are also sorted by shard."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(np.int64)


def cells(source: int, targets: np.ndarray, **arrays: np.ndarray) -> Columns:
    """Pack records into one cell per run of consecutive equal targets."""
    starts = find_run_starts(targets)
    bounds = np.append(starts, len(targets))

    def pack_column(values: np.ndarray) -> pa.Array:
        record_bytes = values.nbytes // max(len(values), 1)
        buffers = [
            None,
            pa.py_buffer(bounds * record_bytes),
            pa.py_buffer(values.tobytes()),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
            pa.binary()
        )

    routing_columns = {
        "source": np.full(len(starts), source),
        "target": targets[starts],
    }
    return routing_columns | {
        name: pack_column(values) for name, values in arrays.items()
    }


def build_shard_row(rows: Cells, **arrays: np.ndarray) -> Columns:
    """Pack the arrays into the single row of the shard that `rows` were routed to."""
    routing_columns = {"source": [get_target(rows)], "target": [get_target(rows)]}
    return routing_columns | {
        name: [values.tobytes()] for name, values in arrays.items()
    }


def build_replies(
    requests: Cells, request_sources: np.ndarray, **arrays: np.ndarray
) -> Columns:
    """Build reply cells routed from a shard back to the sources of its requests."""
    return cells(get_target(requests), request_sources, **arrays)


def unpack_records(rows: Cells, column_name: str, dtype: DTypeLike) -> np.ndarray:
    """Unpack one binary column of the given cells into a single array."""
    return np.frombuffer(b"".join(rows[column_name].to_pylist()), dtype)


def get_record_sources(rows: Cells, column_name: str, record_bytes: int) -> np.ndarray:
    """Return the source of each record in a packed column."""
    counts = pc.binary_length(rows[column_name]).to_numpy() // record_bytes
    return np.repeat(rows["source"].to_numpy().astype(np.int64), counts)


def get_source(rows: Cells) -> int:
    """Return the source shared by all the given rows."""
    return rows["source"][0].as_py()


def get_target(rows: Cells) -> int:
    """Return the target shared by all the given rows."""
    return rows["target"][0].as_py()


def aggregate(
    cells_df: DataFrame,
    merge: Callable[[Cells], Columns],
    finalize: Callable[[Cells], Columns],
    schema: str,
) -> DataFrame:
    """Aggregate cells by target into a packed table.

    `merge` reduces cells to a single cell with the same schema. It runs whenever the buffered cells
    reach the size of the previous result, so a task holds little more than its distinct keys in
    memory. `finalize` converts the final cell into the shard's row.
    """

    def merge_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.record_batch(
            merge(pa.Table.from_batches(batches)), schema=batches[0].schema
        )

    def aggregate_shard(batches: Batches) -> Iterator[Columns]:
        buffer = [next(batches)]
        for batch in batches:
            if sum(pending.nbytes for pending in buffer[1:]) >= buffer[0].nbytes:
                buffer = [merge_batches(buffer)]
            buffer.append(batch)
        yield finalize(merge_batches(buffer))

    return map_groups(cells_df, "target", aggregate_shard, schema)


def lookup_in_shards(
    table: DataFrame,
    requests: DataFrame,
    handle_requests: Callable[[Cells, Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call `handle_requests` with each shard and a stream of the requests routed to it.

    If the table has no row for a target, the shard is passed as an empty batch.
    """

    def process_shard(batches: Batches) -> Iterable[Columns]:
        first_batch = next(batches)
        # The shard row has a null source, so it sorts first.
        num_shard_rows = first_batch["source"].null_count

        def iter_requests() -> Batches:
            if first_batch.num_rows > num_shard_rows:
                yield first_batch.slice(num_shard_rows)
            yield from batches

        return handle_requests(first_batch.slice(0, num_shard_rows), iter_requests())

    combined = requests.unionByName(table.drop("source"), allowMissingColumns=True)
    return map_groups(combined, "target", process_shard, schema, order=["source"])


def deliver(
    requesters: DataFrame,
    replies: DataFrame,
    handle_replies: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup each source's rows with its replies, sorted by shard, and apply `handle_replies`."""
    output_schema = arrow_schema(schema)

    def process_group(rows: pa.Table, group_replies: pa.Table) -> pa.Table:
        return pa.table(
            handle_replies(rows, group_replies.sort_by("source")), output_schema
        )

    by_source = repartition_by_group(requesters, "source").groupBy("source")
    return by_source.cogroup(
        repartition_by_group(replies, "target").groupBy("target")
    ).applyInArrow(process_group, schema)
