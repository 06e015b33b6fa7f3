"""Packed n-gram tables, one per n-gram order, partitioned by a hash of the full n-gram.

Each shard stores its `grams` sorted by hash, with their `counts`. Once higher-order n-grams have
been fitted, it also stores `totals` and `backoffs` for each n-gram as their context.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.llm import arrays, packed
from wattledger.llm.arrays import GroupIndex
from wattledger.llm.kernels import Batches, Columns, map_rows
from wattledger.llm.packed import ROUTING_SCHEMA, Cells
from wattledger.llm.vocabulary import IdCodec

_VALUES_SCHEMA = "counts binary, totals binary, backoffs binary"
_TABLE_SCHEMA = f"{ROUTING_SCHEMA}, grams binary, {_VALUES_SCHEMA}"
_EMPTY_ARRAY = np.empty(0)


class NgramEntries(NamedTuple):
    """Lookup results for a set of n-grams. Missing n-grams get count 0, total 0 and backoff 1."""

    counts: np.ndarray
    totals: np.ndarray
    backoffs: np.ndarray


_ENTRY_DTYPES = NgramEntries(np.int64, np.int64, np.float64)._asdict()
_ENTRY_DEFAULTS = NgramEntries(0, 0, 1)._asdict()


@dataclass(frozen=True)
class ShardLayout:
    """Encoding and hash partitioning of n-grams, given as the rows of a matrix of ids."""

    codec: IdCodec
    shards: int

    def cells(
        self, source: int, grams: np.ndarray, **value_columns: np.ndarray
    ) -> Columns:
        """Sum the value columns per distinct n-gram and pack the results into one cell per shard."""
        groups = GroupIndex(_hash_ngrams(grams))
        targets = (grams.shape[1] - 1) * self.shards + packed.assign_shards(
            groups.keys, self.shards
        )
        sums = {
            name: groups.reduce(np.add, values)
            for name, values in value_columns.items()
        }
        distinct_grams = self.codec.pack(grams.take(groups.examples, axis=0))
        return packed.cells(source, targets, grams=distinct_grams, **sums)

    def grams(self, rows: Cells) -> np.ndarray:
        """Unpack the n-grams from a shard row, or from cells routed to that shard."""
        order = packed.get_target(rows) // self.shards + 1 if rows.num_rows else 1
        return self.codec.unpack(rows, "grams").reshape(-1, order)


def count_ngrams(
    rows: DataFrame,
    extract_ngrams: Callable[[Cells], tuple[np.ndarray, np.ndarray]],
    layout: ShardLayout,
    max_rare_count: int,
) -> DataFrame:
    """Build the n-gram count table. `extract_ngrams` returns a row's n-grams and their counts.

    Each shard also reports summary statistics: `n_distinct` n-grams, their total count `n_counted`,
    and `n_rare`, the number of n-grams with each count from 0 to `max_rare_count`.
    """

    def emit_partial_counts(row: pa.RecordBatch) -> Iterator[Columns]:
        grams, counts = extract_ngrams(row)
        yield layout.cells(0, grams, counts=counts)

    def merge_counts(cells: Cells) -> Columns:
        counts = packed.unpack_records(cells, "counts", np.int64)
        return layout.cells(0, layout.grams(cells), counts=counts)

    def finalize_shard(merged: Cells) -> Columns:
        grams = packed.unpack_records(merged, "grams", np.uint8)
        counts = packed.unpack_records(merged, "counts", np.int64)
        row = packed.build_shard_row(
            merged,
            grams=grams,
            counts=counts,
            totals=_EMPTY_ARRAY,
            backoffs=_EMPTY_ARRAY,
        )
        return row | {
            "n_distinct": [len(counts)],
            "n_counted": [counts.sum()],
            "n_rare": [
                np.bincount(
                    counts[counts <= max_rare_count], minlength=max_rare_count + 1
                )
            ],
        }

    partial_counts = map_rows(
        rows, emit_partial_counts, f"{ROUTING_SCHEMA}, grams binary, counts binary"
    )
    schema = f"{_TABLE_SCHEMA}, n_distinct long, n_counted long, n_rare array<long>"
    return packed.aggregate(partial_counts, merge_counts, finalize_shard, schema)


def lookup_ngrams(
    tables: Sequence[DataFrame],
    layout: ShardLayout,
    rows: DataFrame,
    extract_ngrams: Callable[[Cells], list[np.ndarray]],
    process_entries: Callable[[Cells, list[NgramEntries]], Columns],
    schema: str,
) -> DataFrame:
    """Look up each row's n-grams. `extract_ngrams` returns one matrix per table, in table order.

    `process_entries` receives the row and the entries for each matrix. Entries from the last table
    contain only counts.
    """

    def build_requests(row: pa.RecordBatch) -> Iterator[Columns]:
        return (
            layout.cells(packed.get_source(row), grams) for grams in extract_ngrams(row)
        )

    def handle_requests(shard: Cells, requests: Batches) -> Iterator[Columns]:
        stored_hashes = _hash_ngrams(layout.grams(shard))
        stored_values = {
            name: packed.unpack_records(shard, name, dtype)
            for name, dtype in _ENTRY_DTYPES.items()
        }
        for batch in requests:
            grams = layout.grams(batch)
            found, indices = arrays.search_sorted(stored_hashes, _hash_ngrams(grams))
            values = dict.fromkeys(stored_values, _EMPTY_ARRAY)
            for name in stored_values if grams.shape[1] < max_order else ["counts"]:
                values[name] = np.full(
                    len(grams), _ENTRY_DEFAULTS[name], _ENTRY_DTYPES[name]
                )
                values[name][found] = stored_values[name][indices]
            sources = packed.get_record_sources(
                batch, "grams", grams.shape[1] * layout.codec.id_bytes
            )
            yield packed.build_replies(batch, sources, **values)

    def handle_replies(row: pa.Table, replies: pa.Table) -> Columns:
        orders = replies["source"].to_numpy() // layout.shards + 1
        entries = []
        for grams in extract_ngrams(row):
            order_replies = replies.filter(orders == grams.shape[1])
            indices = GroupIndex(_hash_ngrams(grams)).membership()
            columns = (
                packed.unpack_records(order_replies, name, dtype)
                for name, dtype in _ENTRY_DTYPES.items()
            )
            entries.append(
                NgramEntries(
                    *(column[indices] if len(column) else column for column in columns)
                )
            )
        return process_entries(row, entries)

    max_order = len(tables)
    shards = reduce(
        DataFrame.union,
        (table.select("target", "grams", *_ENTRY_DTYPES) for table in tables),
    )
    requests = map_rows(rows, build_requests, f"{ROUTING_SCHEMA}, grams binary")
    replies = packed.lookup_in_shards(
        shards, requests, handle_requests, f"{ROUTING_SCHEMA}, {_VALUES_SCHEMA}"
    )
    return packed.deliver(rows, replies, handle_replies, schema)


def with_context_weights(
    table: DataFrame,
    layout: ShardLayout,
    masses: DataFrame,
    compute_weights: Callable[
        [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ],
) -> DataFrame:
    """Return the table with `totals` and `backoffs` populated.

    `masses` contains cells of the table's n-grams with `freed` and `covered` values.
    `compute_weights` receives those n-grams' counts and their sums of both values. All other
    n-grams never occur as contexts, and get total 0 and backoff 1.
    """
    mass_columns = ("freed", "covered")

    def merge_masses(cells: Cells) -> Columns:
        partial_sums = {
            name: packed.unpack_records(cells, name, np.float64)
            for name in mass_columns
        }
        return layout.cells(0, layout.grams(cells), **partial_sums)

    def update_shard(shard: pa.Table, total_masses: pa.Table) -> Columns:
        counts = packed.unpack_records(shard, "counts", np.int64)
        _, indices = arrays.search_sorted(
            _hash_ngrams(layout.grams(shard)), _hash_ngrams(layout.grams(total_masses))
        )
        sums = (
            packed.unpack_records(total_masses, name, np.float64)
            for name in mass_columns
        )
        totals = np.zeros_like(counts)
        backoffs = np.ones(len(counts))
        totals[indices], backoffs[indices] = compute_weights(counts[indices], *sums)
        grams = packed.unpack_records(shard, "grams", np.uint8)
        return packed.build_shard_row(
            shard, grams=grams, counts=counts, totals=totals, backoffs=backoffs
        )

    schema = f"{ROUTING_SCHEMA}, grams binary, freed binary, covered binary"
    return packed.deliver(
        table,
        packed.aggregate(masses, merge_masses, merge_masses, schema),
        update_shard,
        _TABLE_SCHEMA,
    )


def _hash_ngrams(grams: np.ndarray) -> np.ndarray:
    hashes = np.full(len(grams), arrays.HASH_BASE)
    for ids in grams.T:
        hashes = arrays.mix64(hashes + ids)
    return hashes
