"""Find the suffixes of a corpus at which a long maximal repeat can start.

A repeat is maximal only if its occurrences are preceded by different words. The suffix tree
therefore only needs suffixes whose first `window_size` words occur more than once, and not always
after the same word. These are identified by fingerprinting every window. A suffix is truncated
where its windows stop repeating or the next such suffix starts, so a duplicate document yields one
suffix rather than thousands.

Fingerprint collisions only add extra suffixes, since the tree compares the actual words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from wattledger.llm import arrays, packed
from wattledger.llm import documents as docs
from wattledger.llm.arrays import GroupIndex
from wattledger.llm.kernels import Batches, Columns, map_groups, map_texts, take_columns
from wattledger.llm.packed import ROUTING_SCHEMA, Cells
from wattledger.llm.skew import batch_duplicate_rows
from wattledger.llm.storage import checkpoint_to_parquet


class _WindowFingerprints:
    """Word-window fingerprints for a batch of documents, each a shard id plus 32 hash bits."""

    def __init__(self, rows: Cells, window_size: int, n_shards: int):
        self.words, self.lengths = arrays.flatten_with_lengths(
            map(bytes.split, rows["text"].to_pylist())
        )
        self.symbols = arrays.hash_words(self.words)
        self.starts, hashes = arrays.window_hashes(
            self.symbols, self.lengths, window_size
        )
        self.fingerprints = packed.assign_shards(
            hashes, n_shards
        ) << 32 | hashes.astype(np.uint32)


def find_repeated_suffixes(
    documents: DataFrame, window_size: int, chunk_bytes: int
) -> DataFrame:
    """Return each suffix's document key, `start` index, `n_words`, `suffix` text and `digest`."""
    n_shards = docs.count_chunks(docs.estimate_text_bytes(documents), chunk_bytes)
    texts = documents.select(*docs.key(), docs.utf8_text())
    repeated_windows = checkpoint_to_parquet(
        _find_repeated_windows(texts, window_size, n_shards)
    )

    def build_requests(batches: Batches) -> Iterator[Columns]:
        rows = pa.Table.from_batches(batches)
        sorted_keys = np.sort(
            _WindowFingerprints(rows, window_size, n_shards).fingerprints
        )
        unique_keys = sorted_keys[arrays.find_run_starts(sorted_keys)]
        yield packed.cells(
            packed.get_source(rows),
            unique_keys >> 32,
            windows=unique_keys.astype(np.uint32),
        )

    def extract_chunk_suffixes(rows: pa.Table, replies: pa.Table) -> Columns:
        return _extract_suffixes(
            rows, _WindowFingerprints(rows, window_size, n_shards), replies, window_size
        )

    chunks = batch_duplicate_rows(texts).select(
        docs.assign_chunk(n_shards), *texts.columns
    )
    requests = map_groups(
        chunks, "source", build_requests, f"{ROUTING_SCHEMA}, windows binary"
    )
    replies = packed.lookup_in_shards(
        repeated_windows,
        requests,
        _answer_lookups,
        f"{ROUTING_SCHEMA}, windows binary, branching binary",
    )
    schema = (
        f"{docs.KEY_SCHEMA}, start long, n_words long, suffix binary, digest binary"
    )
    return packed.deliver(chunks, replies, extract_chunk_suffixes, schema)


def _find_repeated_windows(
    texts: DataFrame, window_size: int, n_shards: int
) -> DataFrame:
    """Return the windows that occur more than once, and whether their preceding words differ.

    Two occurrences per window are enough: those with the minimum and maximum preceding word hash.
    """

    def emit_windows(rows: pa.RecordBatch) -> Iterator[Columns]:
        windows = _WindowFingerprints(rows, window_size, n_shards)
        preceding = np.roll(windows.symbols, 1)
        # Use a per-document sentinel as the predecessor of each document's first word.
        doc_order, doc_hash = (
            rows[name].to_numpy().view(np.uint64) for name in docs.KEY
        )
        sentinels = (arrays.mix64(doc_order) + doc_hash)[windows.lengths > 0]
        preceding[arrays.segment_positions(windows.lengths) == 0] = sentinels
        keys, predecessors = _min_max_by_key(
            windows.fingerprints, preceding[windows.starts]
        )
        yield packed.cells(
            0, keys >> 32, windows=keys.astype(np.uint32), after=predecessors
        )

    def unpack_occurrences(cells: Cells) -> tuple[np.ndarray, np.ndarray]:
        windows = packed.unpack_records(cells, "windows", np.uint32)
        return windows, packed.unpack_records(cells, "after", np.uint64)

    def merge(partials: Cells) -> Columns:
        windows, predecessors = _min_max_by_key(*unpack_occurrences(partials))
        return packed.build_shard_row(partials, windows=windows, after=predecessors)

    def finalize(merged: Cells) -> Columns:
        windows, predecessors = unpack_occurrences(merged)
        pair_starts = np.flatnonzero(windows[1:] == windows[:-1])
        branching = predecessors[pair_starts] != predecessors[pair_starts + 1]
        return packed.build_shard_row(
            merged, windows=windows[pair_starts], branching=branching
        )

    partials_df = map_texts(
        texts, emit_windows, f"{ROUTING_SCHEMA}, windows binary, after binary"
    )
    return packed.aggregate(
        partials_df,
        merge,
        finalize,
        f"{ROUTING_SCHEMA}, windows binary, branching binary",
    )


def _min_max_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's minimum value and, if the key repeats, its maximum, sorted by key."""
    groups = GroupIndex(keys)
    min_max = np.column_stack(
        [groups.reduce(np.minimum, values), groups.reduce(np.maximum, values)]
    )
    mask = groups.sizes()[:, None] > np.arange(2)
    return np.repeat(groups.keys, 2)[mask.ravel()], min_max[mask]


def _answer_lookups(shard: Cells, requests: Batches) -> Iterator[Columns]:
    repeated = packed.unpack_records(shard, "windows", np.uint32)
    branching = packed.unpack_records(shard, "branching", bool)
    for batch in requests:
        found, indices = arrays.search_sorted(
            repeated, packed.unpack_records(batch, "windows", np.uint32)
        )
        sources = packed.get_record_sources(batch, "windows", repeated.itemsize)[found]
        yield packed.build_replies(
            batch, sources, windows=repeated[indices], branching=branching[indices]
        )


def _extract_suffixes(
    rows: pa.Table, windows: _WindowFingerprints, replies: pa.Table, window_size: int
) -> Columns:
    low_bits = packed.unpack_records(replies, "windows", np.uint32)
    repeated = (
        packed.get_record_sources(replies, "windows", low_bits.itemsize) << 32
        | low_bits
    )

    def mark_window_starts(fingerprints: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(windows.words) + 1, bool)
        mask[windows.starts] = pc.is_in(windows.fingerprints, pa.array(fingerprints))
        return mask

    is_repeated = mark_window_starts(repeated)
    is_branching = mark_window_starts(
        repeated[packed.unpack_records(replies, "branching", bool)]
    )
    starts = np.flatnonzero(is_branching)
    boundaries = np.flatnonzero(is_branching | ~is_repeated)
    ends = boundaries[np.searchsorted(boundaries, starts, "right")] + window_size - 1
    suffixes = [b" ".join(windows.words[start:end]) for start, end in zip(starts, ends)]
    return take_columns(rows, docs.KEY, arrays.segment_ids(windows.lengths)[starts]) | {
        "start": arrays.segment_positions(windows.lengths)[starts],
        "n_words": ends - starts,
        "suffix": suffixes,
        "digest": list(map(xxhash.xxh3_128_digest, suffixes)),
    }
