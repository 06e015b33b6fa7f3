"""Best-fit packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length (Ding et al., 2024). Its pieces,
and all other documents, are hash-partitioned into balanced shards of bounded size. Each shard is a
sample of the full dataset and packs almost as tightly. Planning shuffles only token counts.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)

from wattledger.llm import arrays
from wattledger.llm import documents as docs
from wattledger.llm.documents import KEY, KEY_SCHEMA
from wattledger.llm.kernels import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    take_columns,
)
from wattledger.llm.skew import batch_duplicate_rows
from wattledger.llm.storage import checkpoint_to_parquet
from wattledger.llm.tokenizer import Tokenizer

# Training cost of a sequence in tokens, regardless of padding: a fixed overhead, the sequence
# length, and the attention cost for a model with hidden size 4,096.
SEQUENCE_COSTS = {
    n: 64 + n + n * n / (12 * 4096) for n in (512, 1024, 2048, 4096, 8192)
}

_PIECE_COLUMNS = [*KEY, "doc_id", "token_start", "n_tokens"]
# Duplicate pieces are grouped into batches, sized so that at least this many fit in a shard.
_BATCHES_PER_SHARD = 10


def plan_packing(
    documents: DataFrame,
    tokenizer: Tokenizer,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = 10_000,
) -> DataFrame:
    """Assign every token of every row to exactly one sequence. `costs` is keyed by allowed length.

    Returns one row per piece: its document's key and `doc_id`, its range in the document
    (`token_start`, `n_tokens`), and its placement (`sequence_id`, `capacity`, `offset`).
    Each shard of about `shard_pieces` pieces is packed with `best_fit_decreasing`.

    Every document ends with one extra token, so null or empty text gives a piece of length 1. Long
    texts are split into maximum-length pieces plus a remainder. Equal-length pieces are packed in
    document order, regardless of partitioning. Duplicate rows are each packed, null ids stay null,
    other columns are ignored, and empty input gives empty output.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "Sequence lengths must be positive, and there must be one at least"
        )

    def count_tokens(batches: Batches) -> Iterator[Columns]:
        encode = tokenizer.encoder()
        for batch in batches:
            lengths = [len(encode(text.as_py())) for text in batch["text"]]
            yield take_columns(batch, [*KEY, "doc_id"]) | {"length": lengths}

    texts = documents.select(*docs.key(), docs.doc_id(), docs.utf8_text())
    max_length = lit(max(costs))
    length = col("length")
    pieces = checkpoint_to_parquet(
        map_batches(texts, count_tokens, f"{KEY_SCHEMA}, doc_id long, length long")
        .withColumn("token_start", explode(sequence(lit(0), length - 1, max_length)))
        .withColumn("n_tokens", least(max_length, length - col("token_start")))
        .select(_PIECE_COLUMNS)
    )
    num_shards = docs.count_chunks(pieces.count(), shard_pieces)

    def pack_shard(batches: Batches) -> Iterator[Columns]:
        batched_pieces = pa.Table.from_batches(batches).sort_by(
            [(name, "ascending") for name in _PIECE_COLUMNS]
        )
        shard = batched_pieces.take(
            arrays.segment_ids(batched_pieces["copies"].to_numpy())
        )
        sizes = shard["n_tokens"].to_numpy()
        capacities, bin_items = zip(*best_fit_decreasing(sizes.tolist(), costs))
        piece_indices, bin_counts = arrays.flatten_with_lengths(bin_items)
        starts = np.cumsum(sizes[piece_indices]) - sizes[piece_indices]
        yield take_columns(shard, _PIECE_COLUMNS, piece_indices) | {
            "sequence_id": arrays.segment_ids(bin_counts) * num_shards
            + shard["shard"][0].as_py(),
            "capacity": np.repeat(capacities, bin_counts),
            "offset": starts
            - np.repeat(starts[np.cumsum(bin_counts) - bin_counts], bin_counts),
        }

    batch_size = docs.count_chunks(shard_pieces, _BATCHES_PER_SHARD)
    sharded = batch_duplicate_rows(pieces, batch_size).withColumn(
        "shard", pmod("lot_hash", lit(num_shards))
    )
    schema = f"{KEY_SCHEMA}, doc_id long, token_start long, n_tokens long"
    return map_groups(
        sharded,
        "shard",
        pack_shard,
        f"{schema}, sequence_id long, capacity int, offset int",
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack items into bins of (capacity, item indices). No item may exceed the largest capacity.

    In decreasing size order, each item goes into the open bin it leaves the least free space in. If
    none fits, a new bin is opened with the capacity that would cost least per token once greedily
    filled from the pending items. Finally, each bin is resized to the cheapest capacity that fits.
    """
    pending_sizes = sorted(sizes)
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        size = pending_sizes.pop()
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit_index)
        else:
            cost_per_token = {
                c: costs[c] / _simulate_greedy_fill(c, size, pending_sizes)
                for c in sorted(costs)
                if c >= size
            }
            free_space = min(cost_per_token, key=cost_per_token.get)
            bin_index = len(bins)
            bins.append([])
        bins[bin_index].append(item)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))

    def find_cheapest_capacity(items: list[int]) -> int:
        load = sum(sizes[item] for item in items)
        return min(
            (capacity for capacity in sorted(costs) if capacity >= load), key=costs.get
        )

    return [(find_cheapest_capacity(items), items) for items in bins]


def assemble_sequences(
    documents: DataFrame, plan: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Apply a `plan_packing` plan, returning one row per sequence with `sequence_id` and `capacity`.

    `tokens` holds the unpadded token ids; `doc_ids` and `offsets` give each piece's document and
    start position.
    """

    def tokenize_pieces(batches: Batches) -> Iterator[Columns]:
        encode = tokenizer.encoder()
        for batch in batches:
            tokens = []
            for text, pieces in zip(batch["text"], batch["pieces"].to_pylist()):
                ids = encode(text.as_py())
                tokens += [
                    ids[piece["token_start"] :][: piece["n_tokens"]] for piece in pieces
                ]
            pieces = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
            placements = take_columns(
                pieces, ["sequence_id", "capacity", "offset", "doc_id"]
            )
            yield placements | {"tokens": tokens}

    pieces_by_document = plan.groupBy(KEY).agg(
        collect_list(struct(plan.columns)).alias("pieces")
    )
    texts = documents.select(*docs.key(), docs.utf8_text()).dropDuplicates(KEY)
    schema = (
        "sequence_id long, capacity int, offset int, doc_id long, tokens array<int>"
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
    return (
        map_batches(texts.join(pieces_by_document, KEY), tokenize_pieces, schema)
        .groupBy("sequence_id", "capacity")
        .agg(
            flatten(sorted_pieces["tokens"]).alias("tokens"),
            sorted_pieces["doc_id"].alias("doc_ids"),
            sorted_pieces["offset"].alias("offsets"),
        )
    )


def _simulate_greedy_fill(
    capacity: int, size: int, pending_sizes: Sequence[int]
) -> int:
    """Return a bin's load after adding one item, then repeatedly the largest pending one that fits."""
    load, end = size, len(pending_sizes)
    while end := bisect_right(pending_sizes, capacity - load, hi=end):
        end -= 1
        load += pending_sizes[end]
    return load
