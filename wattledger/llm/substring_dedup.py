"""Deduplicate long passages across documents using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine, but suffixes that share a prefix form an
independent subtree (Mansour et al., 2011). Each suffix is partitioned by its shortest prefix whose
group fits in memory, so frequent prefixes are split further than rare ones. Tasks then build the
subtrees, whose deep internal nodes correspond to the repeats.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    length,
    min_by,
    posexplode,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
)

from wattledger.llm import documents as docs
from wattledger.llm.documents import KEY
from wattledger.llm.kernels import (
    Batches,
    Columns,
    map_groups,
    map_texts,
    get_shuffle_partitions,
    take_columns,
)
from wattledger.llm.repeat_suffixes import find_repeated_suffixes
from wattledger.llm.skew import salted_join, prevent_broadcast
from wattledger.llm.storage import checkpoint_to_parquet
from wattledger.llm.suffix_tree import longest_earlier_repeats

_SPANS = "array<struct<start: long, end: long>>"
_NEGLIGIBLE_BYTES = 16 << 10


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    subtree_bytes: int = 1 << 20,
    chunk_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur in a document with a lower id.

    Returns one row per input row with its `doc_id`, the remaining `text`, the original `n_words`,
    `n_removed`, and the `removed` spans as maximal, zero-based, half-open ranges of word positions.
    Words are matched against the original input, without normalisation and across line breaks.
    Removing a span also removes its trailing whitespace; all other bytes are preserved.

    `subtree_bytes` limits the total suffix size of a subtree, and `chunk_bytes` limits the text a
    task processes at once. Neither affects the result, and longer texts are not truncated.

    Repeats within a document, or between rows with the same id, are kept. Null ids sort last. Null
    text becomes an empty string, other columns are ignored, and empty input returns an empty
    result.
    """
    spans = checkpoint_to_parquet(
        _find_repeated_spans(documents, min_words, subtree_bytes, chunk_bytes)
    )
    texts = documents.select(*docs.key(), docs.doc_id(), docs.utf8_text())
    schema = f"doc_id long, text binary, n_words long, n_removed long, removed {_SPANS}"
    deduped_df = map_texts(
        texts.join(prevent_broadcast(spans), KEY, "left"),
        _remove_spans_from_batch,
        schema,
    )
    return deduped_df.withColumn("text", col("text").cast("string"))


def _find_repeated_spans(
    documents: DataFrame, min_words: int, subtree_bytes: int, chunk_bytes: int
) -> DataFrame:
    occurrences = checkpoint_to_parquet(
        find_repeated_suffixes(documents, min_words, chunk_bytes)
    )
    # Deduplicate identical suffixes into one leaf, regardless of how many copies a text has.
    leaves = checkpoint_to_parquet(
        occurrences.groupBy("digest", "suffix").agg(F.min("doc_order").alias("first"))
    )
    prefixed_df = checkpoint_to_parquet(
        _with_partition_prefix(leaves, min_words, subtree_bytes)
    )
    fits_in_task = col("prefix").isNotNull()
    repeats = _find_subtree_repeats(prefixed_df.where(fits_in_task)).unionByName(
        _find_oversized_subtree_repeats(prefixed_df.where(~fits_in_task), min_words)
    )

    positions = occurrences.drop("suffix")
    is_duplicate = col("doc_order") > col("first")
    match_length = when(is_duplicate, col("n_words")).otherwise(col("shared"))
    span = struct("start", (col("start") + match_length).alias("end"))
    return (
        salted_join(positions, repeats, ["digest"], [*KEY, "start"])
        .where(match_length >= min_words)
        .groupBy(KEY)
        .agg(sort_array(collect_set(span)).alias("spans"))
    )


def _with_partition_prefix(
    leaves: DataFrame, min_words: int, subtree_bytes: int
) -> DataFrame:
    """Add `prefix`, a hash of the shortest prefix (1, 2, 4... words) whose group fits in a task.

    Groups are also capped at the average partition size to avoid stragglers. A prefix longer than
    `min_words` would split a repeat's occurrences across groups, so `prefix` is null in that case.
    """
    total_bytes = leaves.agg(F.sum(length("suffix"))).first()[0] or 0
    max_group_bytes = min(
        subtree_bytes,
        max(total_bytes // get_shuffle_partitions(leaves), _NEGLIGIBLE_BYTES),
    )
    prefix_lengths = sorted(
        {min(2**power, min_words) for power in range(min_words.bit_length() + 1)}
    )
    suffix = col("suffix").cast("string")
    hashes = array(
        *(xxhash64(substring_index(suffix, " ", n_words)) for n_words in prefix_lengths)
    )
    prefixes = leaves.select(
        "digest",
        length("suffix").alias("size"),
        posexplode(hashes).alias("level", "prefix"),
    )
    group_sizes = prefixes.groupBy("prefix").agg(F.sum("size").alias("size"))
    oversized_prefixes = checkpoint_to_parquet(
        group_sizes.where(col("size") > max_group_bytes).select("prefix")
    )
    shortest_prefixes = (
        prefixes.join(oversized_prefixes, "prefix", "anti")
        .groupBy("digest")
        .agg(min_by("prefix", "level").alias("prefix"))
    )
    return leaves.join(shortest_prefixes, "digest", "left")


def _find_subtree_repeats(leaves: DataFrame) -> DataFrame:
    """Compute `shared`, each leaf's longest prefix match in words with an earlier document."""

    def process_subtree(batches: Batches) -> Iterator[Columns]:
        group = pa.Table.from_batches(batches)
        match_lengths = longest_earlier_repeats(
            group["suffix"].to_pylist(), group["first"].to_pylist()
        )
        yield take_columns(group, ["digest", "first"]) | {"shared": match_lengths}

    return map_groups(
        leaves, "prefix", process_subtree, "digest binary, first long, shared long"
    )


def _find_oversized_subtree_repeats(leaves: DataFrame, min_words: int) -> DataFrame:
    """Compute `shared` for subtrees too large for a task, e.g. a passage with many continuations.

    Emits one row per (node, leaf) pair at depth `min_words` or more and aggregates them in Spark.
    """

    def explode_paths(rows: pa.RecordBatch) -> Iterator[Columns]:
        leaf_indices, depths, nodes = [], [], []
        for index, suffix in enumerate(rows["text"].to_pylist()):
            hasher = xxhash.xxh3_128()
            for depth, word in enumerate(suffix.split(), start=1):
                hasher.update(word + b" ")
                if depth >= min_words:
                    leaf_indices.append(index)
                    depths.append(depth)
                    nodes.append(hasher.digest())
        yield take_columns(rows, ["digest", "first"], leaf_indices) | {
            "depth": depths,
            "node": nodes,
        }

    node_leaf_pairs = map_texts(
        leaves.withColumnRenamed("suffix", "text"),
        explode_paths,
        "digest binary, first long, depth long, node binary",
    )
    nodes = node_leaf_pairs.groupBy("node").agg(F.min("first").alias("earliest"))
    match_length = when(col("earliest") < col("first"), col("depth")).otherwise(0)
    return (
        salted_join(node_leaf_pairs, nodes, ["node"], ["digest"])
        .groupBy("digest", "first")
        .agg(F.max(match_length).alias("shared"))
    )


def _remove_spans_from_batch(rows: pa.RecordBatch) -> Iterator[Columns]:
    texts = rows["text"].to_pylist()
    removed_spans = [_merge_spans(spans or []) for spans in rows["spans"].to_pylist()]
    yield {
        "doc_id": rows["doc_id"],
        "text": [
            _remove_spans(text, spans) if spans else text
            for text, spans in zip(texts, removed_spans)
        ],
        "n_words": [len(text.split()) for text in texts],
        "n_removed": [
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
        "removed": removed_spans,
    }


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [0, *word_offsets[np.ravel(spans)], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
