"""Benchmark contamination detection using size-partitioned MinHash containment search.

Containment is the fraction of an item's shingles that occur in a document. Unlike Jaccard
similarity, it doesn't decrease as the document grows. Items are partitioned by size, in powers of
two, and each partition has its own sketch length k; an item's sketch is its k smallest shingle
hashes. A document probes every partition it is large enough to match, using all of its hashes up to
that partition's maximum.

If a match may be missing m of an item's shingles, it contains at least k - m sketch values. k
exceeds every m in its partition, so there are no false negatives. Candidates are then verified by
comparing their exact word shingles.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    expr,
    floor,
    isnotnull,
    md5,
    row_number,
    shiftright,
    struct,
    unhex,
)

from wattledger.llm import arrays
from wattledger.llm import documents as docs
from wattledger.llm.documents import KEY, KEY_SCHEMA
from wattledger.llm.kernels import Columns, map_texts, take_columns
from wattledger.llm.skew import salted_join, prevent_broadcast
from wattledger.llm.storage import checkpoint_to_parquet
from wattledger.operators.prefilter import likely_matches

_WORD_PATTERN = re.compile(r"[^\W_]+")
# Minimum sketch values a candidate must match, so that a single common phrase doesn't qualify.
_MIN_VOTES = 3
# A bitmap filter of the sketch values drops non-matching probes before the shuffle. Its size is
# fixed at 8 MB: a larger benchmark raises the false positive rate but doesn't affect the results.
_FILTER_BITS = 1 << 26
# Batch size for verifying a document against its candidate items.
_ITEMS_PER_BATCH = 1000


@dataclass(frozen=True)
class _MatchCriteria:
    shingle_words: int
    threshold: Fraction

    def needed(self, num_shingles: int) -> int:
        return math.ceil(self.threshold * num_shingles)


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the document-item pairs whose containment is at least `threshold`.

    `benchmark` must have `item_id` and `text`. The result has the document key, `doc_id`, `item_id`
    and `containment`. Texts are tokenized into case-folded runs of letters and digits, so matching
    ignores case and punctuation. An item shorter than one shingle must occur in full.

    Null or empty texts in either table match nothing, and long texts are not truncated. Pairs from
    duplicate rows are deduplicated; items with identical texts are each reported. Null ids are
    preserved, other columns are ignored, and the result is empty if either table is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    criteria = _MatchCriteria(shingle_words, Fraction(str(threshold)))
    digest = unhex(md5(docs.text_or_empty())).alias("item")
    all_items = benchmark.select("item_id", digest, docs.utf8_text())
    unique_items = all_items.drop("item_id").dropDuplicates(["item"])
    sketches = checkpoint_to_parquet(_build_sketches(unique_items, criteria))

    texts = documents.select(*docs.key(), docs.doc_id(), docs.utf8_text())
    probes = checkpoint_to_parquet(_build_probes(texts, sketches))
    candidates = checkpoint_to_parquet(
        salted_join(probes, sketches, ["partition", "minhash"], KEY)
        .groupBy(*KEY, "item", "votes")
        .count()
        .where("count >= votes")
    )
    batch_id = floor(
        row_number().over(Window.partitionBy(KEY).orderBy("item")) / _ITEMS_PER_BATCH
    )
    item_batches = checkpoint_to_parquet(
        salted_join(candidates, unique_items, ["item"], KEY)
        .withColumn("lot", batch_id)
        .groupBy(*KEY, "lot")
        .agg(collect_list(struct("item", "text")).alias("items"))
    )
    candidate_docs = likely_matches(texts, item_batches.select(KEY)).join(
        prevent_broadcast(item_batches), KEY
    )
    matches = checkpoint_to_parquet(_verify_candidates(candidate_docs, criteria))
    return (
        salted_join(matches, all_items.drop("text"), ["item"], KEY)
        .select(*KEY, "doc_id", "item_id", "containment")
        .distinct()
    )


def build_contamination_report(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarise the output of `find_benchmark_items` for each input row.

    Returns `doc_id`, `contaminated`, `n_items`, and the `containment` and `item_id` of the item
    with the highest containment. Ties go to the smallest id. Documents without a match get a
    containment of 0 and a null `item_id`.
    """
    best_match = F.min(struct((-col("containment")).alias("shortfall"), "item_id"))
    match_stats = matches.groupBy(KEY).agg(
        count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        best_match["item_id"].alias("item_id"),
    )
    return (
        documents.select(*docs.key(), docs.doc_id())
        .join(match_stats, KEY, "left")
        .withColumn("contaminated", isnotnull("n_items"))
        .fillna(0, ["n_items", "containment"])
        .select("doc_id", "contaminated", "n_items", "containment", "item_id")
    )


def _tokenize(text: bytes) -> list[str]:
    return _WORD_PATTERN.findall(text.decode(errors="replace").casefold())


def _build_shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[offset:] for offset in range(width))))


def _build_sketches(items: DataFrame, criteria: _MatchCriteria) -> DataFrame:
    """Return one row per item and `minhash` in its sketch.

    `votes` is the number of sketch values a document must match to become a candidate. `partition`
    is the upper bound on the shingle count of the items in that size partition.
    """

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        records = []
        for item, text in zip(batch["item"].to_pylist(), batch["text"].to_pylist()):
            if not (words := _tokenize(text)):
                continue
            width = min(criteria.shingle_words, len(words))
            word_hashes = arrays.hash_words(words)
            _, hashes = arrays.window_hashes(word_hashes, np.array([len(words)]), width)
            hashes = np.unique(hashes.view(np.int64)).tolist()
            partition, min_overlap = 1 << (
                len(hashes) - 1
            ).bit_length(), criteria.needed(len(hashes))
            sketch = hashes[: partition - criteria.needed(partition) + _MIN_VOTES]
            votes = len(sketch) - (len(hashes) - min_overlap)
            records += [
                (item, width, partition, min_overlap, votes, minhash)
                for minhash in sketch
            ]
        if records:
            column_names = ("item", "width", "partition", "needed", "votes", "minhash")
            yield dict(zip(column_names, zip(*records)))

    schema = (
        "item binary, width int, partition long, needed long, votes long, minhash long"
    )
    return map_texts(items, sketch_batch, schema)


def _build_probes(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return each document's distinct shingle hashes that could match a sketch, per partition."""
    # Small enough to collect: one row per power of two, plus one per width below the shingle size.
    partitions = sketches.groupBy("width", "partition").agg(
        F.min("needed"), F.max("minhash")
    )
    bounds_by_width: dict[int, list[list[int]]] = {}
    for width, *bounds in partitions.collect():
        bounds_by_width.setdefault(width, []).append(bounds)
    bitmap = texts.sparkSession.sparkContext.broadcast(_build_bitmap_filter(sketches))

    def emit_probes(batch: pa.RecordBatch) -> Iterator[Columns]:
        words, lengths = arrays.flatten_with_lengths(
            map(_tokenize, batch["text"].to_pylist())
        )
        word_hashes = arrays.hash_words(words)
        doc_indices = arrays.segment_ids(lengths)
        for width, bounds in bounds_by_width.items():
            starts, hashes = arrays.window_hashes(word_hashes, lengths, width)
            slots = hashes.view(np.int64) & (_FILTER_BITS - 1)
            hit_indices = np.flatnonzero(bitmap.value[slots >> 6] >> (slots & 63) & 1)
            hits = np.unique(
                [doc_indices[starts[hit_indices]], hashes.view(np.int64)[hit_indices]],
                axis=1,
            )
            for partition, min_shingles, max_hash in bounds:
                in_bounds = (lengths[hits[0]] - width + 1 >= min_shingles) & (
                    hits[1] <= max_hash
                )
                row_indices, probe_hashes = hits[:, in_bounds]
                yield take_columns(batch, KEY, row_indices) | {
                    "partition": np.full(len(probe_hashes), partition),
                    "minhash": probe_hashes,
                }

    return map_texts(texts, emit_probes, f"{KEY_SCHEMA}, partition long, minhash long")


def _build_bitmap_filter(sketches: DataFrame) -> np.ndarray:
    slots = sketches.select(col("minhash").bitwiseAND(_FILTER_BITS - 1).alias("slot"))
    bits = bit_or(expr("shiftleft(1L, slot & 63)")).alias("bits")
    nonzero_words = (
        slots.groupBy(shiftright("slot", 6).alias("word")).agg(bits).toArrow()
    )
    bitmap = np.zeros(_FILTER_BITS // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _verify_candidates(candidates: DataFrame, criteria: _MatchCriteria) -> DataFrame:
    def verify_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        row_indices, items, containments = [], [], []
        for row_index, row in enumerate(batch.select(["text", "items"]).to_pylist()):
            words = _tokenize(row["text"])
            shingles_by_width = {}
            for item in row["items"]:
                item_words = _tokenize(item["text"])
                width = min(criteria.shingle_words, len(item_words))
                if width not in shingles_by_width:
                    shingles_by_width[width] = _build_shingles(words, width)
                item_shingles = _build_shingles(item_words, width)
                if (
                    overlap := len(item_shingles & shingles_by_width[width])
                ) >= criteria.needed(len(item_shingles)):
                    row_indices.append(row_index)
                    items.append(item["item"])
                    containments.append(overlap / len(item_shingles))
        yield take_columns(batch, [*KEY, "doc_id"], row_indices) | {
            "item": items,
            "containment": containments,
        }

    schema = f"{KEY_SCHEMA}, doc_id long, item binary, containment double"
    return map_texts(candidates, verify_batch, schema)
