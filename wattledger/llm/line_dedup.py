"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Edits insert, delete or replace whole words, which catches boilerplate with a changed date, name or
typo. Two lines are within k edits only if deleting up to k words from each yields the same variant
(Bocek et al., 2007). A deleted word is either dropped or replaced by a gap placeholder, which
represents a substitution. All lines sharing a variant are then equally close to each other, so
each is joined only to the earliest one, avoiding an all-pairs join.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    inline,
    monotonically_increasing_id,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wattledger.llm import arrays
from wattledger.llm import documents as docs
from wattledger.llm.documents import KEY, KEY_SCHEMA
from wattledger.llm.kernels import Columns, map_texts, take_columns
from wattledger.llm.skew import salted_join, prevent_broadcast
from wattledger.llm.storage import checkpoint_to_parquet

_LINE_KEY = [*KEY, "line_no"]
_LINE_KEY_SCHEMA = f"{KEY_SCHEMA}, line_no int"
_GAP_HASH = arrays.hash_words([b" "])[0]


def remove_repeated_lines(
    documents: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Return all input rows and columns, with duplicate lines removed from `text`.

    Lines are split on `\\n` and ordered by document, then by position. A line is removed if an
    earlier line in the input has the same words, or is within `max_edits` word edits of it and both
    have at least `min_words` words. A line of n words has about (2n)^k / k! variants for k edits.

    Blank lines are kept, as are rows whose lines are all removed; null text stays null. Lines and
    texts are compared in full regardless of length. Null ids sort last, duplicate rows get
    identical results, other columns pass through unchanged, and empty input gives empty output.
    """
    first_occurrences = checkpoint_to_parquet(
        _find_first_occurrences(documents, max_edits, min_words)
    )
    candidates = _find_candidates(documents, first_occurrences)
    unique_lines = first_occurrences.join(
        prevent_broadcast(_find_near_duplicates(candidates, max_edits)),
        _LINE_KEY,
        "anti",
    )
    retained_line_nos = checkpoint_to_parquet(
        unique_lines.groupBy(KEY).agg(collect_list("line_no").alias("kept"))
    )

    def rebuild_text(lines: Column) -> Column:
        blank_line_nos = transform(
            lines, lambda line, i: when(~line.rlike(docs.NON_WHITESPACE_PATTERN), i)
        )
        line_nos = sort_array(
            concat(coalesce("kept", array()), array_compact(blank_line_nos))
        )
        return array_join(transform(line_nos, lambda line_no: lines[line_no]), "\n")

    text = transform(array(split("row.text", "\n")), rebuild_text)[0]
    rows = docs.join_results(documents, retained_line_nos).select(
        col("row").withField("text", text).alias("row")
    )
    return rows.select("row.*")


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`."""
    min_len = min(len(left), len(right))
    prefix_len = next((i for i in range(min_len) if left[i] != right[i]), min_len)
    if prefix_len == min_len:
        return abs(len(left) - len(right)) <= max_edits
    return max_edits > 0 and any(
        is_within_edit_distance(
            left[prefix_len + left_skip :],
            right[prefix_len + right_skip :],
            max_edits - 1,
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )


def _find_first_occurrences(
    documents: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Return the first occurrence of each distinct line, with `sums` if it has at least `min_words`.

    Word hashes are assigned to 2k + 1 buckets and summed per bucket. An edit changes at most two
    sums, so lines within k edits share at least one.
    """
    num_buckets = 2 * max_edits + 1

    def compute_signatures(batch: pa.RecordBatch) -> Iterator[Columns]:
        lines, line_counts = arrays.flatten_with_lengths(
            text.split(b"\n") for text in batch["text"].to_pylist()
        )
        words_by_line = list(map(bytes.split, lines))
        words, word_counts = arrays.flatten_with_lengths(words_by_line)
        word_hashes = arrays.hash_words(words)
        sums = np.tile(np.arange(num_buckets, dtype=np.uint64), len(lines))
        np.add.at(
            sums,
            arrays.segment_ids(word_counts) * num_buckets
            + (word_hashes % num_buckets).astype(int),
            word_hashes,
        )
        non_blank_indices = np.flatnonzero(word_counts)
        is_short = pa.array(word_counts < min_words)
        sums_by_line = pa.FixedSizeListArray.from_arrays(
            sums.view(np.int64), num_buckets, mask=is_short
        )
        yield take_columns(
            batch, KEY, arrays.segment_ids(line_counts)[non_blank_indices]
        ) | {
            "line_no": arrays.segment_positions(line_counts)[non_blank_indices],
            "digest": [
                xxhash.xxh3_128_digest(b" ".join(line))
                for line in words_by_line
                if line
            ],
            "sums": sums_by_line.take(non_blank_indices),
        }

    texts = documents.select(*docs.key(), docs.utf8_text())
    lines = map_texts(
        texts,
        compute_signatures,
        f"{_LINE_KEY_SCHEMA}, digest binary, sums array<long>",
    )
    earliest = F.min(struct(*_LINE_KEY, "sums")).alias("earliest")
    return lines.groupBy("digest").agg(earliest).select("earliest.*")


def _find_candidates(documents: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return the `text` and `rank` of each distinct line that shares a bucket sum with another.

    Only these lines can have near duplicates, so only their variants need to be materialised.
    """
    sums = first_occurrences.select(*_LINE_KEY, explode("sums").alias("sum"))
    shared_sums = checkpoint_to_parquet(
        sums.groupBy("sum").count().where("count > 1").select("sum")
    )
    candidate_line_nos = checkpoint_to_parquet(
        salted_join(sums, shared_sums, ["sum"], _LINE_KEY, "semi")
        .groupBy(KEY)
        .agg(collect_set("line_no").alias("numbers"))
    )

    def select_candidate_lines(lines: Column) -> Column:
        return transform(
            "numbers",
            lambda line_no: struct(
                line_no.alias("line_no"), lines[line_no].alias("text")
            ),
        )

    texts = documents.select(*docs.key(), docs.text_or_empty().alias("whole"))
    lines = texts.join(prevent_broadcast(candidate_line_nos), KEY).select(
        *KEY, inline(transform(array(split("whole", "\n")), select_candidate_lines)[0])
    )
    # The sort has no ties, so the increasing ids stay deterministic across task retries.
    ranked = (
        lines.distinct()
        .orderBy(_LINE_KEY)
        .withColumn("rank", monotonically_increasing_id())
    )
    return checkpoint_to_parquet(ranked.withColumn("text", docs.utf8_text()))


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the line keys of candidates that are within `max_edits` of an earlier candidate."""

    def emit_variants(batch: pa.RecordBatch) -> Iterator[Columns]:
        variant_hashes, metadata = [], []
        for rank, text in zip(batch["rank"].to_pylist(), batch["text"].to_pylist()):
            for hashes, num_dropped, num_gaps in _generate_deletion_variants(
                arrays.hash_words(text.split()), max_edits
            ):
                variant_hashes.append(hashes)
                metadata.append((rank, num_dropped, num_dropped + num_gaps))
                if len(variant_hashes) == 1000:
                    yield _build_variant_rows(variant_hashes, metadata)
                    variant_hashes, metadata = [], []
        if variant_hashes:
            yield _build_variant_rows(variant_hashes, metadata)

    def verify_pairs(batch: pa.RecordBatch) -> Iterator[Columns]:
        pairs = zip(batch["text"].to_pylist(), batch["earlier_text"].to_pylist())
        is_near_duplicate = [
            is_within_edit_distance(left.split(), right.split(), max_edits)
            for left, right in pairs
        ]
        yield take_columns(batch, _LINE_KEY, np.flatnonzero(is_near_duplicate))

    schema = "variant long, rank long, closed byte, deleted byte"
    variants = checkpoint_to_parquet(
        map_texts(candidates.select("rank", "text"), emit_variants, schema)
    )
    # The edit distance is the number of words deleted from one line (`deleted`) plus the number
    # dropped from the other without leaving a gap (`closed`).
    min_rank_by_budget = [
        F.min(when(col("closed") <= n, col("rank"))) for n in range(max_edits + 1)
    ]
    earliest_ranks = checkpoint_to_parquet(
        variants.groupBy("variant")
        .agg(
            array(*min_rank_by_budget).alias("earliest"), F.max("rank").alias("latest")
        )
        .where(col("earliest")[max_edits] < col("latest"))
        .drop("latest")
    )
    earlier_rank = col("earliest")[max_edits - col("deleted")]
    pairs = checkpoint_to_parquet(
        salted_join(variants, earliest_ranks, ["variant"], ["rank"])
        .where(earlier_rank < col("rank"))
        .groupBy("rank")
        .agg(F.min(earlier_rank).alias("earlier"))
        .join(candidates, "rank")
    )
    earlier_lines = candidates.select(
        col("rank").alias("earlier"), col("text").alias("earlier_text")
    )
    return map_texts(
        salted_join(pairs, earlier_lines, ["earlier"], ["rank"]),
        verify_pairs,
        _LINE_KEY_SCHEMA,
    )


def _build_variant_rows(
    variant_hashes: list[np.ndarray], metadata: list[tuple[int, int, int]]
) -> Columns:
    rank, num_dropped, num_deleted = np.repeat(
        np.array(metadata).T, list(map(len, variant_hashes)), axis=1
    )
    variant = np.concatenate(variant_hashes).view(np.int64)
    return {
        "variant": variant,
        "rank": rank,
        "closed": num_dropped,
        "deleted": num_deleted,
    }


def _generate_deletion_variants(
    word_hashes: np.ndarray, max_deletions: int
) -> Iterator[tuple[np.ndarray, int, int]]:
    """Yield hashes of a line and all its variants, with the number of dropped words and of gaps."""

    def delete_words(
        line: np.ndarray, start: int, num_dropped: int, num_gaps: int
    ) -> Iterator[tuple]:
        prefixes = arrays.prefix_hashes(line)
        before = prefixes[:-1]
        after = prefixes[-1] - prefixes[1:]
        gap = _GAP_HASH * arrays.powers(arrays.HASH_BASE, len(line))
        yield (before + after * arrays.INVERSE_HASH_BASE)[
            start:
        ], num_dropped + 1, num_gaps
        yield (before + gap + after)[start:], num_dropped, num_gaps + 1
        if num_dropped + num_gaps + 1 < max_deletions:
            for i in range(start, len(line)):
                with_gap = np.where(np.arange(len(line)) == i, _GAP_HASH, line)
                yield from delete_words(
                    np.delete(line, i), i, num_dropped + 1, num_gaps
                )
                yield from delete_words(with_gap, i + 1, num_dropped, num_gaps + 1)

    yield arrays.prefix_hashes(word_hashes)[-1:], 0, 0
    if max_deletions:
        yield from delete_words(word_hashes, 0, 0, 0)
