"""A distributed vocabulary that maps words to compact integer IDs and encodes a corpus with them.

Words are ASCII-lowercased and identified by a 64-bit hash. The vocabulary is stored as a sharded,
packed table, so it has no size limit and is never broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit

from wattledger.llm import arrays, packed
from wattledger.llm import documents as docs
from wattledger.llm.arrays import GroupIndex
from wattledger.llm.kernels import Batches, Columns, map_groups, map_texts
from wattledger.llm.packed import ROUTING_SCHEMA, Cells
from wattledger.llm.skew import batch_duplicate_rows
from wattledger.llm.storage import checkpoint_to_parquet

UNKNOWN, END, FIRST_WORD = range(3)
CHUNK_BYTES = 5 << 20


@dataclass(frozen=True)
class IdCodec:
    """Packs IDs into the minimum number of bytes needed for the largest ID."""

    id_bytes: int

    def pack(self, ids: np.ndarray) -> np.ndarray:
        """Return the little-endian bytes of each ID along a new last axis."""
        return np.ascontiguousarray(ids, "<u8")[..., None].view(np.uint8)[
            ..., : self.id_bytes
        ]

    def unpack(self, cells: Cells, column: str) -> np.ndarray:
        """Decode the IDs packed in a binary column."""
        raw_bytes = packed.unpack_records(cells, column, np.uint8).reshape(
            -1, self.id_bytes
        )
        padded = np.zeros((len(raw_bytes), 8), np.uint8)
        padded[:, : self.id_bytes] = raw_bytes
        return padded.view("<u8").ravel()


@dataclass(frozen=True)
class Vocabulary:
    """Shards of sorted word hashes. A word's ID is derived from its shard and its index in it."""

    table: DataFrame
    shards: int
    codec: IdCodec

    @classmethod
    def learn(
        cls, documents: DataFrame, chunk_bytes: int = CHUNK_BYTES
    ) -> "Vocabulary":
        """Build a vocabulary that assigns an ID to every distinct word in the documents."""
        # Most words repeat within a chunk, so one shard can hold several chunks' distinct words.
        n_shards = docs.count_chunks(
            docs.estimate_text_bytes(documents), 3 * chunk_bytes
        )

        def emit_words(batch: pa.RecordBatch) -> Iterator[Columns]:
            yield _shard_words(0, batch, n_shards)

        def merge_words(cells: Cells) -> Columns:
            hashes = np.sort(packed.unpack_records(cells, "words", np.uint64))
            return packed.build_shard_row(
                cells, words=hashes[arrays.find_run_starts(hashes)]
            )

        schema = f"{ROUTING_SCHEMA}, words binary"
        sharded_words = map_texts(
            documents.select(docs.utf8_text()), emit_words, schema, chunk_bytes
        )
        table = checkpoint_to_parquet(
            packed.aggregate(sharded_words, merge_words, merge_words, schema)
        )
        max_shard_size = (table.agg(F.max(length("words"))).first()[0] or 0) // 8
        id_bits = (FIRST_WORD + max_shard_size * n_shards).bit_length()
        return cls(table, n_shards, IdCodec(docs.count_chunks(id_bits, 8)))

    def encode(
        self, documents: DataFrame, held_out: Column, chunk_bytes: int = CHUNK_BYTES
    ) -> DataFrame:
        """Encode documents as IDs, with `UNKNOWN` for unseen words and `END` after each document.

        Returns one row per chunk: the chunk ID as `source`, the packed `tokens`, and the ordered
        `documents`, each with `doc_id`, `held_out`, `n_tokens` and its duplicate count, `copies`.
        """
        n_shards, codec = self.shards, self.codec

        def build_requests(batches: Batches) -> Iterator[Columns]:
            rows = pa.Table.from_batches(batches)
            yield _shard_words(packed.get_source(rows), rows, n_shards)

        def lookup_ids(shard: Cells, requests: Batches) -> Iterator[Columns]:
            shard_hashes = packed.unpack_records(shard, "words", np.uint64)
            for batch in requests:
                found, indices = arrays.search_sorted(
                    shard_hashes, packed.unpack_records(batch, "words", np.uint64)
                )
                ids = np.full(len(found), UNKNOWN)
                ids[found] = FIRST_WORD + indices * n_shards + packed.get_target(batch)
                sources = packed.get_record_sources(
                    batch, "words", shard_hashes.itemsize
                )
                yield packed.build_replies(batch, sources, ids=codec.pack(ids))

        def encode_chunk(rows: pa.Table, replies: pa.Table) -> Columns:
            hashes, indices, lengths = _index_words(rows)
            ids = codec.unpack(replies, "ids")[GroupIndex(hashes).membership()]
            tokens = np.insert(ids[indices], np.cumsum(lengths), END)
            metadata = rows.drop_columns(["source", "text"]).append_column(
                "n_tokens", [lengths + 1]
            )
            return {
                "source": [packed.get_source(rows)],
                "documents": [metadata.to_pylist()],
                "tokens": [codec.pack(tokens).tobytes()],
            }

        is_held_out = coalesce(held_out, lit(False)).alias("held_out")
        texts = documents.select(docs.doc_id(), is_held_out, docs.utf8_text())
        chunk_id = docs.assign_chunk(
            docs.count_chunks(docs.estimate_text_bytes(documents), chunk_bytes)
        )
        chunks = batch_duplicate_rows(texts).select(chunk_id, *texts.columns, "copies")
        requests = map_groups(
            chunks, "source", build_requests, f"{ROUTING_SCHEMA}, words binary"
        )
        replies = packed.lookup_in_shards(
            self.table, requests, lookup_ids, f"{ROUTING_SCHEMA}, ids binary"
        )
        documents_type = "array<struct<doc_id: long, held_out: boolean, n_tokens: long, copies: long>>"
        schema = f"source int, documents {documents_type}, tokens binary"
        return checkpoint_to_parquet(
            packed.deliver(chunks, replies, encode_chunk, schema)
        )


def _index_words(rows: Cells) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each word's index into them, and each text's word count."""
    texts = pa.chunked_array(rows["text"]).combine_chunks().view(pa.string())
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    # Leading or trailing whitespace produces empty strings.
    is_word = pc.not_equal(split.flatten(), "")
    words = split.flatten().filter(is_word).view(pa.binary()).dictionary_encode()
    lengths = np.bincount(
        split.value_parent_indices().filter(is_word), minlength=len(texts)
    )
    return (
        arrays.hash_words(words.dictionary.to_numpy(False)),
        words.indices.to_numpy(),
        lengths,
    )


def _shard_words(source: int, rows: Cells, n_shards: int) -> Columns:
    hashes = GroupIndex(_index_words(rows)[0]).keys
    return packed.cells(source, packed.assign_shards(hashes, n_shards), words=hashes)
