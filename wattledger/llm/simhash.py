"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from wattledger.llm import documents as docs
from wattledger.llm.components import find_connected_components
from wattledger.llm.documents import KEY, KEY_SCHEMA
from wattledger.llm.kernels import Columns, map_texts, take_columns
from wattledger.llm.pivot_search import find_hamming_pairs
from wattledger.llm.skew import salted_join
from wattledger.llm.storage import checkpoint_to_parquet

SEED = 42

_SHINGLES_PER_BLOCK = 1 << 16


def simhash_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Find connected components of documents whose fingerprints are within `max_distance` bits.

    Returns one row per input row with its key, `doc_id`, `fingerprint` as a signed long,
    `component_id` (the smallest id in its component), and `is_first`, which flags the component's
    first document. The pair search is exact, and fingerprints are deduplicated before it runs.

    Null or empty text has fingerprint 0, which is matched like any other, and long texts are not
    truncated. Null ids sort last, so `component_id` is null only if the component has no other ids.
    Duplicate rows get identical results, and a hash breaks ties between texts that share an id.
    Other columns are ignored, and empty input returns an empty result.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> Iterator[Columns]:
        unsigned = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        signed = np.array(unsigned, np.uint64).view(np.int64)
        yield take_columns(batch, [*KEY, "doc_id"]) | {"fingerprint": signed}

    texts = documents.select(*docs.key(), docs.doc_id(), docs.utf8_text())
    signatures = checkpoint_to_parquet(
        map_texts(
            texts, compute_fingerprints, f"{KEY_SCHEMA}, doc_id long, fingerprint long"
        )
    )
    doc_key = struct(*KEY, "doc_id")
    distinct_df = checkpoint_to_parquet(
        signatures.groupBy("fingerprint").agg(F.min(doc_key).alias("first"))
    )

    components = find_connected_components(
        find_hamming_pairs(distinct_df, max_distance)
    )
    members = checkpoint_to_parquet(
        distinct_df.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    representatives = members.groupBy("root").agg(F.min("first").alias("leader"))
    assignments = salted_join(
        members.drop("first"), representatives, ["root"], ["fingerprint"]
    )
    groups = distinct_df.join(assignments, "fingerprint", "left")
    first_doc = coalesce("leader", "first")
    return salted_join(signatures, groups, ["fingerprint"], KEY).select(
        *signatures.columns,
        first_doc["doc_id"].alias("component_id"),
        (first_doc == doc_key).alias("is_first"),
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the 64-bit SimHash of a text from the XXH64 hashes of its word shingles.

    A bit is set if it is set in over half of the hashes, counting duplicates. Only ASCII letters
    are lowercased. A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BLOCK):
        block = hashes[start : start + _SHINGLES_PER_BLOCK].view(np.uint8)
        bit_counts += np.unpackbits(block).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")
