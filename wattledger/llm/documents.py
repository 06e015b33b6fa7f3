"""Document schema conventions and helpers shared by all operators.

A documents table must have `doc_id` and `text`; operators ignore all other columns, whatever their
names. Words are delimited by ASCII whitespace, and a null text has no words.

Documents are ordered by `KEY`: by id with nulls last, then by a hash of the text. Rows with the
same id and text represent the same document: they get identical results, and neither is treated as
an earlier duplicate of the other.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    octet_length,
    pmod,
    split,
    struct,
    xxhash64,
)

from wattledger.llm.skew import prevent_broadcast

KEY = ["doc_order", "doc_hash"]
KEY_SCHEMA = "doc_order long, doc_hash long"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

_MAX_DOC_ORDER = 2**63 - 1
_MIN_ROW_BYTES = 64


def doc_id() -> Column:
    """Return `doc_id` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def key() -> list[Column]:
    """Return the expressions for the `KEY` columns, which are never null."""
    return [
        coalesce(doc_id(), lit(_MAX_DOC_ORDER)).alias("doc_order"),
        xxhash64(col("text").cast("string")).alias("doc_hash"),
    ]


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def utf8_text() -> Column:
    """Return `text` as UTF-8 bytes, on which Python's `split()` and `lower()` are ASCII-only."""
    return text_or_empty().cast("binary").alias("text")


def words(text: Column) -> Column:
    """Split a text into words on ASCII whitespace, without normalising them."""
    return array_remove(split(text, f"{WHITESPACE_PATTERN}+"), "")


def fold(num_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of the id as a string, modulo `num_folds`."""
    return crc32(doc_id().cast("string")) % num_folds


def estimate_text_bytes(documents: DataFrame) -> int:
    """Estimate the total text size in bytes, counting at least `_MIN_ROW_BYTES` per row."""
    row_bytes = greatest(octet_length(text_or_empty()), lit(_MIN_ROW_BYTES))
    return documents.agg(F.sum(row_bytes)).first()[0] or 0


def count_chunks(total_size: int, chunk_size: int) -> int:
    """Return the number of chunks needed to hold `total_size`, with a minimum of 1."""
    return max(1, math.ceil(total_size / chunk_size))


def assign_chunk(num_chunks: int) -> Column:
    """Assign each row from `batch_duplicate_rows` to one of `num_chunks` evenly sized chunks."""
    return pmod("lot_hash", lit(num_chunks)).cast("int").alias("source")


def without(documents: DataFrame, excluded: DataFrame, once: bool = False) -> DataFrame:
    """Anti-join the documents against `excluded` on `KEY`, preserving all their columns.

    If `once` is set, also deduplicate the result on `KEY`.
    """
    remaining = _wrap_as_struct(documents).join(
        prevent_broadcast(excluded.select(KEY)), KEY, "anti"
    )
    return (remaining.dropDuplicates(KEY) if once else remaining).select("row.*")


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join `results` on `KEY`, nesting each document in a `row` struct to avoid name clashes."""
    return _wrap_as_struct(documents).join(prevent_broadcast(results), KEY, "left")


def _wrap_as_struct(documents: DataFrame) -> DataFrame:
    return documents.select(*key(), struct("*").alias("row"))
