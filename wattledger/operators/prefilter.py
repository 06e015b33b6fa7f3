"""Prefilter a large table before a shuffle when only a few of its keys are needed.

The keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), which can be broadcast
regardless of the key count. There are no false negatives. The false positive rate is about the
number of keys divided by `BITS`, so downstream steps must tolerate non-matching rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    xxhash64,
    zeroifnull,
)

# Stored as one 64-bit word per row, the bitmap has at most about a million rows.
BITS = 1 << 26


def mark_likely(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column `name` that flags rows that may match a row in `keys`.

    `rows` must contain every column of `keys`, with the same data types.
    """
    bit_index = xxhash64(*keys.columns).bitwiseAND(BITS - 1)
    word_index = shiftright(bit_index, 6).alias("bitmap_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index).agg(bit_or(bit_mask).alias("bitmap_bits"))
    is_set = zeroifnull("bitmap_bits").bitwiseAND(bit_mask) != 0
    joined = rows.select("*", word_index).join(broadcast(bitmap), "bitmap_word", "left")
    return joined.select(*rows.columns, is_set.alias(name))


def likely_matches(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows flagged by `mark_likely`, which may include false positives."""
    return mark_likely(rows, keys, "is_likely").where("is_likely").drop("is_likely")
