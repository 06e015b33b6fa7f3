"""Skew handling for joins and aggregations with hot keys or heavily duplicated rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wattledger.llm.storage import checkpoint_to_parquet
from wattledger.operators.prefilter import mark_likely

HOT_KEY_BUCKETS = 2000
MIN_ROWS_PER_BUCKET = 200
MAX_ROWS_PER_BATCH = 1000


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a table that grows with the corpus is never broadcast.

    Spark estimates size from the compressed files, which can be a tenth of the in-memory size.
    """
    return df.hint("merge")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    may_broadcast: bool = False,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, salting the hot keys of `df`.

    A single shuffle-free pass finds the keys that hold more than 1 / `HOT_KEY_BUCKETS` of the rows,
    so there are at most `HOT_KEY_BUCKETS` hot keys. Their rows are salted by a hash of `salt_cols`,
    and only the matching rows of `lookup_df` are replicated. `how` is "inner", "left", "semi" or
    "anti". Spark can broadcast a small enough `lookup_df` only if `may_broadcast` is set.
    """
    lookup_df = lookup_df if may_broadcast else prevent_broadcast(lookup_df)
    key_hash = xxhash64(*keys)
    hashes_df = df.select(key_hash.alias("code"))
    n_rows, top_keys = hashes_df.selectExpr(
        "count(*)", f"approx_top_k(code, {HOT_KEY_BUCKETS})"
    ).first()
    bucket_size = max(n_rows / HOT_KEY_BUCKETS, MIN_ROWS_PER_BUCKET)
    hot_key_salts = {
        key: math.ceil(count / bucket_size)
        for key, count in top_keys
        if count > bucket_size
    }
    if not hot_key_salts:
        return df.join(lookup_df, list(keys), how)

    salt_count_map = expr(
        f"map({', '.join(f'{key}L, {n_salts}L' for key, n_salts in hot_key_salts.items())})"
    )
    n_salts = when(
        key_hash.isin(list(hot_key_salts)), salt_count_map[key_hash]
    ).otherwise(1)
    salted_df = df.withColumn("salt", pmod(xxhash64(*salt_cols), n_salts))
    replicated_df = lookup_df.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")


def batch_duplicate_rows(
    df: DataFrame, lot_rows: int = MAX_ROWS_PER_BATCH
) -> DataFrame:
    """Collapse duplicates into one row per batch of up to `lot_rows`, with a `copies` count.

    Hash partitioning on content cannot spread a heavily duplicated row across tasks. Each batch
    gets its own `lot_hash`, which is deterministic across partitionings and task retries.
    Duplicates are detected from row hashes, so the remaining rows are not shuffled.
    """
    hashed_df = df.withColumn("lot_hash", xxhash64(*df.columns))
    duplicate_hashes = checkpoint_to_parquet(
        hashed_df.groupBy("lot_hash").count().where("count > 1").drop("count")
    )
    single_copy = lit(1).cast("long").alias("copies")
    if duplicate_hashes.isEmpty():
        return hashed_df.select("*", single_copy)

    flagged_df = mark_likely(hashed_df, duplicate_hashes, "is_likely")
    batch_offsets = explode(sequence(lit(0), col("count") - 1, lit(lot_rows)))
    counts_df = flagged_df.where("is_likely").groupBy(hashed_df.columns).count()
    batches_df = counts_df.withColumn("first", batch_offsets).select(
        *df.columns,
        xxhash64("lot_hash", "first").alias("lot_hash"),
        least(col("count") - col("first"), lit(lot_rows)).alias("copies"),
    )
    return (
        flagged_df.where("NOT is_likely")
        .select(*hashed_df.columns, single_copy)
        .union(checkpoint_to_parquet(batches_df))
    )
