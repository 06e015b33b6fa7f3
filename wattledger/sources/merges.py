"""Ways to fold new rows into a stored table such that doing it twice equals doing it once.

Each reads and writes only the partitions that the new rows fall in. Keys must have no nulls, and
rows with the same key must belong to the same partition.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, struct

from wattledger.operators.prefilter import likely_matches, mark_likely
from wattledger.sources.namespace import StoredTable
from wattledger.sources.workspace import materialize

BATCH_COLUMN = "batch_id"


def deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    pick: Callable[[Column, Column], Column] = max_by,
) -> DataFrame:
    """Each key's last row in `order`, or its first with `pick=min_by`.

    As an aggregate it thins out a much-repeated key before the shuffle.
    """
    values = struct(*(column for column in rows.columns if column not in key))
    picked = rows.groupBy(*key).agg(pick(values, struct(*order)).alias("picked"))
    return picked.select(*key, "picked.*").select(*rows.columns)


def find_existing_keys(
    stored: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """The distinct keys that a large table has in common with a few materialized rows.

    A bitmap of the few keys filters the table first. Even where they are too many to broadcast,
    only the stored keys that may be among them are shuffled.
    """
    keys = _align_key_types(stored, rows.select(*key))
    nearby = likely_matches(stored.select(*key), keys)
    return materialize(nearby.join(keys, list(key), "left_semi")).distinct()


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows that match no row of `keys` on its columns."""
    return rows.join(keys, keys.columns, "left_anti").select(*rows.columns)


def split_anti_join(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`without_keys` in two parts: the rows that a bitmap clears in place, and the few others."""
    marked = mark_likely(rows, _align_key_types(rows, keys), "is_likely")
    cleared = marked.where("NOT is_likely")
    suspects = marked.where("is_likely")
    return cleared.drop("is_likely"), anti_join(suspects.drop("is_likely"), keys)


def insert_missing(table: StoredTable, rows: DataFrame, key: Sequence[str]) -> None:
    """Append the rows, which have distinct keys, whose key isn't stored yet."""
    if table.has_files():
        rows = materialize(rows)
        rows = anti_join(rows, find_existing_keys(table.neighbours_of(rows), rows, key))
    table.append(rows)


def replace_keys(table: StoredTable, keys: DataFrame, rows: DataFrame) -> None:
    """Drop the stored rows that have one of `keys`, and add `rows`.

    Only the partitions that `keys` fall in are rewritten. Elsewhere the rows are just appended.
    """

    def rewrite(stored: DataFrame, added: DataFrame) -> None:
        in_place, moved = split_anti_join(stored, keys)
        table.rewrite(moved.unionByName(added.drop(table.column)), kept=in_place)

    if not table.has_files():
        table.append(rows)
    elif table.partition is None:
        rewrite(table.read(), rows)
    else:
        shrinking = table.partitions_of(keys)
        growing = table.partitions_of(rows)
        is_rewritten = table.partition.isin(*shrinking)
        # A rewrite replaces only the partitions that are left with a row.
        if unfilled := (shrinking - growing) & table.partitions():
            table.clear(
                unfilled - table.partitions_of(anti_join(table.read(unfilled), keys))
            )
        if shrinking:
            rewrite(table.read(shrinking), rows.where(is_rewritten))
        if growing - shrinking:
            table.append(rows.where(~is_rewritten))


def upsert(
    table: StoredTable, rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> None:
    """Keep, of each key's stored and new rows, the last in `order`.

    New keys, copies and outdated rows rewrite nothing; only a true correction does.
    """
    latest = deduplicate_by_key(rows, key, order)
    if not table.has_files():
        table.append(latest)
        return
    latest = materialize(latest)
    version = struct(*order)
    stored = table.neighbours_of(latest)
    nearby = likely_matches(stored, _align_key_types(stored, latest.select(*key)))
    rivals = nearby.join(latest, list(key), "left_semi")
    contest = latest.join(
        rivals.select(*key, version.alias("rival")), list(key), "left"
    )
    winners = materialize(contest.where(isnull("rival") | (version > col("rival"))))
    corrected = winners.where(isnotnull("rival")).select(*key)
    replace_keys(table, corrected, winners.select(*rows.columns))


def record_first_seen(
    table: StoredTable, rows: DataFrame, key: Sequence[str], batch_id: int
) -> DataFrame:
    """Record rows in a ledger and return those that this batch was the first to bring.

    Rows with one key must be copies. A replayed batch gets the same answer as it did at first.
    """
    insert_missing(
        table,
        rows.distinct().withColumn(BATCH_COLUMN, _batch_id_literal(batch_id)),
        key,
    )
    return (
        table.neighbours_of(rows)
        .where(col(BATCH_COLUMN) == batch_id)
        .drop(BATCH_COLUMN)
    )


def accumulate_totals(
    table: StoredTable,
    totals: DataFrame,
    key: Sequence[str],
    batch_id: int,
    combine: Mapping[str, Callable[[str], Column]] | None = None,
) -> None:
    """Add a batch's totals, one row per key, to the stored ones.

    Measures are summed unless `combine` names another aggregate. Every stored row remembers the
    last batch in it, and is left alone when that batch is replayed.
    """
    measures = {column: F.sum for column in totals.columns if column not in key}
    measures |= {**(combine or {}), BATCH_COLUMN: F.max}
    totals = totals.withColumn(BATCH_COLUMN, _batch_id_literal(batch_id)).select(
        *key, *measures
    )
    if not table.has_files():
        table.append(totals)
        return
    totals = materialize(totals)
    stored = table.neighbours_of(totals)
    applied = stored.where(col(BATCH_COLUMN) >= batch_id)
    parts = stored.unionByName(anti_join(totals, applied.select(*key)))
    merged = (merge(column).alias(column) for column, merge in measures.items())
    table.rewrite(parts.groupBy(*key).agg(*merged))


def _align_key_types(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Equal values hash alike only in equal types."""
    return keys.select(
        *(col(name).cast(stored.schema[name].dataType) for name in keys.columns)
    )


def _batch_id_literal(batch_id: int) -> Column:
    return lit(batch_id).cast("bigint")
