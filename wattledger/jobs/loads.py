"""Load jobs for the stored tables: an initial full load, then hourly incremental appends."""

import datetime as dt
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from wattledger.functions import utc
from wattledger.operators.deliveries import FEEDS, Feed
from wattledger.operators.targets import Goal, baseline_targets
from wattledger.portfolio import Portfolio
from wattledger.session import run_concurrently
from wattledger.sources.namespace import Namespace, StoredTable
from wattledger.sources.readers import has_table, read_table
from wattledger.sources.workspace import materialize

HISTORY_START = dt.date(2024, 1, 1)
LOAD_MODES = ("seed", "append")

# Maps each of the five stored tables to the column summed for its control total.
CONTROL_COLUMNS = {
    "facilities": "floor_area_sqm",
    "emission_factors": "kgco2e_per_kwh",
    "targets": "baseline_tco2e",
    "weather": "temp_c",
    "energy_readings": "electricity_kwh",
}


def run_load(
    mode: str,
    inputs: Portfolio,
    namespace: Namespace,
    now: dt.datetime,
    history_start: dt.date = HISTORY_START,
) -> DataFrame:
    """Run the load in `seed` or `append` mode and return its report."""
    if mode == "seed":
        seed_tables(inputs, namespace, now, history_start)
        return summarize_tables(namespace.spark, namespace.name)
    if mode == "append":
        return append_feeds(inputs, namespace, now, history_start)
    raise ValueError(f"Unknown mode {mode!r}; expected one of {LOAD_MODES}")


def seed_tables(
    inputs: Portfolio,
    namespace: Namespace,
    now: dt.datetime,
    history_start: dt.date = HISTORY_START,
) -> None:
    """Overwrite all five stored tables, loading complete hours from `history_start` up to `now`.

    Targets are rebuilt from those readings, with the first year of history as the baseline.
    """
    for table in CONTROL_COLUMNS:
        output_prefix = f"{namespace.folder(table).uri_path()}/"
        if any(output_prefix in file for file in inputs.table(table).inputFiles()):
            raise ValueError(f"{namespace.name}.{table} can't be seeded from itself")

    def read_history(feed: Feed) -> DataFrame:
        is_on_or_after_start = col(feed.ts) >= utc.timestamp_lit(history_start)
        return inputs.table(feed.table).where(
            is_on_or_after_start & _is_complete_hour(feed, now)
        )

    seed_inputs = inputs.replacing(**{feed.table: read_history(feed) for feed in FEEDS})
    tables_to_copy = [table for table in CONTROL_COLUMNS if table != "targets"]
    goal = Goal(history_start.year)
    run_concurrently(
        namespace.spark,
        lambda: overwrite_tables(seed_inputs, namespace, tables_to_copy),
        lambda: namespace.table("targets").overwrite(
            baseline_targets(seed_inputs, goal)
        ),
    )


def overwrite_tables(
    inputs: Portfolio, namespace: Namespace, tables: Iterable[str]
) -> None:
    """Overwrite the given stored tables with the input tables of the same name."""
    feeds_by_table = {feed.table: feed for feed in FEEDS}

    def overwrite_table(name: str) -> None:
        table = (
            feeds_by_table[name].stored_in(namespace)
            if name in feeds_by_table
            else namespace.table(name)
        )
        table.overwrite(inputs.table(name))

    run_concurrently(
        namespace.spark, *(partial(overwrite_table, name) for name in tables)
    )


def rebuild_targets(
    portfolio: Portfolio, namespace: Namespace, goal: Goal = Goal()
) -> DataFrame:
    """Rebuild the stored targets from measured baselines and return them."""
    table = namespace.table("targets")
    table.rewrite(baseline_targets(portfolio, goal))
    return table.read()


def append_feeds(
    inputs: Portfolio,
    namespace: Namespace,
    now: dt.datetime,
    history_start: dt.date = HISTORY_START,
    per_series: bool = False,
) -> DataFrame:
    """Run `append_new` for the weather and readings feeds, returning one report row per feed."""
    args = inputs, namespace, now, history_start, per_series
    tasks = (partial(append_new, feed, *args) for feed in FEEDS)
    return reduce(DataFrame.unionByName, run_concurrently(namespace.spark, *tasks))


def append_new(
    feed: Feed,
    inputs: Portfolio,
    namespace: Namespace,
    now: dt.datetime,
    history_start: dt.date = HISTORY_START,
    per_series: bool = False,
) -> DataFrame:
    """Append a feed's complete hours between the high watermark and `now`, and report row counts.

    Each table's watermark is its own latest stored hour, so reruns are idempotent even after a
    failure between two tables. With `per_series`, each meter or city has its own watermark
    instead, which lets a lagging series catch up but requires a full table scan. If there is no
    watermark yet, all hours from `history_start` are loaded.
    """
    table = feed.stored_in(namespace)
    received_df = inputs.table(feed.name).where(
        col("received_ts") <= utc.timestamp_lit(now)
    )
    deliveries = feed.well_keyed(received_df).where(_is_complete_hour(feed, now))
    first_new_hour = coalesce(
        utc.add_hours("stored_through", 1), utc.timestamp_lit(history_start)
    )
    new_df = _with_high_watermark(deliveries, feed, table, per_series).where(
        col(feed.ts) >= first_new_hour
    )
    rows_before = table.read().count() if table.exists() else 0
    batch_df = materialize(feed.latest_rows(new_df))
    if not (table.exists() and batch_df.isEmpty()):
        table.append_whole(batch_df)
    report = batch_df.agg(
        lit(feed.table).alias("table_name"),
        lit(rows_before).cast("bigint").alias("rows_before"),
        count("*").alias("rows_added"),
        (count("*") + rows_before).alias("rows_after"),
        _get_latest_hour(feed, table).scalar().alias("last_ts"),
        zeroifnull(F.sum(CONTROL_COLUMNS[feed.table])).alias("added_sum"),
    )
    return materialize(report)


def summarize_tables(
    spark: SparkSession, source: str, tables: Iterable[str] = CONTROL_COLUMNS
) -> DataFrame:
    """Return each table's row count, time range and control total; all null for a missing table."""
    ts_cols = {feed.table: feed.ts for feed in FEEDS}

    def summarize_table(table: str) -> DataFrame:
        if has_table(spark, source, table):
            df = read_table(spark, source, table)
            count_expr = "count(*)"
            ts_expr = ts_cols.get(table, "NULL")
            control_expr = CONTROL_COLUMNS.get(table, "NULL")
        else:
            df = spark.range(0)
            count_expr = "NULL"
            ts_expr = "NULL"
            control_expr = "NULL"
        return df.selectExpr(
            f"'{table}' AS table_name",
            f"bigint({count_expr}) AS n_rows",
            f"min(timestamp({ts_expr})) AS first_ts",
            f"max(timestamp({ts_expr})) AS last_ts",
            f"sum(double({control_expr})) AS value_sum",
        )

    return reduce(DataFrame.unionByName, map(summarize_table, tables))


def _is_complete_hour(feed: Feed, now: dt.datetime) -> Column:
    return col(feed.ts) < utc.timestamp_lit(
        utc.as_utc(now).replace(minute=0, second=0, microsecond=0)
    )


def _get_latest_hour(feed: Feed, table: StoredTable) -> DataFrame:
    """Return the table's maximum timestamp, reading only its latest partition."""
    return table.read(sorted(table.partitions())[-1:]).agg(F.max(feed.ts))


def _with_high_watermark(
    df: DataFrame, feed: Feed, table: StoredTable, per_series: bool
) -> DataFrame:
    """Add `stored_through`, the latest stored hour per table or per series (null if none)."""
    if not table.has_files():
        return df.withColumn("stored_through", lit(None).cast("timestamp"))
    if not per_series:
        return df.withColumn("stored_through", _get_latest_hour(feed, table).scalar())
    watermarks = (
        table.read().groupBy(*feed.series).agg(F.max(feed.ts).alias("stored_through"))
    )
    return df.join(materialize(watermarks), list(feed.series), "left")
