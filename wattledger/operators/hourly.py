"""Build hourly series without shuffling one row per hour.

Grouping by site and hour barely reduces the row count. Instead, each task pre-aggregates its rows
into blocks of consecutive hours, with one array slot per hour. Duplicates and a site's meters are
combined before the shuffle, keys are shuffled once per block, and joins and windows process far
fewer rows. The blocks are exploded last.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    struct,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wattledger.functions import utc
from wattledger.operators import hour_sums
from wattledger.operators.totals import DEGREE_HOURS, ENERGY, hour_mask
from wattledger.sources.workspace import materialize

# Every row is evaluated against every slot's filter, so blocks with several measures stay short.
_JOINED_BLOCK_HOURS = 8

# For the weather join, readings are shuffled as arrays that each cover a span of this many hours.
_SPAN_HOURS = 64 * _JOINED_BLOCK_HOURS

# Target readings per bucket (`lot`), which share one copy of their city's weather, and per task.
_LOT_ROWS = 250_000
_ROWS_PER_TASK = 500_000

# Number of bucket IDs reserved for each series.
_MAX_BUCKETS = 1024

# Number of rows a task buffers before aggregating them into arrays.
_AGGREGATION_BATCH_ROWS = 250_000

# Rows per compression batch, large enough to hold several per series even for time-ordered input.
_COMPRESSED_ROWS = 1_000_000

# Broadcast bucket assignments for up to this many series (tens of MB) to avoid a readings shuffle.
_BROADCAST_SERIES = 500_000


def pack_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group rows by key within each batch of a partition, collecting other columns into arrays.

    The arrays preserve nulls and stay aligned. A key may appear in several output rows: unlike
    `collect_list`, this never sorts, spills or shuffles.
    """
    keys = list(keys)
    values = [column for column in rows.columns if column not in keys]
    schema = rows.select(
        *keys, *(array(column).alias(column) for column in values)
    ).schema

    def pack_batch(table: pa.Table) -> pa.Table:
        groups = table.group_by(keys, use_threads=False)
        lists = groups.aggregate([(column, "list") for column in values])
        ordered = lists.select([*keys, *(f"{column}_list" for column in values)])
        return ordered.rename_columns([*keys, *values])

    return _aggregate_in_batches(rows, pack_batch, schema, _AGGREGATION_BATCH_ROWS)


def _compress_hours(
    rows: DataFrame, keys: Sequence[str], ts_col: str, values: Sequence[str]
) -> DataFrame:
    """Like `pack_rows`, but store each chunk of a series in `piece` as compressed `hour_sums`."""
    keys = list(keys)

    def compress_batch(table: pa.Table) -> pa.Table:
        sums = hour_sums.from_rows(table, values)
        indexed = table.select(keys).append_column(
            "row", pa.array(np.arange(len(table)))
        )
        series = indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
        series_sums = (
            sums.take(indices, axis=1) for indices in series["row_list"].to_numpy()
        )
        chunks = [
            hour_sums.compress(hour_sums.sum_by_hour(part)) for part in series_sums
        ]
        return series.select(keys).append_column("piece", pa.array(chunks))

    value_cols = (col(name).cast("double") for name in values)
    hours = rows.select(*keys, utc.to_epoch_hour(ts_col).alias("hour"), *value_cols)
    schema = rows.select(*keys, lit(b"").alias("piece")).schema
    return _aggregate_in_batches(hours, compress_batch, schema, _COMPRESSED_ROWS)


def _aggregate_in_batches(
    rows: DataFrame,
    agg_func: Callable[[pa.Table], pa.Table],
    schema: StructType,
    batch_size: int,
) -> DataFrame:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_rows += batch.num_rows
            if n_rows >= batch_size:
                yield from agg_func(pa.Table.from_batches(buffer)).to_batches()
                buffer, n_rows = [], 0
        if n_rows:
            yield from agg_func(pa.Table.from_batches(buffer)).to_batches()

    return rows.mapInArrow(aggregate_partition, schema.toNullable())


def pack_hours(
    rows: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    measures: Mapping[str, str],
    hours: int = utc.HOURS_PER_DAY,
    per_block: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per key and `block` of hours, with an array of hourly values per measure.

    `measures` maps each name to a SQL aggregate over one hour's rows. Blocks are numbered from the
    epoch, so with 24 hours `block` is the epoch day. `per_block` lists whole-block aggregates.
    """
    hour = utc.to_epoch_hour(ts_col)
    slotted = rows.withColumns(
        {"block": floor(hour / hours), "slot": pmod(hour, lit(hours))}
    )

    def build_slot_sql(agg_sql: str) -> str:
        return ", ".join(
            f"{agg_sql} FILTER (WHERE slot = {slot})" for slot in range(hours)
        )

    arrays = (
        expr(f"array({build_slot_sql(sql)}) AS {name}")
        for name, sql in measures.items()
    )
    return slotted.groupBy(*keys, "block").agg(*arrays, *per_block)


def with_hourly_weather(
    readings: DataFrame,
    weather: DataFrame,
    facilities: DataFrame,
    energy: Mapping[str, str],
    weather_cols: Sequence[str],
    keys: Sequence[str] = ("facility_id",),
) -> DataFrame:
    """Aggregate readings by hour and join the hourly means of `weather_cols` for the site's city.

    `energy` has the same form as `measures` in `pack_hours`. Hours where all of those aggregates
    are null are dropped. Weather columns are null when there is no matching weather, and duplicate
    weather rows never inflate energy totals.
    """
    return bucket_hourly_series(
        readings, weather, facilities, energy, weather_cols, keys
    ).drop("lot")


def bucket_hourly_series(
    readings: DataFrame,
    weather: DataFrame,
    facilities: DataFrame,
    energy: Mapping[str, str],
    weather_cols: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Return the rows of `with_hourly_weather`, partitioned by bucket ID (`lot`).

    A bucket holds a few series from one city. Readings are shuffled as arrays into a partition
    count that scales with their volume, and weather is joined to each bucket. This co-locates a
    series' hours, so downstream aggregations reduce the data before the next shuffle. A series
    larger than one bucket is split by time.
    """
    timestamped = readings.where(isnotnull("reading_ts"))
    series = materialize(
        _assign_series_buckets(timestamped, facilities, keys, whole_series=False)
    )

    agg_sql = " ".join(energy.values()).lower()
    values = [
        name
        for name in timestamped.columns
        if name.lower() in agg_sql and name not in keys
    ]
    hour = utc.to_epoch_hour("reading_ts")
    spans = timestamped.select(
        *keys,
        floor(hour / _SPAN_HOURS).alias("span"),
        pmod(hour, lit(_SPAN_HOURS)).cast("short").alias("slot"),
        *values,
    ).transform(pack_rows, [*keys, "span"])
    partitioned, buckets, _ = _partition_by_bucket(spans, series, keys)
    bucket_weather = buckets.join(
        _weather_histories(weather, weather_cols).hint("merge"), "city", "left"
    )

    block = try_element_at("blocks", expr(f"slot DIV {_JOINED_BLOCK_HOURS}"))
    block_offset = col("slot") % _JOINED_BLOCK_HOURS
    hours = (
        partitioned.join(bucket_weather.hint("merge"), "lot")
        .withColumn("blocks", try_element_at("history", "span"))
        .select(
            *("lot", "series", *keys, "span", "blocks"),
            inline(arrays_zip("slot", *values)),
        )
        .withColumn("hour", expr(f"span * {_SPAN_HOURS} + slot"))
        .withColumn("block", block)
        .withColumns(
            {name: get(f"block.{name}", block_offset) for name in weather_cols}
        )
        .groupBy("lot", "series", *keys, "hour", *weather_cols)
        .agg(*(expr(sql).alias(name) for name, sql in energy.items()))
    )
    return hours.select(
        *keys,
        utc.from_epoch_hour(col("hour")).alias("reading_ts"),
        *(*energy, *weather_cols, "lot"),
    ).dropna(how="all", subset=list(energy))


@dataclass(frozen=True)
class WholeSeriesBuckets:
    """Buckets as in `bucket_hourly_series`, for functions that need an entire series in memory.

    Readings and weather stay compressed until the function is applied, so Spark never shuffles,
    sorts or spills one row per hour. `is_whole_site` marks buckets whose sites have no series in
    any other bucket.
    """

    pieces: DataFrame
    climates: DataFrame
    energy: Sequence[str]
    conditions: Sequence[str]
    keys: Sequence[str]

    @classmethod
    def of(
        cls,
        readings: DataFrame,
        weather: DataFrame,
        facilities: DataFrame,
        energy: Sequence[str],
        weather_cols: Sequence[str],
        keys: Sequence[str],
    ) -> Self:
        """Bucket hourly sums of `energy` with hourly means of `weather_cols` for the site's city."""

        def merge_city_chunks(city: pa.Table) -> pa.Table:
            merged = hour_sums.compress(hour_sums.merge(city["piece"].to_pylist()))
            return pa.table(
                {"city": city["city"][:1], "piece": [merged]}, schema=city.schema
            )

        timestamped = readings.where(isnotnull("reading_ts"))
        series = materialize(
            _assign_series_buckets(timestamped, facilities, keys, whole_series=True)
        )
        chunks = _compress_hours(timestamped, keys, "reading_ts", energy)
        partitioned, buckets, n_tasks = _partition_by_bucket(
            chunks.withColumn("span", lit(0)), series, keys
        )

        valid_weather = weather.dropna(subset=["city", "weather_ts"])
        city_chunks = _compress_hours(
            valid_weather, ["city"], "weather_ts", weather_cols
        )
        histories = city_chunks.groupBy("city").applyInArrow(
            merge_city_chunks, city_chunks.schema
        )
        bucket_weather = buckets.join(
            histories.hint("merge"), "city", "left"
        ).repartition(n_tasks, "lot")
        return cls(
            partitioned.drop("span", "first_lot", "n_lots"),
            bucket_weather,
            energy,
            weather_cols,
            keys,
        )

    def where(self, condition: str) -> Self:
        """Filter buckets by a SQL condition on `city` or `is_whole_site`."""
        return replace(self, climates=self.climates.where(condition))

    def apply(
        self, func: Callable[[pa.Table], pa.Table], schema: StructType
    ) -> DataFrame:
        """Apply `func` to each bucket's table of keys, epoch `hour`, energy and weather columns.

        Nulls in the energy and weather columns are represented as NaN. Hours without any energy
        value are dropped.
        """
        energy = list(self.energy)
        weather_cols = list(self.conditions)
        keys = list(self.keys)

        def process_bucket(chunks: pa.Table, bucket_weather: pa.Table) -> pa.Table:
            if not len(chunks) or not len(bucket_weather):
                return pa.table({})
            groups = chunks.group_by(["series", *keys], use_threads=False)
            series = groups.aggregate([("piece", "list")])
            series_sums = [
                hour_sums.merge(chunk_list.as_py())
                for chunk_list in series["piece_list"]
            ]
            series_idx = np.repeat(
                np.arange(len(series_sums)), [part.shape[1] for part in series_sums]
            )
            sums = np.hstack(series_sums)
            totals = hour_sums.totals(sums)
            valid_idx = np.flatnonzero(~np.isnan(totals).all(axis=0))
            if not len(valid_idx):
                return pa.table({})
            hour = sums[0, valid_idx]
            means = np.full((len(weather_cols), len(valid_idx)), np.nan)
            if weather_chunks := bucket_weather["piece"].drop_null().to_pylist():
                means = hour_sums.means_for_hours(hour_sums.merge(weather_chunks), hour)
            key_arrays = series.select(keys).take(series_idx[valid_idx]).columns
            arrays = [
                *key_arrays,
                hour.astype(np.int64),
                *totals.take(valid_idx, axis=1),
                *means,
            ]
            return func(pa.table(arrays, [*keys, "hour", *energy, *weather_cols]))

        cogrouped = self.pieces.groupBy("lot").cogroup(self.climates.groupBy("lot"))
        return cogrouped.applyInArrow(process_bucket, schema)


def _partition_by_bucket(
    spans: DataFrame, series: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Return the spans partitioned by bucket (`lot`), one row per bucket, and the task count."""
    n_series, n_rows = series.agg(count("*"), zeroifnull(F.sum("n_rows"))).first()
    n_tasks = max(
        n_rows // _ROWS_PER_TASK, spans.sparkSession.sparkContext.defaultParallelism
    )
    assignments = series.select("series_key", "series", "first_lot", "n_lots")
    # Wrap the join key in a struct to make the join null-safe.
    partitioned = (
        spans.withColumn("series_key", struct(*keys))
        .join(
            assignments.hint("broadcast" if n_series <= _BROADCAST_SERIES else "merge"),
            "series_key",
        )
        .drop("series_key")
        .withColumn("lot", expr("first_lot + pmod(span, n_lots)"))
        .repartition(n_tasks, "lot")
    )
    buckets = series.select(
        "city",
        "is_whole_site",
        expr("explode(sequence(first_lot, first_lot + n_lots - 1)) AS lot"),
    ).distinct()
    return partitioned, buckets, n_tasks


def _assign_series_buckets(
    readings: DataFrame, facilities: DataFrame, keys: Sequence[str], whole_series: bool
) -> DataFrame:
    """Return each series with its city and its range of `n_lots` buckets starting at `first_lot`.

    With `whole_series`, no series is split, and `is_whole_site` means that all of the site's series
    are in the same bucket.
    """
    span = floor(utc.to_epoch_hour("reading_ts") / _SPAN_HOURS)
    n_buckets = least(ceil(count("*") / _LOT_ROWS), F.max(span) - F.min(span) + 1)
    n_buckets = least(n_buckets, lit(1 if whole_series else _MAX_BUCKETS))
    partition_cols = "city", "is_whole_site"
    site_window = Window.partitionBy("facility_id")
    fits_bucket = (count("*").over(site_window) == 1) | (
        F.sum("n_rows").over(site_window) <= _LOT_ROWS
    )
    has_one_city = F.min(struct("city")).over(site_window) == F.max(
        struct("city")
    ).over(site_window)
    # If a site fits in one bucket, its series tie in this ordering and so share a bucket.
    order = "facility_id", when(~col("is_whole_site"), struct(*keys))
    cumulative_rows = F.sum("n_rows").over(
        Window.partitionBy(*partition_cols).orderBy(*order)
    )
    # Materialize the generated IDs before using them, so that a task retry can't change them.
    series_with_ids = materialize(
        readings.groupBy(*keys)
        .agg(count("*").alias("n_rows"), n_buckets.alias("n_lots"))
        .join(facilities.select("facility_id", "city"), "facility_id", "left")
        .withColumn("is_whole_site", fits_bucket & has_one_city)
        .withColumn("series", monotonically_increasing_id())
    )
    min_series_id = F.min("series").over(Window.partitionBy(*partition_cols, "turn"))
    return (
        series_with_ids.withColumn("turn", floor(cumulative_rows / _LOT_ROWS))
        .withColumns(
            {"first_lot": min_series_id * _MAX_BUCKETS, "series_key": struct(*keys)}
        )
        .drop("turn", *keys)
    )


def _weather_histories(weather: DataFrame, weather_cols: Sequence[str]) -> DataFrame:
    """Return each city's `history`: a nested map of hourly means, keyed by span and block.

    The map's size is bounded by the time range covered, regardless of the input row count.
    """
    means = {column: f"avg({column})" for column in weather_cols}
    blocks_per_span = _SPAN_HOURS // _JOINED_BLOCK_HOURS
    valid_weather = weather.dropna(subset=["city", "weather_ts"])
    block_entry = struct(pmod("block", lit(blocks_per_span)), struct(*weather_cols))
    return (
        pack_hours(valid_weather, ["city"], "weather_ts", means, _JOINED_BLOCK_HOURS)
        .repartition("city")
        .groupBy("city", floor(col("block") / blocks_per_span).alias("span"))
        .agg(map_from_entries(collect_list(block_entry)).alias("blocks"))
        .groupBy("city")
        .agg(map_from_entries(collect_list(struct("span", "blocks"))).alias("history"))
    )


def hourly_energy_weather(
    readings: DataFrame, weather: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Return each site's energy for every hour with readings, joined to its city's weather."""
    energy = {**{column: f"sum({column})" for column in ENERGY}, "n_readings": "sum(1)"}
    return with_hourly_weather(
        readings, weather, facilities, energy, ("temp_c", *DEGREE_HOURS)
    )


def daily_hour_masks(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a bitmask (`hour_mask`) of the hours that have a reading, per key and `day`."""
    day = utc.to_date("reading_ts").alias("day")
    return readings.groupBy(*keys, day).agg(hour_mask().alias("hour_mask"))


def find_run_starts(hour_masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each epoch `hour` that has a reading when the preceding hour has none.

    `previous_hour` is the key's most recent earlier hour with a reading, or null for its first run.
    `hour_masks` is the output of `daily_hour_masks`.
    """
    days = hour_masks.selectExpr(*keys, "hour_mask", "unix_date(day) * 24L AS midnight")
    # The index of a mask's highest set bit is its bit length minus one.
    last_hour = expr("midnight + length(bin(hour_mask)) - 1")
    day_window = Window.partitionBy(*keys).orderBy("midnight")
    return (
        days.withColumn("carried", lag(last_hour).over(day_window))
        .withColumn("slot", explode(lit(list(range(utc.HOURS_PER_DAY)))))
        .where("getbit(hour_mask & ~shiftleft(hour_mask, 1), slot) = 1")
        .withColumn("earlier", expr("hour_mask & (shiftleft(1, slot) - 1)"))
        .selectExpr(
            *keys,
            "midnight + slot AS hour",
            "if(earlier = 0, carried, midnight + length(bin(earlier)) - 1) AS previous_hour",
        )
        .where("NOT previous_hour <=> hour - 1")
    )
