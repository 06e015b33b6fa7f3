"""Helpers for building small input tables and collecting query results."""

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattledger import Portfolio
from wattledger.sources.schemas import SCHEMAS

HOUR = dt.timedelta(hours=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    SCHEMAS["tool_calls"]["tool_input"]: pa.struct(
        [(field, pa.string()) for field in ("facility", "start_date", "end_date")]
    ),
}

at = dt.datetime.fromisoformat
on = dt.date.fromisoformat


def hours(start, stop, step=1):
    """Return naive UTC timestamps every `step` hours from `start` to `stop` (exclusive)."""
    return [
        at(start) + n * HOUR for n in range(0, (at(stop) - at(start)) // HOUR, step)
    ]


def reading(ts, site="A", electricity=1.0, gas=1.0, source="meter", meter="M1"):
    return (
        at(ts) if isinstance(ts, str) else ts,
        site,
        electricity,
        gas,
        source,
        meter,
    )


def weather_row(ts, city, temp):
    degree_hours = (
        (None, None) if temp is None else (max(0, 18 - temp), max(0, temp - 22))
    )
    return (at(ts) if isinstance(ts, str) else ts, city, temp, *degree_hours)


def facility(site, name=None, kind="office", city="Town", region="R", area=1000):
    return (site, name, kind, city, region, area, None)


def factor_row(region, fuel, value, valid_from="2024-01-01", valid_to=None):
    return (region, fuel, value, on(valid_from), valid_to and on(valid_to), "test")


def create_arrow_table(table_name, rows):
    """Build an Arrow table from tuples in schema order. Naive datetimes are treated as UTC."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table_name].items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark, table_name, rows):
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def create_portfolio(spark, dated_factors=False, **tables):
    """Build a Portfolio from row tuples. Defaults to site A with emission factors 0.5 and 0.2."""
    rows_by_table = {
        "facilities": [facility("A")],
        "emission_factors": [
            factor_row("R", "electricity", 0.5),
            factor_row("R", "gas", 0.2),
        ],
        **tables,
    }
    return Portfolio(
        lambda table: create_df(spark, table, rows_by_table.get(table, [])),
        dated_factors,
    )


def write_input_tables(folder, tables):
    """Write every input table to Parquet. Tables missing from `tables` are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            Path(folder) / f"{table_name}.parquet",
        )
    return str(folder)


def read_pandas(folder, table_name):
    """Read an input table into a pandas DataFrame with naive UTC timestamps."""
    return _strip_timezones(
        pq.read_table(Path(folder) / f"{table_name}.parquet")
    ).to_pandas()


def collect_records(df):
    """Collect a DataFrame as a list of dicts with naive UTC timestamps."""
    return _strip_timezones(df.toArrow()).to_pylist()


def collect_by_key(df, key, *columns):
    """Collect a dict mapping each unique `key` to one column's value, or a tuple of several."""
    rows = collect_records(df.select(key, *columns))
    assert len({row[key] for row in rows}) == len(rows)
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {row[key]: tuple(row[column] for column in columns) for row in rows}


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = collect_records(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_nulls_last_key)


def _nulls_last_key(row):
    return [(value is None, value) for value in row]


def _strip_timezones(table):
    def to_naive_field(field):
        return (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )

    return table.cast(pa.schema(map(to_naive_field, table.schema)))
