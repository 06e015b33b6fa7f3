"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from wattledger.plans import sql
from wattledger.sources.schemas import SCHEMAS

# These columns are rounded from a quotient or product, which can produce an exact rounding tie.
# Spark and DuckDB may then round it in different directions.
ROUNDING_TOLERANCES = {
    "avg_temp_c": 0.1,
    "scope1_tco2e": 0.001,
    "scope2_tco2e": 0.001,
    "total_tco2e": 0.001,
    "fallback_tco2e": 0.001,
    "signed_tco2e": 0.001,
}


def connect_duckdb(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `input_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(input_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection


def run_reference_sql(input_dir: str | Path, name: str) -> pa.Table:
    """Run the named SQL statement against the tables in `input_dir`."""
    return connect_duckdb(input_dir).sql(sql.statement(name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point error."""
    actual, expected = _sort_for_comparison(actual), _sort_for_comparison(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for column in expected.column_names:
        mismatches = _find_mismatched_rows(column, actual[column], expected[column])
        assert not len(mismatches), (
            f"{column} differs in {len(mismatches)} of {expected.num_rows} rows, such as\n"
            f"{actual.slice(mismatches[0], 1).to_pylist()}\n{expected.slice(mismatches[0], 1).to_pylist()}"
        )


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    fields = [
        pa.field(
            f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type
        )
        for f in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(pa.schema(fields)).sort_by(
        [(f.name, "ascending") for f in sort_fields]
    )


def _find_mismatched_rows(
    column: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> np.ndarray:
    if actual.equals(expected):
        return np.array([])
    if not pa.types.is_floating(expected.type):
        return np.flatnonzero(
            [a != e for a, e in zip(actual.to_pylist(), expected.to_pylist())]
        )
    actual_np = actual.to_numpy()
    expected_np = expected.to_numpy()
    is_mismatch = ~np.isclose(
        actual_np, expected_np, rtol=1e-9, atol=1e-9, equal_nan=True
    )
    is_rounding_tie = np.isclose(
        np.abs(actual_np - expected_np),
        ROUNDING_TOLERANCES.get(column, 0),
        rtol=1e-6,
        atol=0,
    )
    if (is_mismatch & is_rounding_tie).sum() <= max(2, len(actual_np) // 100):
        is_mismatch &= ~is_rounding_tie
    return np.flatnonzero(is_mismatch)
