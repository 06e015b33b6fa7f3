"""The fixed schemas of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType, TimestampNTZType

# Partition column for stored tables that grow over time: the start date of the row's partition.
PARTITION_COLUMN = "partition_date"
# Partition column for stored tables that are updated per site: the hash bucket of the row's site.
BUCKET_COLUMN = "site_bucket"

_READING_SCHEMA = {
    "reading_ts": "timestamp",
    "facility_id": "string",
    "electricity_kwh": "double",
    "gas_kwh": "double",
    "source": "string",
    "meter_id": "string",
}
_TEMPERATURE_SCHEMA = {"weather_ts": "timestamp", "city": "string", "temp_c": "double"}
_DELIVERY_SCHEMA = {"delivery_id": "bigint", "received_ts": "timestamp"}
_FACTOR_SCHEMA = {
    "grid_region": "string",
    "fuel": "string",
    "kgco2e_per_kwh": "double",
    "valid_from": "date",
    "valid_to": "date",
    "source": "string",
}

SCHEMAS = {
    "energy_readings": _READING_SCHEMA,
    "weather": {
        **_TEMPERATURE_SCHEMA,
        "heating_degree_hours": "double",
        "cooling_degree_hours": "double",
    },
    "facilities": {
        "facility_id": "string",
        "name": "string",
        "type": "string",
        "city": "string",
        "grid_region": "string",
        "floor_area_sqm": "int",
        "opened_on": "date",
    },
    "emission_factors": _FACTOR_SCHEMA,
    "factor_history": _FACTOR_SCHEMA,
    "targets": {
        "scope": "string",
        "facility_id": "string",
        "baseline_year": "int",
        "baseline_tco2e": "double",
        "target_year": "int",
        "target_reduction_pct": "double",
    },
    "reading_feed": {**_DELIVERY_SCHEMA, **_READING_SCHEMA},
    "weather_feed": {**_DELIVERY_SCHEMA, **_TEMPERATURE_SCHEMA},
    "window_requests": {
        "request_id": "bigint",
        "tool_name": "string",
        "facility_id": "string",
        "start_date": "date",
        "end_date": "date",
    },
    "questions": {
        "question_id": "bigint",
        "session_id": "bigint",
        "asked_at": "timestamp",
        "intent": "string",
        "facility_text": "string",
        "period_text": "string",
    },
    "tool_calls": {
        "call_id": "bigint",
        "called_at": "timestamp",
        "caller": "string",
        "tool_name": "string",
        "tool_input": "struct<facility:string,start_date:string,end_date:string>",
        "tool_response": "string",
    },
    "report_signoffs": {
        "signoff_id": "bigint",
        "decided_at": "timestamp",
        "facility_id": "string",
        "period_start": "date",
        "period_end": "date",
        "decision": "string",
        "approver": "string",
    },
}


def schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table].items()
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a table's columns, keeping its partition column if present.

    A missing column raises ValueError, since reading it as nulls would look like missing data.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    missing_columns = [
        column for column in SCHEMAS[table] if column not in actual_types
    ]
    if missing_columns:
        raise ValueError(
            f"Table {table} lacks the columns: {', '.join(missing_columns)}"
        )
    select_exprs = [
        _build_cast_expr(column, actual_types[column], data_type)
        for column, data_type in SCHEMAS[table].items()
    ]
    if PARTITION_COLUMN in actual_types:
        select_exprs.append(PARTITION_COLUMN)
    return df.selectExpr(*select_exprs)


def _build_cast_expr(column: str, actual_type: DataType, expected_type: str) -> str:
    # Don't cast structs: their fields are read by name, but a cast matches them by position.
    if actual_type.simpleString() == expected_type or isinstance(
        actual_type, StructType
    ):
        return column
    if isinstance(actual_type, TimestampNTZType) and expected_type == "timestamp":
        return f"CAST(CAST({column} AS string) || 'Z' AS timestamp) AS {column}"
    return f"CAST({column} AS {expected_type}) AS {column}"
