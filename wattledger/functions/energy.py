"""Row-level column expressions for fuels, meter readings and weather."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    struct,
    trim,
    try_divide,
    when,
)

FUELS = ("electricity", "gas")
READING_SOURCES = ("meter", "estimate")
KG_PER_TONNE = 1000

# Outdoor base temperatures (Celsius): buildings heat below the first and cool above the second.
HEATING_BASE_C = 18.0
COOLING_BASE_C = 22.0

# The total and the two scopes are rounded separately, so they may differ by this many tonnes.
SCOPE_TOLERANCE = 0.002

_GUARD_DIGITS = 6


def unpivot_by_fuel(**column_pairs: tuple[str, str]) -> Column:
    """Return a generator expression that produces one row per `fuel`.

    Each keyword maps an output column to its (electricity, gas) input columns. Unlike `unpivot`,
    a generator preserves its input's partitioning, so downstream steps can reuse it.
    """
    fuel_structs = [
        struct(
            lit(fuel).alias("fuel"),
            *(
                col(columns[index]).alias(name)
                for name, columns in column_pairs.items()
            ),
        )
        for index, fuel in enumerate(FUELS)
    ]
    return inline(array(*fuel_structs))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return try_divide(numerator, greatest(denominator, lit(0.0)))


def round_half_up(value: Column | str, scale: int) -> Column:
    """Round a value to `scale` decimal places for reporting, with ties rounded away from zero.

    Rounding with guard digits first removes floating-point error. Otherwise summation order would
    determine how an exact tie rounds, and two reports could disagree.
    """
    return F.round(F.round(value, scale + _GUARD_DIGITS), scale)


def round_half_up_sql(expression: str, scale: int) -> str:
    """Return the SQL expression equivalent to `round_half_up`."""
    return f"round(round({expression}, {scale + _GUARD_DIGITS}), {scale})"


def scopes_add_up(tolerance: float = SCOPE_TOLERANCE) -> Column:
    """Return whether reported Scope 1 and Scope 2 tonnes sum to the total within `tolerance`."""
    # Round the difference so that a value exactly at the tolerance passes.
    return expr("round(abs(total_tco2e - scope1_tco2e - scope2_tco2e), 3)") <= tolerance


def normalize_source() -> Column:
    """Return the `source` column trimmed and lowercased."""
    return lower(trim("source"))


def is_estimate() -> Column:
    """Return whether a reading was estimated rather than metered. Never null."""
    # Nearly all readings are exactly "meter", so short-circuit to skip normalizing them.
    return ~col("source").eqNullSafe("meter") & normalize_source().eqNullSafe(
        "estimate"
    )


def has_negative_value() -> Column:
    """Return whether either fuel value is negative, or null if both are null."""
    return least("electricity_kwh", "gas_kwh") < 0


def has_both_fuels() -> Column:
    """Return whether both fuel values are non-null, as required to count toward a total."""
    return isnotnull("electricity_kwh") & isnotnull("gas_kwh")


def clip_at_zero(difference: Column) -> Column:
    """Clip a negative temperature difference to zero, preserving nulls."""
    return when(difference <= 0, 0.0).otherwise(difference)
