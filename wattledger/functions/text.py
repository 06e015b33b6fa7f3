"""Helpers for tokenizing user input and parsing dates and period labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    array_position,
    coalesce,
    lit,
    lower,
    make_date,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    trim,
    trunc,
    when,
)

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

# Start month of each meteorological season in the northern hemisphere.
SEASON_START_MONTHS = {"spring": 3, "summer": 6, "autumn": 9, "fall": 9, "winter": 12}

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATED_LABEL_PATTERN = (
    rf"\A(?:(?:({'|'.join(MONTH_NAMES)})|q([1-4])) )?([1-9][0-9]{{3}})\z"
)
_SEASON_LABEL_PATTERN = (
    rf"\A(?!winter 9999)({'|'.join(SEASON_START_MONTHS)}) ([1-9][0-9]{{3}})\z"
)


def words(text: Column | str) -> Column:
    """Return the sorted, distinct, lowercase alphanumeric tokens. Null gives an empty array."""
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)
    # Lowercase after tokenizing, because it can add combining marks that would split a token.
    return sort_array(array_distinct(transform(tokens, lambda token: lower(token))))


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null for anything else."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def normalize_label(text: Column | str) -> Column:
    """Lowercase, trim and collapse whitespace. Null becomes an empty string."""
    return lower(trim(regexp_replace(coalesce(text, lit("")), r"\s+", " ")))


def parse_period_label(label: Column, today: Column) -> Column:
    """Parse a normalized period label into a struct of `grain`, `start_date` and `months` (length).

    Supported formats are "march 2025", "q1 2025", "2025", "this month", "last month" and
    "last year". Returns null for anything else.
    """
    month_name, quarter, year = (
        regexp_extract(label, _DATED_LABEL_PATTERN, n) for n in (1, 2, 3)
    )
    month = array_position(lit(MONTH_NAMES), month_name)
    this_month = trunc(today, "month")

    def make_start_date(month_of_year: Column) -> Column:
        return make_date(year.try_cast("int"), month_of_year, lit(1))

    return (
        when(label == "this month", _period_struct("month", this_month))
        .when(
            label == "last month", _period_struct("month", add_months(this_month, -1))
        )
        .when(
            label == "last year",
            _period_struct("year", add_months(trunc(today, "year"), -12)),
        )
        .when(month_name != "", _period_struct("month", make_start_date(month)))
        .when(
            quarter != "",
            _period_struct("quarter", make_start_date(quarter.try_cast("int") * 3 - 2)),
        )
        .when(year != "", _period_struct("year", make_start_date(lit(1))))
    )


def parse_extended_period_label(label: Column, today: Column) -> Column:
    """Parse a normalized period label into its start `year` and `month` and length in `months`.

    Extends `parse_period_label` with "spring 2025", "this month so far" and bare month names, for
    which `year` is null. Returns null for anything else, including a winter that ends after 9999.
    """

    def make_period(year: Column, month: Column, months: Column | int) -> Column:
        fields = {"year": year, "month": month, "months": lit(months)}
        return struct(
            *(field.try_cast("int").alias(name) for name, field in fields.items())
        )

    canonical_label = when(label == "this month so far", "this month").otherwise(label)
    base_period = parse_period_label(canonical_label, today)
    season, year = (regexp_extract(label, _SEASON_LABEL_PATTERN, n) for n in (1, 2))
    start_months = map_from_arrays(
        lit(list(SEASON_START_MONTHS)), lit(list(SEASON_START_MONTHS.values()))
    )
    month = array_position(lit(MONTH_NAMES), label)
    start = base_period["start_date"]
    return (
        when(month > 0, make_period(lit(None), month, 1))
        .when(season != "", make_period(year, start_months[season], 3))
        .when(
            base_period.isNotNull(),
            make_period(F.year(start), F.month(start), base_period["months"]),
        )
    )


def _period_struct(grain: str, start_date: Column) -> Column:
    months = {"month": 1, "quarter": 3, "year": 12}[grain]
    return struct(
        lit(grain).alias("grain"),
        start_date.alias("start_date"),
        lit(months).alias("months"),
    )
