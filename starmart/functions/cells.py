"""Parsers for the string columns of an export: missing values, money, hours, years and dates.

Every parser takes a column name and returns null for unparseable values. Each one validates the string
with a regex first, because Spark's casts are too permissive ('1d', 'inf', non-ASCII digits) and because a
failed cast is far slower than a failed match.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    replace,
    substring_index,
    trim,
    try_to_date,
    when,
)

from starmart.schema import MONEY_TYPE

# Strings that spreadsheets and export tools use to represent missing values.
MISSING_VALUE_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Date range of a nanosecond timestamp. Out-of-range dates are sentinel values, such as 12/31/9999.
MIN_DATE = "1677-09-22"
MAX_DATE = "2262-04-11"

_MANTISSA_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)"
_INTEGER_PATTERN = r"^\s*+[+-]?+\d++\s*+\z"
_NUMBER_PATTERN = rf"^\s*+[+-]?+{_MANTISSA_PATTERN}(?:[eE][+-]?+\d++)?+\s*+\z"
# Rounding a decimal with an exponent of six or more digits would take minutes. Such a number either
# overflows or rounds to zero. Zero with any exponent is also parsed as zero.
_BOUNDED_EXPONENT_PATTERN = (
    rf"^\s*+[+-]?+{_MANTISSA_PATTERN}(?:[eE][+-]?+0*\d{{1,5}})?\s*+\z"
)
_ZERO_OR_UNDERFLOW_PATTERN = rf"^\s*+[+-]?+(?:{_MANTISSA_PATTERN}[eE]-0*+\d{{6,}}|(?:0++\.?+0*+|\.0++)[eE][+-]?+\d++)\s*+\z"
_YEAR_PATTERN = r"^ *+[+-]?+\d{1,9}+ *+\z"
_US_DATE_PATTERN = r"^\d\d?+/\d\d?+/\d{4}\z"
_ISO_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"

_NUMBER_LIMIT = 1e16


def present(column: str, spellings: Sequence[str] = MISSING_VALUE_MARKERS) -> Column:
    """Replace values that exactly match one of `spellings` with null. Matching is case- and whitespace-sensitive."""
    if not spellings:
        return col(column)
    # A single SQL expression builds much faster than `isin`, which makes one JVM call per value.
    quoted_column = "`" + column.replace("`", "``") + "`"
    literals = ", ".join(
        "'" + marker.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for marker in spellings
    )
    return expr(f"IF({quoted_column} IN ({literals}), NULL, {quoted_column})")


def cell_status(column: str, parsed: Column) -> Column:
    """Return 'valid' if `parsed` is non-null, 'missing' if the raw value is missing, and 'bad' otherwise."""
    return (
        when(parsed.isNotNull(), "valid")
        .when(present(column).isNull(), "missing")
        .otherwise("bad")
    )


def number_kind(column: str) -> Column:
    """Classify a string: 2 for a 64-bit integer, 1 for any other decimal number, 0 for other text, null for null."""
    text = col(column)
    # Whitespace, signs, the decimal point and digits all sort before ':', so words skip both regexes.
    return (
        when(text >= ":", 0)
        .when(text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull(), 2)
        .otherwise(text.rlike(_NUMBER_PATTERN).cast("int"))
    )


def parse_money(column: str) -> Column:
    """Parse a monetary amount, ignoring any '$' and ',' characters and rounding half up to cents."""
    stripped = replace(replace(column, lit("$")), lit(","))
    # Because the condition references `stripped` twice, Spark computes it once and reuses it in all branches.
    amount = when(
        (stripped != "") & stripped.rlike(_BOUNDED_EXPONENT_PATTERN),
        stripped.try_cast(MONEY_TYPE),
    )
    return coalesce(amount, when(stripped.rlike(_ZERO_OR_UNDERFLOW_PATTERN), 0))


def parse_hours(column: str) -> Column:
    """Parse a number with at most 16 digits before the decimal point as a double, without rounding."""
    text = col(column)
    hours = when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    abs_hours = F.abs(hours)
    # 9999999999999999 rounds up to the limit as a double, so use a decimal cast to check the boundary.
    in_range = (abs_hours < _NUMBER_LIMIT) | (
        (abs_hours == _NUMBER_LIMIT) & text.try_cast("decimal(38,22)").isNotNull()
    )
    # Adding zero normalizes -0.0 to 0.0, so both hash to the same digest.
    return when(in_range, hours + 0.0)


def parse_year(column: str) -> Column:
    """Parse an optionally signed integer of up to nine digits, ignoring leading and trailing spaces."""
    text = col(column)
    return when(text.rlike(_YEAR_PATTERN), text.try_cast("int"))


def parse_date(column: str, formats: Sequence[str] = ()) -> Column:
    """Parse a date formatted as 7/4/2011, 07/04/2011, 2011-07-04 or in one of the Spark datetime `formats`."""
    text = trim(column)
    month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    iso = when(
        text.rlike(_US_DATE_PATTERN),
        concat_ws("-", substring_index(text, "/", -1), month_day),
    )
    iso = iso.when(text.rlike(_ISO_DATE_PATTERN), text)
    parsed = coalesce(
        iso.try_cast("date"), *(try_to_date(text, pattern) for pattern in formats)
    )
    return when((parsed >= MIN_DATE) & (parsed <= MAX_DATE), parsed)
