"""Report formatting: group labels, date keys and abbreviated currency amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    replace,
    trim,
    upper,
    when,
)

# Currency scales, largest first: (threshold, factor, decimal places, suffix).
_SCALES = ((1e9, 1e-9, 1, "B"), (1e6, 1e-6, 1, "M"), (1e3, 1e-3, 0, "K"))


def label(text: Column | str) -> Column:
    """Trim and uppercase the text so that case and padding variants group together."""
    return upper(trim(text))


def date_key(date: Column) -> Column:
    """Format a date as YYYY-MM-DD, or 'NaT' if it is null."""
    return coalesce(date.cast("string"), lit("NaT"))


def short_currency(amount: Column) -> Column:
    """Abbreviate an amount, e.g. '$22.9B', '$1.2M', '$289K' or '$999'. Negative amounts are never scaled."""
    scaled = (
        when(amount >= threshold, _format_dollars(amount, *format_args))
        for threshold, *format_args in _SCALES
    )
    return coalesce(*scaled, _format_dollars(amount, 1.0, 0, ""))


def whole_millions(amount: Column) -> Column:
    """Format an amount in whole millions, e.g. '$1200M'. Zero and negative amounts become '$0M'."""
    return when(amount > 0, _format_dollars(amount, 1e-6, 0, "M")).otherwise("$0M")


def _format_dollars(
    amount: Column, factor: float, decimals: int, suffix: str
) -> Column:
    # Unlike `format_string`, `format_number` rounds the exact binary value half to even.
    formatted = format_number(amount.cast("double") * factor, decimals)
    return concat(lit("$"), replace(formatted, lit(",")), lit(suffix))
