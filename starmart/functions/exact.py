"""Arithmetic on amounts and counts that avoids floating-point rounding errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, lit, try_divide, when

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if `denominator` is 0. Decimal division would keep only six places."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_sort_key(total: Column, row_count: Column) -> Column:
    """Return an exact sort key for the mean `total / row_count` of amounts with cent precision.

    Uses long division to 36 decimal places, enough to distinguish any two such fractions. As doubles,
    equal means can differ in the last bit and different means can tie.
    """
    remainder = (total * 100).cast(_INTEGER_DECIMAL_TYPE)
    digits = []
    for _ in range(3):
        digits.append(integer_divide(remainder, row_count))
        remainder = (remainder % row_count) * 10**18
    return array(*digits)


def divide_half_even(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide and round half to even at `scale` decimal places. Return a double, or null unless `divisor` is positive.

    `dividend` must have at most `scale` decimal places, and `divisor` must be a count.
    """
    scaled = (F.abs(dividend).cast(f"decimal(38,{scale})") * 10**scale).cast(
        _INTEGER_DECIMAL_TYPE
    )
    quotient = integer_divide(scaled, divisor)
    midpoint_diff = (scaled % divisor) * 2 - divisor
    rounded = quotient + (
        (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 == 1))
    ).cast("int")
    signed = when(dividend < 0, -rounded).otherwise(rounded)
    return when(divisor > 0, (signed.cast("decimal(20,0)") / 10**scale).cast("double"))
