"""Expressions for lenient numeric parsing, null-safe sums and safe division."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, try_divide, when
from pyspark.sql.types import DecimalType

# Unlike doubles, decimals sum to the same total regardless of row order.
AMOUNT = DecimalType(28, 6)

_NUMERAL = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"


def coerce_number(value: Column) -> Column:
    """Parse a decimal rounded to six places, returning 0 for null or invalid input.

    Signs, fractions, exponents and surrounding spaces are allowed; ``NaN``, ``inf``, ``1,5`` and
    values of 10^22 or more are not.
    """
    text = value.cast("string")
    # Fast path: most counts are a single digit, which needs neither the regex nor decimal parsing.
    is_digit = (octet_length(text) == 1) & text.between("0", "9")
    # Check the magnitude as a double first: rounding 1e-99999999 as a decimal takes minutes.
    is_number = text.rlike(_NUMERAL) & F.abs(text.try_cast("double")).between(
        1e-7, 1e22
    )
    number = when(is_digit, text.try_cast("int").cast(AMOUNT)).when(
        is_number, text.try_cast(AMOUNT)
    )
    return or_zero(number)


def is_positive(value: Column) -> Column:
    """Return whether the value is a positive decimal of any magnitude. Never returns null."""
    text = value.cast("string")
    return coalesce(
        text.rlike(r"\A *\+?[0.]*+[1-9]") & text.rlike(_NUMERAL), lit(False)
    )


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching the optional condition, returning 0 if there are none."""
    value = col(value) if isinstance(value, str) else value
    return or_zero(F.sum(value if where is None else when(where, value)))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded percentage, or 0 if ``denominator`` is 0."""
    return or_zero(try_divide(numerator, denominator) * 100)
