"""Strict numeric parsing and exact rounding.

A field is a valid integer when, trimmed of white space, it is an optional sign
followed by digits; a valid decimal when it is an optional sign and digits with
an optional fractional part.  Anything else -- including NULL -- fails.  Casts
are ``try_cast`` so that ANSI mode never aborts a job; the failure is reported
instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import strip_unicode

INTEGER_PATTERN = r"(?U)^\s*[+-]?[0-9]+\s*$"
DECIMAL_PATTERN = r"(?U)^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def strict_integer(c: Column) -> Column:
    """BIGINT value of a strictly formatted integer field, else NULL.

    Text that the number itself would be written as is valid; only other text is
    matched with the pattern, which takes much longer.
    """
    number = c.try_cast("bigint")
    return F.when(number.cast("string") == c, number) \
        .when(c.rlike(INTEGER_PATTERN), strip_unicode(c).try_cast("bigint"))


def strict_money(c: Column) -> Column:
    """DECIMAL(18,2) value of a decimal field rounded half-up, else NULL.

    Casting decimal text straight to DECIMAL(18,2) rounds half-up exactly, so
    '10.305' becomes 10.31 without passing through binary floating point.
    """
    number = c.try_cast("decimal(18,2)")
    return F.when(number.cast("string") == c, number) \
        .when(c.rlike(DECIMAL_PATTERN), strip_unicode(c).try_cast("decimal(18,2)"))


def money_from_double(c: Column) -> Column:
    """DECIMAL(18,2) from a binary double, rounded half-up from its shortest
    decimal form (19.240000000002 gives 19.24, 2.675 gives 2.68)."""
    return c.try_cast("decimal(18,2)")


def integer_text(c: Column) -> Column:
    """Python-style ``int(text)``: an optionally signed run of digits,
    surrounding white space allowed; else NULL."""
    return strict_integer(c)


def ratio_half_up(numerator: Column, denominator: Column, scale: int) -> Column:
    """Exact ``round(numerator / denominator, scale)``, halves away from zero.

    Both inputs must be whole numbers.  The quotient is formed from an exact
    remainder, so no intermediate rounding can flip a half.  NULL when the
    denominator is 0 or NULL.
    """
    num = numerator.cast("decimal(38,0)") * F.lit(10 ** scale).cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    top = (F.abs(num) * 2 + F.abs(den)).cast("decimal(38,0)")
    bottom = (F.abs(den) * 2).cast("decimal(38,0)")
    quotient = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.when((num < 0) != (den < 0), -quotient).otherwise(quotient)
    scaled = signed / F.lit(10 ** scale).cast("decimal(38,0)")
    return F.when(den != 0, scaled.cast(f"decimal(38,{scale})"))


def money_ratio_half_up(amount: Column, denominator: Column, scale: int = 2) -> Column:
    """Exact half-up ``round(amount / denominator, scale)`` for money with 2 decimals."""
    cents = (amount * 100).cast("decimal(38,0)")
    return ratio_half_up(cents, denominator.cast("decimal(38,0)") * 100, scale)
