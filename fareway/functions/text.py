"""Lenient parsing of text fields, as a text export of trips needs it.

All functions return Column expressions built from Spark built-ins, so they run inside
whole-stage code generation; bad input never raises, even with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The longest leading number of a text: optional spaces and sign, digits with an optional
# fraction (or a bare fraction), and an optional exponent. '12,50' reads as 12.
LEADING_NUMBER = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"

# The one accepted timestamp layout: yyyy-MM-dd HH:mm:ss.
WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Texts read as a true store-and-forward flag, after trimming and upper-casing.
TRUE_FLAGS = ["Y", "YES", "TRUE", "1"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c) -> Column:
    """The text with every carriage return removed."""
    return F.replace(_col(c), F.lit("\r"), F.lit(""))


def clean_label(c) -> Column:
    """Label cleaning: drop carriage returns, null or empty becomes 'Unknown', then trim.

    The emptiness test comes before trimming, so a value of only spaces becomes ''.
    """
    return F.trim(F.coalesce(F.nullif(strip_cr(c), F.lit("")), F.lit("Unknown")))


def is_blank(c) -> Column:
    """True when the text is null or empty once carriage returns are removed."""
    return F.coalesce(strip_cr(c) == F.lit(""), F.lit(True))


def leading_number_text(c) -> Column:
    """The longest leading number of the text, or '' when it does not start with one."""
    return F.trim(F.regexp_extract(strip_cr(c), LEADING_NUMBER, 0))


def parse_amount(c, precision: int = 10, scale: int = 2) -> Column:
    """Decimal amount from text: its leading number, rounded half up to ``scale``.

    Null or empty text gives 0, text with no leading number gives 0, negatives are kept.
    A value beyond the declared precision becomes null, which the column checks report.
    """
    dtype = f"decimal({precision},{scale})"
    number = leading_number_text(c)
    # Exponent forms beyond the decimal type's reach (such as 0E40 or 1E-40) go through
    # a double, only when the value is within the declared range.
    bound = float(10 ** (precision - scale))
    via_double = number.try_cast("double")
    lenient = F.when(F.coalesce(number, F.lit("")) == F.lit(""), F.lit(0).cast(dtype)).otherwise(
        F.coalesce(number.try_cast(dtype), F.when(F.abs(via_double) < bound, via_double.try_cast(dtype))))
    # Well-formed numbers, nearly all of them, parse directly; only the rest pay for the
    # leading-number pattern.
    return F.coalesce(strip_cr(c).try_cast(dtype), lenient)


def parse_count(c) -> Column:
    """Integer part of the leading number; null for null or empty text, 0 for junk."""
    number = leading_number_text(c)
    exact = number.try_cast("decimal(38,10)").try_cast("int")
    value = F.when(F.coalesce(number, F.lit("")) == F.lit(""), F.lit(0)).otherwise(
        F.coalesce(exact, number.try_cast("double").try_cast("int")))
    return F.when(is_blank(c), F.lit(None).cast("int")).otherwise(value)


def parse_flag(c) -> Column:
    """1 when the trimmed, upper-cased text is Y, YES, TRUE or 1; else 0 (null included)."""
    return F.when(F.upper(F.trim(strip_cr(c))).isin(TRUE_FLAGS), F.lit(1)).otherwise(F.lit(0))


def parse_wallclock(c) -> Column:
    """Wall-clock timestamp (no zone) from 'yyyy-MM-dd HH:mm:ss'; anything else is null.

    The layout is checked first because the cast alone accepts more formats.
    """
    text = strip_cr(c)
    return F.when(text.rlike(WALLCLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def passenger_group(count) -> Column:
    """Passenger band code: 1 P1, 2 P2, 3-4 P3_4, 5 or more P5plus, else UNK."""
    n = _col(count)
    return (
        F.when(n == 1, F.lit("P1"))
        .when(n == 2, F.lit("P2"))
        .when(n.isin(3, 4), F.lit("P3_4"))
        .when(n >= 5, F.lit("P5plus"))
        .otherwise(F.lit("UNK"))
    )


def contains_ci(c, needle: str) -> Column:
    """Case-insensitive containment of ``needle``; false for null."""
    return F.coalesce(F.lower(_col(c)).contains(needle.lower()), F.lit(False))


def equals_ci(c, value: str) -> Column:
    """Case-insensitive equality with ``value``; false for null."""
    return F.coalesce(F.lower(_col(c)) == F.lit(value.lower()), F.lit(False))
