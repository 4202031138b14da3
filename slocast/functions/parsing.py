"""Strict text-to-number parsing as column expressions.

All helpers return NULL instead of raising, so a malformed value can be routed
to a rejects output rather than failing the job (Spark 4 runs in ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
# A JSON-style decimal number: optional sign, digits, optional fraction and exponent.
NUMBER_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?\z"


WHITE_SPACE = " \t\n\r\f\u000b"


def trim_space(c: Column) -> Column:
    """Strip white space (blank, tab, CR, LF, FF, VT) from both ends."""
    return F.trim(c, F.lit(WHITE_SPACE))


def strict_long(c: Column) -> Column:
    """Parse optional minus sign plus decimal digits fitting 64 bits, else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def strict_int(c: Column) -> Column:
    """Parse optional minus sign plus decimal digits fitting 32 bits, else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def strict_number(c: Column) -> Column:
    """Parse a JSON-style number (integer, fraction or exponent) as double, else NULL."""
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def strict_decimal(c: Column) -> Column:
    """Parse optional sign, digits and optional fraction as double, else NULL."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def epoch_to_timestamp(epoch_seconds: Column) -> Column:
    """Epoch seconds to TIMESTAMP; NULL when out of the timestamp range."""
    return F.timestamp_micros(F.try_multiply(epoch_seconds, F.lit(1_000_000)))


def whole_number(c: Column) -> Column:
    """A double as decimal text with its fraction cut off; beyond 38 digits, the greatest number that has 38."""
    most = "9" * 38
    return F.when(F.abs(c) < 2.0**63, c.try_cast("bigint").cast("string")) \
        .otherwise(F.coalesce(c.try_cast("decimal(38,0)").cast("string"), F.when(c > 0, most).when(c < 0, "-" + most)))
