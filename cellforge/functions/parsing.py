"""Text normalisation and number parsing for tester exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one dot, optional
# exponent. Anything else ('n/a', 'NaN', '3,71', '3.71V', '#VALUE!') is not a
# number. Shared with the SQL cross-checks so both sides use one definition.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_decimal(text: Column) -> Column:
    """Trimmed text read as a plain decimal number, else NULL."""
    t = strip_ws(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def is_bad_decimal(text: Column) -> Column:
    """True for non-null text that is not a plain decimal number."""
    return text.isNotNull() & ~F.coalesce(strip_ws(text).rlike(PLAIN_DECIMAL), F.lit(False))


def nan_to_null(c: Column) -> Column:
    """NaN readings become missing values."""
    return F.when(~F.isnan(c), c)


def norm_id(c: Column) -> Column:
    """Identifiers as registered: trimmed and upper-cased."""
    return F.upper(strip_ws(c))
