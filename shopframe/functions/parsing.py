"""Column expressions for reading dirty text as typed values.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and can run wherever a filter or projection runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# A plain decimal number: optional sign, digits with at most one decimal
# point, optional exponent. Surrounding spaces are allowed and dropped.
NUMBER_TEXT = r"^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *\z"

# Month/day/four-digit-year, month and day of one or two digits.
US_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
US_DATE_FORMAT = "M/d/yyyy"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_from_text(c: Column | str) -> Column:
    """Parse price-like text to DOUBLE; anything else becomes NULL.

    Only plain decimal numbers are accepted, so currency signs, thousands
    separators, words such as ``unknown`` or ``nan``, type suffixes such as
    ``8.0d`` and hexadecimal forms all give NULL. Values that overflow to an
    infinity are NULL as well.
    """
    # The extracted number is empty, and so no DOUBLE, when the text does not match.
    value = F.regexp_extract(_col(c), NUMBER_TEXT, 1).try_cast(DoubleType())
    return F.when(F.abs(value) != F.lit(_INF), value)


def us_date(c: Column | str) -> Column:
    """Parse ``M/d/yyyy`` text to DATE; other shapes and impossible days give NULL."""
    text = _col(c)
    return F.when(text.rlike(US_DATE_TEXT), F.try_to_date(text, US_DATE_FORMAT))


def is_missing(c: Column | str, dtype) -> Column:
    """True when the cell holds no value: NULL, or NaN in a floating column."""
    col = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def present(c: Column | str, dtype) -> Column:
    """The cell's value, or NULL where it is missing (NaN counts as missing)."""
    col = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(col), col)
    return col
