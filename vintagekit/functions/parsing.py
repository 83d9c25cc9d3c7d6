"""Strict parsing of raw text into dates and numbers.

Spark's casts are lenient in ways the raw lake must not be: ``'1d'`` and
``'NaN'`` cast to doubles and ``'2024'`` to a date. These expressions accept
only a plain decimal number or a full ``YYYY-MM-DD`` date and otherwise fail
the whole job with ``raise_error``, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A full ISO calendar date.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The raw marker of a withdrawn value.
WITHDRAWN = "."


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: str | Column, what: str = "date") -> Column:
    """Text to DateType; NULL stays NULL, anything but a real ISO date fails."""
    text = _col(c)
    parsed = text.try_cast("date")
    return (
        F.when(text.isNull(), F.lit(None).cast("date"))
        .when(text.rlike(ISO_DATE_PATTERN) & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {what}: '"), text, F.lit("'"))))
    )


def strict_value(c: str | Column) -> Column:
    """Raw value to DoubleType: ``'.'`` is a withdrawal (NULL); non-numbers fail."""
    text = _col(c)
    return (
        F.when(text.isNull() | (text == WITHDRAWN), F.lit(None).cast("double"))
        .when(text.rlike(DECIMAL_PATTERN), text.cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit("value is not a number: '"), text, F.lit("'"))))
    )
