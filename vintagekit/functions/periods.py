"""Calendar arithmetic on periods and the headline numbers built from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vintagekit.config import OPEN_END

# Periods per year of each frequency code, used to annualise growth.
PERIODS_PER_YEAR = {"W": 52, "M": 12, "Q": 4}

# The measures a series' revisions can be judged on.
MEASURES = ("value", "change", "percent_change")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def open_end() -> Column:
    """The sentinel end date of a version that is still shown."""
    return F.lit(OPEN_END)


def prior_period(date: str | Column, frequency: str | Column) -> Column:
    """Start of the previous period by calendar arithmetic, never row order.

    W steps back 7 days, M one month and Q three months; a day past the end
    of the shorter month lands on its last day. Other frequencies give NULL.
    """
    d, f = _col(date), _col(frequency)
    return (
        F.when(f == "W", F.date_sub(d, 7))
        .when(f == "M", F.add_months(d, -1))
        .when(f == "Q", F.add_months(d, -3))
        .otherwise(F.lit(None).cast("date"))
    )


def headline(measure: str | Column, value: str | Column, prior: str | Column) -> Column:
    """The number a series is judged on: the value, its change or its % change."""
    m, v, p = _col(measure), _col(value), _col(prior)
    return (
        F.when(m == "value", v)
        .when(m == "change", v - p)
        .when(m == "percent_change", F.lit(100.0) * (v / F.nullif(p, F.lit(0.0)) - F.lit(1.0)))
        .otherwise(F.lit(None).cast("double"))
    )


def annualised(
    measure: str | Column, value: str | Column, prior: str | Column, frequency: str | Column
) -> Column:
    """Percent change compounded to a yearly rate; NULL unless percent_change."""
    m, v, p, f = _col(measure), _col(value), _col(prior), _col(frequency)
    k = F.when(f == "W", F.lit(PERIODS_PER_YEAR["W"])).when(f == "M", F.lit(PERIODS_PER_YEAR["M"]))
    k = k.when(f == "Q", F.lit(PERIODS_PER_YEAR["Q"]))
    ratio = v / F.nullif(p, F.lit(0.0))
    return F.when(m == "percent_change", F.lit(100.0) * (F.pow(ratio, k) - F.lit(1.0))).otherwise(
        F.lit(None).cast("double")
    )
