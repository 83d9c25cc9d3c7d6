"""How a simple forecast would have done with the numbers known at the time.

The forecast is a line fitted to all pairs of a headline and the one before it.
A line needs only five sums over those pairs. Whenever a pair changes, the sums change
by a difference, so a running total over days gives the line as it would have
been fitted on any day, without fitting it anew for each release.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.operators.news import headline_moments
from vintagekit.sources.tables import keep

#: Observations that a line has to be fitted to, at least.
FEWEST = 24
_SERIES = ["series_id", "measure"]
_SUMS = ["n", "x", "y", "xx", "xy"]


def _pair(x: Column, y: Column, centre: Column) -> dict[str, Column]:
    """What a pair adds to each sum. Values are taken from a centre, which keeps the sums exact where they vary little."""
    x, y = x - centre, y - centre
    whole = (x + y).isNotNull()
    parts = {"n": F.lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y}
    return {k: F.when(whole, v).otherwise(0.0) for k, v in parts.items()}


def _forecast(prior: Column, centre: Column) -> Column:
    """The line's value at a prior headline; NULL with too few pairs, or if all their prior headlines are equal."""
    n, x, y, xx, xy = (F.col(c) for c in _SUMS)
    spread = n * xx - x * x
    slope = (n * xy - x * y) / spread
    fits = (n >= FEWEST - 0.5) & (spread > 1e-11 * n * xx)
    return F.when(fits, centre + y / n + slope * (prior - centre - x / n))


def backtest_forecasts(revisions: DataFrame, versions: DataFrame, dimension: DataFrame) -> DataFrame:
    """How much hindsight flatters a forecast of first headlines from prior headlines.

    Per series and distinct measure: the number of observations with both forecasts,
    and the root mean square errors. The known forecast uses headlines as known the
    day before the first release, and is held against the first headline. The other
    one uses today's headlines of earlier observations, and is held against today's.
    Nothing published on the day of the first release or later touches the known forecast.
    """
    moments = headline_moments(versions, dimension, with_prior=True)
    targets = revisions.where("first_headline is not null and latest_headline is not null").select(
        *_SERIES, "observation_date", "first_release_date", "first_headline", "latest_headline"
    ).distinct()
    targets = keep(targets, "forecast-targets")
    moments = keep(moments.join(targets.select(*_SERIES).distinct(), _SERIES, "left_semi"), "headline-moments")
    # The first headline of all, which later releases leave as it is.
    centres = moments.where("headline is not null").groupBy(*_SERIES).agg(F.min_by("headline", F.struct("day", "observation_date")).alias("centre"))
    moments = moments.join(centres, _SERIES)

    steps = Window.partitionBy(*_SERIES, "observation_date").orderBy("day")
    pair = _pair(F.col("prior_headline"), F.col("headline"), F.col("centre"))
    moved = moments.select(*_SERIES, "observation_date", "day", *[v.alias(k) for k, v in pair.items()])
    moved = moved.select(*_SERIES, "day", *[(F.col(c) - F.coalesce(F.lag(c).over(steps), F.lit(0.0))).alias(c) for c in _SUMS])
    asked = targets.select(*_SERIES, F.col("first_release_date").alias("day"), *[F.lit(0.0).alias(c) for c in _SUMS])
    daily = moved.union(asked).groupBy(*_SERIES, "day").agg(*[F.sum(c).alias(c) for c in _SUMS])
    before = Window.partitionBy(*_SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = daily.select(*_SERIES, F.col("day").alias("first_release_date"), *[F.sum(c).over(before).alias(c) for c in _SUMS])

    own = targets.join(moments.select(*_SERIES, "observation_date", "day", "prior_headline"), [*_SERIES, "observation_date"])
    own = own.where("day < first_release_date").groupBy(*targets.columns).agg(F.max_by(F.struct("prior_headline"), "day")["prior_headline"].alias("prior"))
    own = own.join(known, [*_SERIES, "first_release_date"]).join(centres, _SERIES)
    own = own.select(*targets.columns, _forecast(F.col("prior"), F.col("centre")).alias("known"))

    latest = moments.groupBy(*_SERIES, "centre", "observation_date").agg(F.max_by(F.struct("headline", "prior_headline"), "day").alias("now"))
    pair = _pair(F.col("now.prior_headline"), F.col("now.headline"), F.col("centre"))
    earlier = Window.partitionBy(*_SERIES).orderBy("observation_date").rowsBetween(Window.unboundedPreceding, -1)
    latest = latest.select(*_SERIES, "centre", "observation_date", F.col("now.prior_headline").alias("prior"), *[v.alias(k) for k, v in pair.items()])
    latest = latest.withColumns({c: F.sum(c).over(earlier) for c in _SUMS})
    latest = latest.select(*_SERIES, "observation_date", _forecast(F.col("prior"), F.col("centre")).alias("hindsight"))

    both = own.join(latest, [*_SERIES, "observation_date"]).where("known is not null and hindsight is not null")

    def error(truth: str, forecast: str) -> Column:
        return F.sqrt(F.avg((F.col(truth) - F.col(forecast)) * (F.col(truth) - F.col(forecast))))

    return both.groupBy(*_SERIES).agg(
        F.count(F.lit(1)).alias("forecasts"),
        error("first_headline", "known").alias("rmse_known"),
        error("latest_headline", "hindsight").alias("rmse_hindsight"),
    )
