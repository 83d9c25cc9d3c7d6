"""What each release of a series brought.

A headline can only change on a day when a version of its observation, or of the
prior period, begins or ends. Only those days are looked at, so the work grows
with the number of versions, not with releases times observations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.config import OBSERVATION_KEY, OPEN_END
from vintagekit.functions.periods import headline, prior_period
from vintagekit.operators.panels import greatest_open
from vintagekit.operators.revisions import REVISED_EPSILON
from vintagekit.sources.tables import keep

_HEADLINE = ["series_id", "measure", "observation_date"]
_RELEASE = ["series_id", "measure", "number"]


def histories(versions: DataFrame) -> DataFrame:
    """The versions of each observation as one array."""
    return versions.groupBy(*OBSERVATION_KEY).agg(
        F.collect_list(F.struct("value", "valid_from", "valid_to")).alias("history")
    )


def shown_on(history: str, day: Column) -> Column:
    """The greatest value shown on a day; NULL where none is, or it was withdrawn."""
    shown = F.filter(history, lambda v: (v["valid_from"] <= day) & (day <= v["valid_to"]))
    return F.array_max(F.transform(shown, lambda v: v["value"]))


def _turns(history: str) -> Column:
    """The days on which a version begins, or is the first day over."""
    closed = F.filter(history, lambda v: v["valid_to"] < F.lit(OPEN_END))
    days = F.concat(F.transform(history, lambda v: v["valid_from"]), F.transform(closed, lambda v: F.date_add(v["valid_to"], 1)))
    return F.coalesce(days, F.array().cast("array<date>"))


def headline_moments(versions: DataFrame, dimension: DataFrame, with_prior: bool = False) -> DataFrame:
    """Each observation's headline from every day on which it may have changed.

    Columns: series_id, measure, observation_date, day, headline and, with
    ``with_prior``, the prior period's headline on that day. One set of rows per
    distinct measure of a series. Of several versions shown, the greatest value counts.
    """
    kinds = dimension.select("series_id", "measure", "frequency").distinct()
    own = keep(histories(versions), "histories")
    rows = own.join(kinds, "series_id").withColumn("period_1", prior_period("observation_date", "frequency"))
    rows = rows.withColumn("period_2", prior_period("period_1", "frequency"))
    past = ["history_1", "history_2"] if with_prior else ["history_1"]
    for name in past:
        period = name.replace("history", "period")
        rows = rows.join(own.withColumnsRenamed({"observation_date": period, "history": name}), ["series_id", period], "left")
    days = F.array_distinct(F.concat(*[_turns(name) for name in ("history", *past)]))
    rows = rows.select("series_id", "measure", "observation_date", "history", *past, F.explode(days).alias("day"))
    values = [shown_on(name, F.col("day")) for name in ("history", *past)]
    prior = [headline("measure", values[1], values[2]).alias("prior_headline")] if with_prior else []
    return rows.select(*_HEADLINE, "day", headline("measure", values[0], values[1]).alias("headline"), *prior)


def _numbered_days(versions: DataFrame) -> DataFrame:
    """Every day on which a version begins or is over, with the first release on or after it and that release's number."""
    begun = versions.select("series_id", F.col("valid_from").alias("day"), F.lit(True).alias("released"))
    over = versions.where(F.col("valid_to") < F.lit(OPEN_END)).select("series_id", F.date_add("valid_to", 1).alias("day"), F.lit(False))
    days = begun.union(over).groupBy("series_id", "day").agg(F.max("released").alias("released"))
    order = Window.partitionBy("series_id").orderBy("day")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    return days.select(
        "series_id", "day", "released",
        F.min(F.when(F.col("released"), F.col("day"))).over(later).alias("release_date"),
        (F.coalesce(F.count_if("released").over(earlier), F.lit(0)) + 1).cast("int").alias("number"),
    ).where(F.col("release_date").isNotNull())


def _headline_changes(moments: DataFrame, days: DataFrame) -> DataFrame:
    """Headlines that differ from those on the previous release: the release's number, headline before and after, and the number of the next change."""
    order = Window.partitionBy(*_HEADLINE).orderBy("number")
    return (
        moments.join(days.select("series_id", "day", "number"), ["series_id", "day"])
        .groupBy(*_HEADLINE, "number")
        .agg(F.max_by(F.struct("headline"), "day")["headline"].alias("after"))
        .withColumn("before", F.lag("after").over(order))
        .where(~F.col("before").eqNullSafe(F.col("after")))
        .withColumn("next", F.lead("number").over(order))
    )


def release_news(versions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per release and distinct measure: headlines added, revised and withdrawn since
    the previous release, the newest figure, and the largest revision.

    Releases are the days on which a version of the series begins. Before the first
    one nothing is known. Of equally large revisions the earliest period's is given.
    ``versions`` is read more than once.
    """
    days = keep(_numbered_days(versions), "numbered-days")
    changes = keep(_headline_changes(headline_moments(versions, dimension), days), "headline-changes")
    known, knew = F.col("after").isNotNull(), F.col("before").isNotNull()
    distance = F.abs(F.col("after") - F.col("before"))
    revised = known & knew & (distance > REVISED_EPSILON)
    counts = changes.groupBy(*_RELEASE).agg(
        F.count_if(known & ~knew).alias("new_headlines"),
        F.count_if(revised).alias("revised_headlines"),
        F.count_if(knew & ~known).alias("withdrawn_headlines"),
        F.max(F.when(revised, distance)).alias("furthest"),
    )
    tied = changes.where(revised).join(counts.select(*_RELEASE, "furthest"), _RELEASE).where(distance >= F.col("furthest") - REVISED_EPSILON)
    largest = tied.groupBy(*_RELEASE).agg(F.min(F.struct("observation_date", "before", "after")).alias("largest"))

    releases = days.where("released").select("series_id", "release_date", "number")
    releases = releases.join(dimension.select("series_id", "measure").distinct(), "series_id")
    last = days.agg(F.max("number")).head()[0] or 0
    shown = changes.where(known).select(
        "series_id", "measure", F.col("number").alias("first"), F.coalesce("next", F.lit(last + 1)).alias("after_last"),
        F.struct("observation_date", F.col("after").alias("headline")).alias("item"),
    )
    newest = greatest_open(shown, releases.select(*_RELEASE), ["series_id", "measure"], last + 1)
    # A series may have a measure of NULL, so the joins are null-safe.
    rows = releases
    for part in (counts, largest, newest):
        part = part.withColumnsRenamed({c: f"_{c}" for c in _RELEASE})
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _RELEASE]
        rows = rows.join(part, same[0] & same[1] & same[2], "left").drop(*[f"_{c}" for c in _RELEASE])
    return rows.select(
        "series_id",
        "measure",
        "release_date",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("new_headlines", "revised_headlines", "withdrawn_headlines")],
        F.col("item.observation_date").alias("newest_date"),
        F.col("item.headline").alias("newest_headline"),
        F.col("largest.observation_date").alias("largest_revision_date"),
        F.col("largest.before").alias("headline_before"),
        F.col("largest.after").alias("headline_after"),
    )
