"""Values by release age, and what earlier revisions say about new releases.

The release age of a value counts the series' release dates since the
observation first appeared. The versions of one observation, and the release
dates of one series, are few enough for an array. Versions are placed among the
releases once; from then on their places stand for the dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.config import OBSERVATION_KEY
from vintagekit.functions.periods import headline, prior_period
from vintagekit.operators.revisions import REVISED_EPSILON, mature_revisions
from vintagekit.operators.versions import beside_releases, catalog_frequencies, releases_before
from vintagekit.sources.tables import keep

_OBS = list(OBSERVATION_KEY)
#: A gap of the release calendar is one of at least so many usual gaps.
LONG_GAP = 1.5


def calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Places where a series' releases stopped for longer than they usually do.

    One row per pause between two release dates that lasts at least 1.5 times
    the series' median pause, with the number of releases that seem to be missing.
    """
    order = Window.partitionBy("series_id").orderBy("vintage_date")
    pauses = calendar.select("series_id", "vintage_date").distinct().select(
        "series_id",
        F.lag("vintage_date").over(order).alias("last_release"),
        F.col("vintage_date").alias("next_release"),
    ).where(F.col("last_release").isNotNull())
    pauses = pauses.withColumn("gap_days", F.date_diff("next_release", "last_release").cast("long"))
    # The median keeps a count per distinct length of pause, of which there are few.
    usual = pauses.groupBy("series_id").agg(F.median("gap_days").alias("usual_days"))
    missing = F.floor(F.col("gap_days") / F.col("usual_days") + 0.5) - 1
    return (
        pauses.join(usual, "series_id")
        .where(F.col("gap_days") >= LONG_GAP * F.col("usual_days"))
        .select("series_id", "last_release", "next_release", "gap_days", "usual_days", missing.alias("skipped"))
    )


def histories(versions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per observation its versions as one array, placed among its series' distinct releases.

    A version is shown from release ``first`` to before ``after_last``, counted from
    0. ``released`` is the place of the first release after the observation
    appeared, NULL if it never had a value, and ``releases`` how many there are.
    """
    shown = versions.select(*_OBS, "value", "valid_from", "valid_to")
    placed = beside_releases(shown, calendar.select("series_id", "vintage_date").distinct()).select(
        "share",
        *shown.columns,
        F.size("days").alias("releases"),
        releases_before(F.col("valid_from")).alias("first"),
        releases_before(F.date_add("valid_from", 1)).alias("released"),
        releases_before(F.date_add("valid_to", 1)).alias("after_last"),
    )
    published = F.col("value").isNotNull() & F.col("valid_from").isNotNull()
    dated = F.col("valid_from") <= F.col("valid_to")
    version = F.struct("value", "valid_from", "valid_to", "first", "after_last")
    return (
        placed.groupBy("series_id", "share", "observation_date")
        .agg(
            F.min(F.when(published, F.col("valid_from"))).alias("first_release_date"),
            F.min(F.when(published, F.col("released"))).alias("released"),
            F.max("releases").alias("releases"),
            F.collect_list(F.when(dated, version)).alias("history"),
        )
        .drop("share")
    )


def _changes(*arrays: str) -> Column:
    """The places from ``released`` to ``releases`` where what is shown may change, both included."""
    places = [F.array("released", "releases")]
    for name in arrays:
        history = F.coalesce(name, F.array())
        places += [F.transform(history, lambda v: v["first"]), F.transform(history, lambda v: v["after_last"])]
    within = F.filter(F.concat(*places), lambda at: (at >= F.col("released")) & (at <= F.col("releases")))
    return F.array_sort(F.array_distinct(within))


def _together(value: str, first: str, after_last: str) -> Column:
    """A history from arrays of its values and places."""
    return F.transform(
        value, lambda v, i: F.struct(v.alias("value"), F.get(first, i).alias("first"), F.get(after_last, i).alias("after_last"))
    )


def _greatest(history: str, shown) -> Column:
    return F.array_max(F.transform(F.filter(history, shown), lambda v: v["value"]))


def shown_at(history: str, place: Column) -> Column:
    """The greatest value shown at a release; NULL where none is, or it was withdrawn."""
    return _greatest(history, lambda v: (v["first"] <= place) & (place < v["after_last"]))


def revision_triangle(versions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each observation's value on its first release and on every later release of its series.

    A value is looked up once for all releases between two changes.
    """
    rows = histories(versions, calendar).where(F.col("first_release_date").isNotNull()).withColumn("changes", _changes("history"))
    day = F.col("first_release_date")
    first = _greatest("history", lambda v: (v["valid_from"] <= day) & (day <= v["valid_to"]))
    later = F.transform(
        F.slice("changes", F.lit(1), F.size("changes") - 1),
        lambda at, i: F.array_repeat(shown_at("history", at), F.get("changes", i + 1) - at),
    )
    return rows.select(*_OBS, "first_release_date", F.concat(F.array(first), F.flatten(later)).alias("value_by_age"))


def revision_persistence(
    revisions: DataFrame, newest: DataFrame, versions: DataFrame, calendar: DataFrame, catalog: DataFrame, years: int = 3
) -> DataFrame:
    """How often the direction of a revision seen at some release age still holds today.

    Per series, measure and release age: the mature observations with a
    headline at that age, those revised by then, and those whose final revision
    points the same way. An observation only makes a row where its headline
    may change, which raises the counts from that age on; the next one lowers them.
    """
    # Dealt out by observation, the rows need no further shuffle to meet their histories.
    mature = mature_revisions(revisions, newest, years).repartition(*_OBS).distinct()
    mature = mature.join(F.broadcast(catalog_frequencies(catalog)), "series_id")
    mature = mature.select(*_OBS, "measure", "first_headline", "revision", prior_period("observation_date", "frequency").alias("prior_date"))
    kept = keep(histories(versions, calendar), "histories")
    # Only values and places are dealt out, as arrays of plain numbers: a third of what an array of rows takes.
    parts = ["value", "first", "after_last"]
    own = kept.where("released < releases").select(*_OBS, "released", "releases", *[F.col("history")[c].alias(c) for c in parts])
    before = kept.select("series_id", F.col("observation_date").alias("prior_date"), *[F.col("history")[c].alias(f"prior_{c}") for c in parts])
    rows = (
        mature.join(own, _OBS)
        .join(before, ["series_id", "prior_date"], "left")
        .withColumn("history", _together("value", "first", "after_last"))
        .withColumn("prior_history", _together("prior_value", "prior_first", "prior_after_last"))
        .withColumn("changes", _changes("history", "prior_history"))
    )
    seen = F.transform(
        F.slice("changes", F.lit(1), F.size("changes") - 1),
        lambda at, i: F.struct(
            (at - F.col("released") + 1).alias("from_age"),
            (F.get("changes", i + 1) - F.col("released") + 1).alias("to_age"),
            shown_at("history", at).alias("value"),
            shown_at("prior_history", at).alias("prior"),
        ),
    )
    spans = rows.select("series_id", "measure", "first_headline", "revision", F.inline(seen))
    spans = spans.withColumn("moved", headline("measure", "value", "prior") - F.col("first_headline"))
    revised = F.abs("moved") > REVISED_EPSILON
    persisting = revised & (F.abs("revision") > REVISED_EPSILON) & (F.signum("revision") == F.signum("moved"))
    ends = F.array(
        F.struct(F.col("from_age").alias("release_age"), F.lit(1).alias("step")),
        F.struct(F.col("to_age").alias("release_age"), F.lit(-1).alias("step")),
    )
    counts = ["observations", "revised", "persisting"]
    steps = (
        spans.where(F.col("moved").isNotNull())
        .select("series_id", "measure", revised.cast("int").alias("revised"), F.coalesce(persisting, F.lit(False)).cast("int").alias("persisting"), F.inline(ends))
        .groupBy("series_id", "measure", "release_age")
        .agg(F.sum("step").alias("observations"), *[F.sum(F.col("step") * F.col(c)).alias(c) for c in counts[1:]])
    )
    # A series has at most two rows here for each of its releases.
    order = Window.partitionBy("series_id", "measure").orderBy("release_age")
    totals = steps.select(
        "series_id",
        "measure",
        "release_age",
        F.lead("release_age").over(order).alias("next_age"),
        *[F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in counts],
    )
    ages = F.explode(F.sequence(F.col("release_age").cast("long"), F.col("next_age").cast("long") - 1))
    return (
        totals.where(F.col("observations") > 0)
        .select("series_id", "measure", ages.alias("release_age"), *counts)
        .withColumn("share_persisting", F.try_divide("persisting", "revised"))
    )


def forecast_revisions(revisions: DataFrame, newest: DataFrame, years: int = 3) -> DataFrame:
    """Where the headlines of recent observations will probably settle.

    A line fitted to the mature observations of each series and measure says
    how far a first headline is usually revised. Observations too recent to be
    mature get their first headline plus that revision.
    """
    same = F.min("first_headline") == F.max("first_headline")
    fitted = mature_revisions(revisions, newest, years).distinct().groupBy("series_id", "measure").agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.when(same, 0.0).otherwise(F.regr_slope("revision", "first_headline")).alias("slope"),
        F.when(same, F.avg("revision")).otherwise(F.regr_intercept("revision", "first_headline")).alias("intercept"),
    )
    cutoff = F.add_months("newest_vintage_date", -12 * years)
    recent = revisions.join(F.broadcast(newest), "series_id").where(
        F.col("first_headline").isNotNull() & (F.col("first_release_date") > cutoff)
    )
    expected = F.col("first_headline") + F.col("intercept") + F.col("slope") * F.col("first_headline")
    return recent.distinct().join(F.broadcast(fitted), ["series_id", "measure"]).select(
        "series_id",
        "measure",
        "observation_date",
        "training_rows",
        "first_headline",
        expected.alias("expected_headline"),
        "latest_headline",
    )
