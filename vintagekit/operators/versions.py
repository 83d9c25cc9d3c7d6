"""Version histories: numbering, point-in-time reads, rewinds and lookups.

A version is the value shown for one observation over the closed knowledge
interval ``[valid_from, valid_to]``; ``valid_to = 9999-12-31`` marks the one
still shown. Every window here is partitioned by the observation key, which
holds at most a few dozen versions, never by series.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.config import OBSERVATION_KEY, OPEN_END
from vintagekit.functions.periods import prior_period
from vintagekit.sources.tables import tasks_for

_OBS = list(OBSERVATION_KEY)

VERSION_COLUMNS = [
    "series_id",
    "observation_date",
    "version_number",
    "value",
    "previous_value",
    "valid_from",
    "valid_to",
    "is_current",
    "snapshot_vintage_through",
    "snapshot_sha256",
]

# Order of versions within an observation. valid_from decides; the rest only
# makes ties between snapshots tied as newest repeatable.
VERSION_ORDER = ["valid_from", "snapshot_sha256", "valid_to", "value"]


def observation_versions(typed_newest: DataFrame) -> DataFrame:
    """Numbered versions of each observation from typed newest-snapshot rows.

    ``version_number`` counts from 1 in valid_from order; ``previous_value``
    is the preceding version's value, withdrawals included; ``is_current``
    marks the open-ended version. Both window functions share one window, so
    Spark sorts once.
    """
    w = Window.partitionBy(*_OBS).orderBy(*VERSION_ORDER)
    return typed_newest.select(
        "series_id",
        "observation_date",
        F.row_number().over(w).cast("long").alias("version_number"),
        "value",
        F.lag("value").over(w).alias("previous_value"),
        "valid_from",
        "valid_to",
        (F.col("valid_to") == F.lit(OPEN_END)).alias("is_current"),
        F.col("snapshot_vintage_through"),
        F.col("snapshot_sha256"),
    )


def current_values(versions: DataFrame) -> DataFrame:
    """Open-ended versions, withdrawn ones (NULL value) included."""
    return versions.where(F.col("valid_to") == F.lit(OPEN_END))


def known_on(d: _dt.date | Column) -> Column:
    """Predicate: the version's closed interval contains day ``d``."""
    day = d if isinstance(d, Column) else F.lit(d)
    return (F.col("valid_from") <= day) & (day <= F.col("valid_to"))


def point_in_time_lookup(
    versions: DataFrame,
    d: _dt.date,
    series: Sequence[str] | None = None,
    observation_range: tuple[_dt.date | None, _dt.date | None] | None = None,
) -> DataFrame:
    """Every version shown on day ``d``, optionally for some series and periods.

    All conditions are plain column predicates, so on a published table they
    reach the Parquet scan and skip row groups outside the range.
    """
    out = versions.where(known_on(d))
    if series is not None:
        out = out.where(F.col("series_id").isin(list(series)))
    if observation_range is not None:
        start, end = observation_range
        if start is not None:
            out = out.where(F.col("observation_date") >= F.lit(start))
        if end is not None:
            out = out.where(F.col("observation_date") <= F.lit(end))
    return out.select("series_id", "observation_date", "value", "valid_from", "valid_to")


def _with_current_flag(df: DataFrame) -> DataFrame:
    if "is_current" in df.columns:
        return df.withColumn("is_current", F.col("valid_to") == F.lit(OPEN_END))
    return df


def rewind_clipped(versions: DataFrame, d: _dt.date) -> DataFrame:
    """History as a pull clipped to ``d`` reports it: later versions dropped,
    ends cut to ``d``."""
    return _with_current_flag(
        versions.where(F.col("valid_from") <= F.lit(d)).withColumn(
            "valid_to", F.least(F.col("valid_to"), F.lit(d))
        )
    )


def rewind_calendar(calendar: DataFrame, d: _dt.date) -> DataFrame:
    """Release calendar as known on ``d``."""
    return calendar.where(F.col("vintage_date") <= F.lit(d))


def rewind_open(versions: DataFrame, d: _dt.date) -> DataFrame:
    """History as a full pull on ``d`` saw it: later versions dropped, versions
    still shown on ``d`` left open."""
    return _with_current_flag(
        versions.where(F.col("valid_from") <= F.lit(d)).withColumn(
            "valid_to",
            F.when(F.col("valid_to") >= F.lit(d), F.lit(OPEN_END)).otherwise(F.col("valid_to")),
        )
    )


def versions_from_releases(releases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dated releases ``(series_id, observation_date, release_date, value)`` to
    a contiguous version history and its release calendar.

    A release repeating the previous value (null-safely) is no new version.
    Each remaining release lasts until the day before the next; the last one
    stays open.
    """
    distinct = releases.select(*_OBS, "release_date", "value").distinct()
    order = Window.partitionBy(*_OBS).orderBy("release_date", "value")
    kept = distinct.withColumn("_prev", F.lag("value").over(order)).withColumn(
        "_first", F.row_number().over(order) == 1
    )
    kept = kept.where(F.col("_first") | ~F.col("value").eqNullSafe(F.col("_prev")))
    nxt = Window.partitionBy(*_OBS).orderBy("release_date", "value")
    history = kept.select(
        *_OBS,
        "value",
        F.col("release_date").alias("valid_from"),
        F.coalesce(F.date_sub(F.lead("release_date").over(nxt), 1), F.lit(OPEN_END)).alias(
            "valid_to"
        ),
    )
    calendar = releases.select("series_id", F.col("release_date").alias("vintage_date")).distinct()
    return history, calendar


def observation_lifecycle(versions: DataFrame) -> DataFrame:
    """Per observation: version count, first real release and current start."""
    return versions.groupBy(*_OBS).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.when(F.col("value").isNotNull(), F.col("valid_from"))).alias("first_release_date"),
        F.max(F.when(F.col("valid_to") == F.lit(OPEN_END), F.col("valid_from"))).alias(
            "latest_release_date"
        ),
    )


def first_value() -> Column:
    """Aggregate: the value first published. Of several on that day the greatest
    counts; max_by skips NULL orderings, and so withdrawn versions."""
    earliest = F.struct(-F.unix_date("valid_from"), F.col("value"))
    return F.max_by("value", F.when(F.col("value").isNotNull(), earliest))


def current_value() -> Column:
    """Aggregate: the value still shown, NULL if withdrawn; the greatest of several."""
    return F.max(F.when(F.col("valid_to") == F.lit(OPEN_END), F.col("value")))


def first_release(versions: DataFrame) -> DataFrame:
    """Per observation: first non-withdrawn value and the day it appeared."""
    return versions.groupBy(*_OBS).agg(
        F.min(F.when(F.col("value").isNotNull(), F.col("valid_from"))).alias("first_release_date"),
        first_value().alias("first_value"),
    )


def catalog_frequencies(catalog: DataFrame) -> DataFrame:
    return catalog.select("series_id", "frequency").distinct()


def prior_period_dates(versions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each observation's prior period by calendar arithmetic, and whether that
    period has any versions; a missing period is never replaced by the row
    before it."""
    observations = versions.select(*_OBS).distinct()
    with_prior = observations.join(catalog_frequencies(catalog), "series_id", "left").withColumn(
        "prior_date", prior_period("observation_date", "frequency")
    )
    existing = observations.select(
        "series_id", F.col("observation_date").alias("prior_date"), F.lit(True).alias("_exists")
    )
    return with_prior.join(existing, ["series_id", "prior_date"], "left").select(
        *_OBS,
        "frequency",
        "prior_date",
        F.coalesce(F.col("_exists"), F.lit(False)).alias("prior_exists"),
    )


def latest_with_prior(versions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each observation's current value and its prior period's current value."""
    latest = versions.groupBy(*_OBS).agg(current_value().alias("latest_value"))
    with_prior = latest.join(catalog_frequencies(catalog), "series_id", "left").withColumn(
        "prior_date", prior_period("observation_date", "frequency")
    )
    prior = latest.select(
        "series_id",
        F.col("observation_date").alias("prior_date"),
        F.col("latest_value").alias("latest_prior_value"),
    )
    return with_prior.join(prior, ["series_id", "prior_date"], "left").select(
        *_OBS, "prior_date", "latest_value", "latest_prior_value"
    )


# Versions of one series are dealt over up to so many tasks.
SHARES = 16


def beside_releases(versions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Versions with ``days``, their series' release dates in order, repeats included.

    ``days`` is empty for a series without releases. Rows are dealt out by series
    and ``share``, a number made from the observation date, so that one large series
    does not end in one task; grouping by both and the date needs no further
    shuffle. What follows makes far more rows than it reads, so the number of tasks
    is fixed: Spark would otherwise merge partitions by their size. It grows with
    ``versions``, which are counted for it.
    """
    tasks = max(int(versions.sparkSession.conf.get("spark.sql.shuffle.partitions")), tasks_for(versions, versions.count()))
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))
    days = (
        calendar.groupBy("series_id")
        .agg(F.sort_array(F.collect_list("vintage_date")).alias("days"))
        .select("series_id", shares.alias("share"), "days")
    )
    dealt = versions.withColumn("share", F.pmod(F.hash("observation_date"), F.lit(SHARES)))
    joined = dealt.repartition(tasks, "series_id", "share").join(days, ["series_id", "share"], "left")
    return joined.withColumn("days", F.coalesce("days", F.array().cast("array<date>")))


def releases_before(day: Column) -> Column:
    """How many of ``days`` lie before a day, found by halving."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(20))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.get("days", at + step - 1) < day, at + step).otherwise(at),
    )


def real_time_vintage_grid(calendar: DataFrame, versions: DataFrame) -> DataFrame:
    """Every observation's value as shown on each of its series' release dates.

    An interval join on series alone would compare every version with every
    release of its series. Instead a version finds the place of its first and last
    release in the series' sorted dates and takes those between. Its rows thus
    follow each other, so columnar files store its period and value once.
    """
    shown = versions.select("series_id", "observation_date", "value", "valid_from", "valid_to")
    placed = (
        beside_releases(shown.where(F.col("valid_from") <= F.col("valid_to")), calendar)
        .withColumn("first", releases_before(F.col("valid_from")))
        .withColumn("after_last", releases_before(F.date_add("valid_to", 1)))
    )
    days = F.slice("days", F.col("first") + 1, F.col("after_last") - F.col("first"))
    return placed.select("series_id", F.explode(days).alias("vintage_date"), "observation_date", "value")


def point_in_time_join(lookups: DataFrame, versions: DataFrame) -> DataFrame:
    """Each lookup with the version of its observation shown on ``known_on``.

    A left equi-join on the observation key with the interval as a residual
    condition; lookups without a match keep one row with NULL versions.
    """
    v = versions.select(
        F.col("series_id").alias("_sid"),
        F.col("observation_date").alias("_od"),
        "value",
        "valid_from",
        "valid_to",
    )
    cond = (
        (F.col("series_id") == F.col("_sid"))
        & (F.col("observation_date") == F.col("_od"))
        & known_on(F.col("known_on"))
    )
    return lookups.join(v, cond, "left").select(
        "lookup_id", "series_id", "observation_date", "known_on", "value", "valid_from", "valid_to"
    )
