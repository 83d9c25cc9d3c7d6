"""Data-quality checks: each returns the violating rows; empty means pass.

All checks are plain DataFrame plans (filters, grouped counts, anti joins and
windows over one observation), so they run where the data is and only the
violations come out. ``quality_report`` folds any set of checks into one row
per check with a violation count and at most three examples.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.config import OBSERVATION_KEY, OPEN_END, SNAPSHOT_KEY
from vintagekit.functions.periods import MEASURES
from vintagekit.operators.snapshots import newest_snapshot_keys
from vintagekit.operators.versions import VERSION_ORDER, known_on
from vintagekit.sources.tables import dealt_by_key, keep

_OBS = list(OBSERVATION_KEY)

# Frequencies the revision logic knows how to step back from.
FREQUENCIES = ("W", "M", "Q")

REWRITE_PROBLEMS = (
    "version disappeared",
    "value changed after the fact",
    "a superseded version now ends elsewhere",
    "a version current then is now shown as having ended before the snapshot",
)


def check_not_null(df: DataFrame, required: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per (row, required column) holding NULL, with ``carry`` columns."""
    flagged = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull()
    )
    return df.select(F.explode(flagged).alias("column_name"), *carry)


def check_unique(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their number of occurrences."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique_measures(measures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Series listed more than once in the seed or in the catalog."""
    return check_unique(measures, ["series_id"]).select(
        F.lit("series_measures").alias("table_name"), "series_id", "occurrences"
    ).unionByName(
        check_unique(catalog, ["series_id"]).select(
            F.lit("series_catalog").alias("table_name"), "series_id", "occurrences"
        )
    )


def check_accepted_values(
    df: DataFrame, column: str, allowed: Sequence[str], table_name: str
) -> DataFrame:
    """Rows whose ``column`` is outside ``allowed``, compared exactly; NULL passes."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed))).select(
        F.lit(table_name).alias("table_name"),
        "series_id",
        F.lit(column).alias("column_name"),
        F.col(column).alias("value"),
    )


def check_catalog_and_seed_values(catalog: DataFrame, measures: DataFrame) -> DataFrame:
    return check_accepted_values(catalog, "frequency", FREQUENCIES, "series_catalog").unionByName(
        check_accepted_values(measures, "measure", MEASURES, "series_measures")
    )


def check_relationship(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Child rows with a non-NULL key that no parent row has."""
    keys = parent.select(on).where(F.col(on).isNotNull()).distinct()
    return child.where(F.col(on).isNotNull()).join(keys, on, "left_anti")


def check_expression(
    df: DataFrame, predicate: Column, rule: str, carry: Sequence[Column]
) -> DataFrame:
    """Rows where ``predicate`` is false or unknown (NULL counts as failing)."""
    return df.where(~F.coalesce(predicate, F.lit(False))).select(F.lit(rule).alias("rule"), *carry)


def check_table_rules(versions: DataFrame, revisions: DataFrame, summary: DataFrame) -> DataFrame:
    """The stated rules of the three built tables, as one violation list."""
    no_date = F.lit(None).cast("date").alias("observation_date")
    parts = [
        check_expression(
            versions,
            F.col("valid_from") <= F.col("valid_to"),
            "valid_from <= valid_to",
            [F.col("series_id"), F.col("observation_date")],
        ),
        check_expression(
            revisions,
            F.col("first_release_date") <= F.col("latest_release_date"),
            "first_release_date <= latest_release_date",
            [F.col("series_id"), F.col("observation_date")],
        ),
        check_expression(
            summary,
            F.col("share_revised").between(0, 1),
            "share_revised between 0 and 1",
            [F.col("series_id"), no_date],
        ),
        check_expression(
            summary,
            F.col("share_sign_flipped").between(0, 1),
            "share_sign_flipped between 0 and 1",
            [F.col("series_id"), no_date],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_empty(problems: DataFrame) -> DataFrame:
    """A problem table as a check: every row is a violation (the rewrite audit
    is reported this way)."""
    return problems


def check_coverage(versions: DataFrame, revisions: DataFrame) -> DataFrame:
    """One row of both counts when the revisions table does not have exactly
    one row per silver observation; no row otherwise."""
    silver = versions.select(*_OBS).distinct().agg(F.count(F.lit(1)).alias("silver_observations"))
    gold = revisions.agg(F.count(F.lit(1)).alias("revision_rows"))
    # Both sides are single-row aggregates, so this pairing is one row.
    return silver.crossJoin(gold).where(F.col("silver_observations") != F.col("revision_rows"))


def annotate_versions(versions: DataFrame) -> DataFrame:
    """Versions with what the per-observation checks need, from windows that
    all cluster on the observation key: one shuffle serves every check
    derived from the result."""
    order = [c for c in VERSION_ORDER if c in versions.columns]
    seq = Window.partitionBy(*_OBS).orderBy(*order)
    whole = Window.partitionBy(*_OBS)
    same_start = Window.partitionBy(*_OBS, "valid_from")
    return versions.select(
        *_OBS,
        "valid_from",
        "valid_to",
        "value",
        F.lead("valid_from").over(seq).alias("next_valid_from"),
        F.lag("value").over(seq).alias("_prev"),
        F.row_number().over(seq).alias("_n"),
        F.count_if(F.col("valid_to") == F.lit(OPEN_END)).over(whole).alias("_open"),
        F.count(F.lit(1)).over(same_start).alias("_same_start"),
        F.row_number().over(same_start.orderBy(*order)).alias("_k"),
    )


def _gap() -> Column:
    return F.datediff(F.col("next_valid_from"), F.col("valid_to"))


def _not_contiguous() -> Column:
    return F.col("next_valid_from").isNotNull() & (_gap() != 1)


def _repeats_value() -> Column:
    return (F.col("_n") > 1) & F.col("value").eqNullSafe(F.col("_prev"))


def _not_one_open() -> Column:
    return (F.col("_n") == 1) & (F.col("_open") != 1)


def _repeats_key() -> Column:
    return (F.col("_k") == 1) & (F.col("_same_start") > 1)


def suspect_versions(versions: DataFrame) -> DataFrame:
    """The annotated versions that some per-observation check reports.

    They are written once, so that the windows run once and not for every check.
    """
    wrong = _not_contiguous() | _repeats_value() | _not_one_open() | _repeats_key()
    return keep(annotate_versions(versions).where(wrong), "suspect-versions")


def contiguous_violations(annotated: DataFrame) -> DataFrame:
    gap = _gap()
    return annotated.where(_not_contiguous()).select(
        *_OBS,
        "valid_from",
        "valid_to",
        "next_valid_from",
        F.when(gap <= 0, "overlap").otherwise("gap").alias("kind"),
    )


def repeated_value_violations(annotated: DataFrame) -> DataFrame:
    return annotated.where(_repeats_value()).select(*_OBS, "valid_from", "value", F.col("_prev").alias("previous_value"))


def open_count_violations(annotated: DataFrame) -> DataFrame:
    return annotated.where(_not_one_open()).select(
        *_OBS, F.col("_open").cast("long").alias("current_versions")
    )


def repeated_key_violations(annotated: DataFrame) -> DataFrame:
    return annotated.where(_repeats_key()).select(
        *_OBS, "valid_from", F.col("_same_start").cast("long").alias("occurrences")
    )


def check_contiguous(versions: DataFrame) -> DataFrame:
    """Versions whose successor does not start the day after they end.

    Compared by day count, so an open end followed by a successor is an
    overlap and nothing overflows past 9999-12-31.
    """
    return contiguous_violations(annotate_versions(versions))


def check_one_current(versions: DataFrame) -> DataFrame:
    """Observations with no open-ended version or with several."""
    return open_count_violations(annotate_versions(versions))


def check_versions_differ(versions: DataFrame) -> DataFrame:
    """Versions repeating their predecessor's value, compared null-safely."""
    return repeated_value_violations(annotate_versions(versions))


def check_not_early(versions: DataFrame) -> DataFrame:
    """Versions published before the period they describe began."""
    return versions.where(F.col("valid_from") < F.col("observation_date")).select(
        *_OBS, "valid_from", "value"
    )


def check_versions_on_calendar(versions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Versions starting on a day that is none of the series' release dates."""
    days = calendar.select("series_id", F.col("vintage_date").alias("valid_from")).distinct()
    return versions.join(days, ["series_id", "valid_from"], "left_anti").select(
        *_OBS, "valid_from"
    )


def check_calendar_used(calendar: DataFrame, versions: DataFrame) -> DataFrame:
    """Release dates on which no version of the series starts."""
    starts = versions.select("series_id", F.col("valid_from").alias("vintage_date")).distinct()
    return calendar.join(starts, ["series_id", "vintage_date"], "left_anti").select(
        "series_id", "vintage_date"
    )


def check_as_of_unique(versions: DataFrame, dates: Sequence[_dt.date]) -> DataFrame:
    """(date, observation) pairs at which a lookup would return several versions.

    The dates are a short parameter list; each version is tagged with the
    listed dates its interval contains, so no join is needed.
    """
    listed = F.array(*[F.lit(d) for d in sorted(set(dates))])
    return (
        versions.select(
            *_OBS, F.explode(F.filter(listed, lambda d: known_on(d))).alias("as_of_date")
        )
        .groupBy("as_of_date", *_OBS)
        .agg(F.count(F.lit(1)).alias("matches"))
        .where(F.col("matches") > 1)
        .select("as_of_date", *_OBS, "matches")
    )


def history_rewrites(typed_snapshots: DataFrame) -> DataFrame:
    """Where the publisher changed its own past.

    Every older snapshot's rows are matched to the newest snapshot's rows on
    ``(series_id, observation_date, valid_from)``; the first rule that holds
    names the problem. Versions found only in the newest snapshot are never
    reported, and identical findings from different snapshots all repeat.
    """
    keyed = typed_snapshots.withColumnsRenamed(
        {"snapshot_vintage_through": "vintage_through", "snapshot_sha256": "_content_sha256"}
    )
    # About one key per series: rows are told apart where they are read, and text keys are not shuffled.
    newest_keys = F.broadcast(
        newest_snapshot_keys(keyed.select(*SNAPSHOT_KEY, F.col("snapshot_ingested_at").alias("_ingested_at")))
    )
    newest = keyed.join(newest_keys, list(SNAPSHOT_KEY), "left_semi").select(
        "series_id",
        "observation_date",
        "valid_from",
        F.col("value").alias("value_now"),
        F.col("valid_to").alias("valid_to_now"),
        F.lit(True).alias("_matched"),
    )
    older = keyed.join(newest_keys, list(SNAPSHOT_KEY), "left_anti").select(
        "series_id",
        "snapshot_as_of",
        "observation_date",
        "valid_from",
        F.col("value").alias("value_then"),
        F.col("valid_to").alias("valid_to_then"),
        F.when(F.col("snapshot_as_of") == F.lit(OPEN_END), F.col("vintage_through"))
        .otherwise(F.col("snapshot_as_of"))
        .alias("_seen_through"),
    )
    version = ["series_id", "observation_date", "valid_from"]
    pairs = dealt_by_key(older, *version, rows=typed_snapshots.count()).join(newest, version, "left")
    seen = F.col("_seen_through")
    problem = (
        F.when(F.col("_matched").isNull(), F.lit(REWRITE_PROBLEMS[0]))
        .when(~F.col("value_then").eqNullSafe(F.col("value_now")), F.lit(REWRITE_PROBLEMS[1]))
        .when(
            (F.col("valid_to_then") < seen) & (F.col("valid_to_then") != F.col("valid_to_now")),
            F.lit(REWRITE_PROBLEMS[2]),
        )
        .when(
            (F.col("valid_to_then") >= seen) & (F.col("valid_to_now") < seen),
            F.lit(REWRITE_PROBLEMS[3]),
        )
    )
    return (
        pairs.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(
            "series_id",
            "snapshot_as_of",
            "observation_date",
            "valid_from",
            "value_then",
            "value_now",
            "valid_to_then",
            "valid_to_now",
            "problem",
        )
    )


def quality_report(checks: Mapping[str, DataFrame], examples: int = 3) -> DataFrame:
    """One row per check: passed, violation count and up to ``examples``
    violating rows rendered as JSON.

    All checks' violations flow through one union, written once so that each
    check runs once: counts are partial aggregates, and the examples come from a row-number filter that Spark
    plans as a per-task top-k before the shuffle, so no check's violations
    are ever gathered whole.
    """
    spark = next(iter(checks.values())).sparkSession
    rows = None
    for name, violations in checks.items():
        part = violations.select(
            F.lit(name).alias("test_name"), F.to_json(F.struct(*violations.columns)).alias("example")
        )
        rows = part if rows is None else rows.unionByName(part)
    rows = keep(rows, "violations")
    counts = rows.groupBy("test_name").agg(F.count(F.lit(1)).alias("_violations"))
    first = Window.partitionBy("test_name").orderBy("example")
    samples = (
        rows.withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") <= examples)
        .groupBy("test_name")
        .agg(F.sort_array(F.collect_list("example")).alias("_examples"))
    )
    # The list of check names is a parameter, not data.
    tests = spark.createDataFrame([(n,) for n in checks], "test_name string")
    n = F.coalesce(F.col("_violations"), F.lit(0)).cast("long")
    return (
        tests.join(counts, "test_name", "left")
        .join(samples, "test_name", "left")
        .select(
            "test_name",
            (n == 0).alias("passed"),
            n.alias("violations"),
            F.coalesce(F.col("_examples"), F.array().cast("array<string>")).alias("examples"),
        )
    )
