"""Past answers asked again of every stored snapshot.

A series has few snapshots beside its rows, so they travel as one array per
series. What a snapshot says about a question is looked up in a map, and a
question is never multiplied by the snapshots that say nothing about it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.config import OPEN_END
from vintagekit.operators.versions import known_on
from vintagekit.sources.tables import dealt_by_key, keep

_SNAPSHOT = ["series_id", "snapshot_vintage_through", "snapshot_sha256"]
_QUESTION = ["series_id", "observation_date", "known_on"]


def snapshot_speakers(typed: DataFrame) -> DataFrame:
    """Snapshots numbered per series in the order they were stored, with the last day each can speak for."""
    kept = typed.groupBy(*_SNAPSHOT).agg(
        F.min("snapshot_as_of").alias("as_of"), F.max("snapshot_ingested_at").alias("stored_at"), F.max("valid_from").alias("newest")
    )
    order = Window.partitionBy("series_id").orderBy("stored_at", "snapshot_vintage_through", "snapshot_sha256")
    until = F.when(F.col("as_of") == F.lit(OPEN_END), F.col("newest")).otherwise(F.col("as_of"))
    return kept.select(*_SNAPSHOT, F.row_number().over(order).alias("number"), "stored_at", until.alias("until"))


def recheck_answers(lookups: DataFrame, typed: DataFrame) -> DataFrame:
    """Ask every stored snapshot each lookup again, and tell when the answer changed.

    ``typed`` holds the typed rows of all snapshots. A snapshot can answer for days up
    to its as-of date, a full pull up to its newest release. Its answer is the
    greatest value shown on ``known_on``, NULL if withdrawn or absent. Returns one row per
    row of ``lookups``: lookup_id, answers, first_answer, latest_answer and
    changed_at, when the first snapshot with another answer than the first was stored.
    """
    speakers = keep(snapshot_speakers(typed), "speakers")
    questions = lookups.select(*_QUESTION).dropna().distinct()
    # Rows get their snapshot's number where they are read; text keys are not shuffled.
    number = speakers.select(F.col("series_id").alias("_sid"), F.col("snapshot_vintage_through").alias("_through"), F.col("snapshot_sha256").alias("_sha"), "number")
    same = (F.col("series_id") == F.col("_sid")) & F.col("snapshot_vintage_through").eqNullSafe(F.col("_through")) & F.col("snapshot_sha256").eqNullSafe(F.col("_sha"))
    shown = typed.where(F.col("value").isNotNull()).join(F.broadcast(number), same).select(
        F.col("series_id").alias("_series"), F.col("observation_date").alias("_date"), "number", "value", "valid_from", "valid_to"
    )
    shown = dealt_by_key(shown, "_series", "_date", rows=typed.count())
    # All that is said about an observation lies in one task, which serves the join and both groupings.
    asked_for = (F.col("series_id") == F.col("_series")) & (F.col("observation_date") == F.col("_date"))
    told = (
        questions.join(shown, asked_for & known_on(F.col("known_on")), "left")
        .groupBy(*_QUESTION, "number")
        .agg(F.max("value").alias("value"))
        .groupBy(*_QUESTION)
        .agg(F.map_from_entries(F.collect_list(F.when(F.col("number").isNotNull(), F.struct("number", "value")))).alias("told"))
    )

    order = speakers.groupBy("series_id").agg(F.sort_array(F.collect_list(F.struct("number", "stored_at", "until"))).alias("speakers"))
    asked = told.join(F.broadcast(order), "series_id")
    able = F.filter("speakers", lambda s: s["until"] >= F.col("known_on"))
    answers = F.transform(able, lambda s: F.struct(F.try_element_at("told", s["number"]).alias("value"), s["stored_at"].alias("stored_at")))
    asked = asked.select(*_QUESTION, answers.alias("given")).withColumn("first_answer", F.get("given", F.lit(0))["value"])
    other = F.filter("given", lambda a: ~a["value"].eqNullSafe(F.col("first_answer")))
    judged = asked.select(
        *_QUESTION,
        F.size("given").cast("bigint").alias("answers"),
        "first_answer",
        F.try_element_at("given", F.lit(-1))["value"].alias("latest_answer"),
        F.get(other, F.lit(0))["stored_at"].alias("changed_at"),
    )
    return lookups.join(judged, _QUESTION, "left").select(
        "lookup_id", F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers"), "first_answer", "latest_answer", "changed_at"
    )
