"""Secrets in text, and credentials whose parts only mean something together.

Some strings give themselves away: an assignment to ``password``, a cloud
access key, a long hexadecimal string. Others, such as a random-looking word or
a login name, are weak candidates. The parts found in a text are joined by
their intervals: a weak part is reported only where the parts that complete it
lie in the same scope, a stretch of a few hundred characters. All steps are
DataFrame operations; Spark's regular expressions do the search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagekit.llm.corpus_tables import work_table

#: Characters that may lie between two parts of one credential.
SCOPE = 200

#: What a match must have to count: characters of the whole, or of what is assigned.
ASSIGNED_CHARS = 8

#: Kinds reported wherever they occur. Lengths in a pattern don't change which
#: strings match where the same characters could not start a match later on.
STRONG = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}+",
}
#: Kinds reported only next to their complements.
WEAK = {
    "identifier": r"""(?i)(?<![a-z])(?:client_?id|account|user_?name|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}+""",
    "opaque": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+={0,2}",
    "endpoint": r"""(?i)(?:https?|ftp|jdbc:[a-z]{2,12}|postgres|postgresql|mysql|mongodb|redis|amqp|s3)://[^\x20\x09-\x0D"'<>]{4,}+""",
}
KINDS = (*STRONG, *WEAK)
#: Which part of a credential each kind is.
ROLES = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "identifier", "identifier": "identifier", "endpoint": "endpoint"}


def _matches(text: F.Column, kind: str) -> F.Column:
    """Matches of one kind: its place among the kinds, how long the text before it is since the last match, its length, whether it counts."""
    pattern = F.lit((STRONG | WEAK)[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(2)) if kind == "assign" else found
    parts = F.arrays_zip(F.split(text, (STRONG | WEAK)[kind], -1).alias("gap"), found.alias("match"), value.alias("value"))
    least = ASSIGNED_CHARS if kind == "assign" else 0
    return F.transform(
        parts,
        lambda x, i: F.struct(F.lit(KINDS.index(kind)).alias("kind"), i.alias("place"), F.char_length(x["gap"]).alias("gap"), F.char_length(x["match"]).alias("length"), (F.char_length(x["value"]) >= least).alias("counts")),
    )


def _linked(spans: DataFrame, scope: int) -> DataFrame:
    """Weak spans that stand with their complements: row, kind, start, end.

    An identifier or a random-looking word needs the other one within the
    scope; an endpoint needs both. What is reported anyway is not reported twice. The join meets only spans of one text whose
    stretches of ``scope`` characters are neighbours.
    """
    role = F.element_at(F.create_map(*(F.lit(x) for k, r in ROLES.items() for x in (KINDS.index(k), r))), F.col("kind"))
    spans = spans.withColumn("role", role)
    reach = F.sequence(F.floor((F.greatest(F.col("start") - scope, F.lit(0))) / scope), F.floor((F.col("end") + scope) / scope))
    weak = spans.where(F.col("kind") >= len(STRONG)).withColumn("stretch", F.explode(reach))
    near = spans.select("row", F.explode(F.sequence(F.floor(F.col("start") / scope), F.floor((F.col("end") - 1) / scope))).alias("stretch"), F.col("role").alias("other"), F.col("start").alias("from"), F.col("end").alias("to"), (F.col("kind") < len(STRONG)).alias("strong"))
    covered = F.col("strong") & (F.col("from") < F.col("end")) & (F.col("start") < F.col("to"))
    met = weak.join(near, ["row", "stretch"]).where((F.col("from") - F.col("end") <= scope) & (F.col("start") - F.col("to") <= scope)).where(covered | (F.col("role") != F.col("other")))
    met = met.groupBy("row", "kind", "start", "end", "role").agg(F.max((F.col("other") == "secret").cast("int")).alias("secret"), F.max((F.col("other") == "identifier").cast("int")).alias("identifier"), F.max(covered.cast("int")).alias("covered"))
    complete = F.when(F.col("role") == "endpoint", F.col("secret") + F.col("identifier") == 2).when(F.col("role") == "secret", F.col("identifier") == 1).otherwise(F.col("secret") == 1)
    return met.where(complete & (F.col("covered") == 0)).select("row", "kind", "start", "end")


def find_credentials(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Spans of secrets in every text.

    Returns one row per row of ``docs``: doc_id and ``spans``, an array of kind,
    start and end (code points, end exclusive), by start, then kind. Kinds are
    those of ``STRONG``, wherever they occur, and of ``WEAK``, where their
    complements are in scope. Null and empty texts have no spans. Matches of
    one kind never overlap; those of two kinds may.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.filter(F.concat(*(_matches(text, k) for k in KINDS)), lambda x: x["length"].isNotNull()).alias("matches"))
    found = work_table(found, "secret-matches")
    each = found.select("row", F.inline("matches"))
    so_far = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("place"))
    spans = each.withColumn("end", so_far).where("counts").select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    spans = work_table(spans, "secret-spans")
    reported = spans.where(F.col("kind") < len(STRONG)).unionByName(_linked(spans, scope))
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    listed = reported.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", F.col("kind").alias("order"), "end", name.alias("kind")))).alias("spans"))
    kept = F.transform("spans", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return found.select("row", "doc_id").join(listed, "row", "left").select("doc_id", F.coalesce(kept, empty).alias("spans"))
