"""Point-in-time analytics on revised economic series, built on Spark.

A publisher revises figures after it first releases them. This package keeps
every version it ever showed and answers questions as of any date:

* ``sources``    read and write the raw snapshot lake, landed API pages and
                 published silver/gold tables.
* ``functions``  column expressions: strict parsing, calendar arithmetic,
                 headline numbers, canonical JSON lines.
* ``operators``  DataFrame-to-DataFrame building blocks: snapshot selection,
                 version histories, as-of lookups, revision statistics,
                 data-quality checks and ingest decisions.
* ``plans``      end-to-end jobs that chain the operators: the full build,
                 the ingest run, incremental refresh and replays.
* ``streaming``  Structured Streaming versions of ingest, page audit and
                 lookup answering.
"""

from vintagekit.config import OPEN_END

__all__ = ["OPEN_END"]
