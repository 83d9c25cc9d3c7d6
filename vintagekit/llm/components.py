"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagekit.llm.corpus_tables import work_table


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: columns ``node`` and ``component``.

    ``links`` has bigint columns ``a`` and ``b``; direction, repeats and loops
    don't matter, and nodes without links are absent. Each round gives every
    node the smallest label among its own, its neighbours' and that label's own
    label, so long chains shrink by halves. Minima are taken before rows are
    dealt out, so a node with very many neighbours burdens no single task.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = work_table(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = work_table(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "component")
        least = near.union(labels).groupBy("node").agg(F.min("component").alias("least"))
        jump = labels.select(F.col("node").alias("least"), "component")
        new = least.join(jump, "least").select("node", "component")
        new = work_table(new.join(labels.withColumnRenamed("component", "old"), "node"), "labels")
        if new.where("component != old").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
