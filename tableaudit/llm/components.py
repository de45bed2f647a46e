"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.tables import discard, written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node, as ``component``, for every node of the links ``a``, ``b``.

    Every round gives each node the smallest label among its neighbours' and then
    the label of that label, so chains shorten by halves.  Sums and minima are
    combined before the shuffle, so a node linked with a third of all others is
    no single task's work.
    """
    there_and_back = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = links.where("a != b").select(F.inline(there_and_back)).distinct()
    both = written(both, "links")  # before its second use, as finding the links may be long work
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    table = written(labels, "labels")
    labels = table
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        hooked = (labels.join(near, labels["node"] == near["a"])
                  .select("node", F.col("component").alias("old"), F.least("component", "near").alias("next")))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        step = written(hooked.join(jump, "next").select("node", F.least("next", "far").alias("component"),
                                                        (F.least("next", "far") != F.col("old")).alias("changed")), "labels")
        discard(table)
        table, labels = step, step.select("node", "component")
        if not step.where("changed").limit(1).count():
            discard(both)
            return labels
