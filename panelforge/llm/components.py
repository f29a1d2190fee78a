"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from panelforge.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links(a, b)``, alike for connected nodes.

    Each round merges every node into that neighbour, or itself, which comes first in a
    random order; the links between what remains go into the next round. The number of
    nodes falls by a constant factor each time, so long chains need few rounds. Nodes with
    very many links are no trouble: they are only counted by partial aggregates and joins
    that adaptive execution can split. No links give no rows.
    """
    links = links.select("a", "b").where("a <> b")
    steps: list[DataFrame] = []
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.unionByName(both.select("a", F.col("a").alias("b")))
        step = stored(near.groupBy("a").agg(F.min_by("b", F.xxhash64("b", F.lit(len(steps)))).alias("to")), "merged-nodes")
        steps.append(step)
        ends = links.join(step.withColumnRenamed("to", "x"), "a").join(step.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
        links = stored(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a <> b").distinct(), "merged-links")
        if links.isEmpty():
            break
    roots = steps[0].select(F.col("a").alias("node"), F.col("to").alias("root"))
    for step in steps[1:]:
        roots = roots.join(step.withColumnRenamed("a", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    return stored(roots, "components")
