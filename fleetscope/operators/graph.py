"""Connected components of an undirected graph given as an edge DataFrame.

Every vertex points to the least vertex it knows of. In each round, the least
pointer among a vertex's neighbours goes to the vertex and to the vertex it
points to, and then every pointer is replaced by the pointer of its target.
Rounds go on until no pointer changes. Long chains collapse from all places at
once, so the number of rounds grows with the logarithm of the graph's size.

A round consists of joins and grouped minima: no vertex's neighbourhood is
collected into one task. Lineage is cut with ``checkpoint()`` in the cluster's
checkpoint folder each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every vertex of ``edges(src, dst)`` to its component's least vertex.

    Returns ``(vertex, component)``; vertex ids are comparable values (the
    least one names the component).
    """
    checkpoint_dir(edges.sparkSession)
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .distinct()
            .checkpoint())
    labels = (both.groupBy(F.col("src").alias("vertex"))
              .agg(F.least(F.min("dst"), F.first("src")).alias("component"))
              .checkpoint())
    while True:
        found = (both.join(labels.select(F.col("vertex").alias("dst"), F.col("component").alias("_l")), "dst")
                 .groupBy(F.col("src").alias("vertex")).agg(F.min("_l").alias("_l")))
        # the vertex that a vertex points to learns what that vertex has found
        passed_on = found.join(labels, "vertex").select(F.col("component").alias("vertex"), "_l")
        step = (labels.withColumnRenamed("component", "_l").unionByName(found).unionByName(passed_on)
                .groupBy("vertex").agg(F.min("_l").alias("component")))
        jumped = (step.join(step.select(F.col("vertex").alias("component"), F.col("component").alias("_j")),
                            "component")
                  .select("vertex", F.col("_j").alias("component"))
                  .checkpoint())
        changed = jumped.join(labels.withColumnRenamed("component", "_old"), "vertex").filter("component <> _old")
        done = changed.isEmpty()
        labels = jumped
        if done:
            return labels
