"""Connected groups of a table of links, found by grouped aggregates and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancyscope.session import checkpoint_root


def connected_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node in ``links``; root is the smallest node that it is connected with.

    Each round, a node takes the smallest root among its neighbours' and then that root's own root, so even
    long chains need few rounds. Every round is checkpointed, which cuts its lineage.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.select(F.col(a).alias("node"), F.col(b).alias("other"))
             .union(links.select(F.col(b), F.col(a))).distinct().checkpoint())
    roots = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("root")).checkpoint()
    while True:
        near = (edges.join(roots.select(F.col("node").alias("other"), "root"), "other")
                .groupBy("node").agg(F.min("root").alias("near")))
        taken = roots.join(near, "node").select("node", F.col("root").alias("before"), F.least("root", "near").alias("root"))
        further = roots.select(F.col("node").alias("root"), F.col("root").alias("further"))
        jumped = (taken.join(further, "root").select("node", "before", F.least("root", "further").alias("root"))).checkpoint()
        if jumped.where("root < before").isEmpty():
            return jumped.select("node", "root")
        roots = jumped.select("node", "root")
