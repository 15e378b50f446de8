"""Connected components of a table of links, by passing smallest labels along."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round takes the smallest label among a node's neighbours and then that
    label's own label, so distances halve from round to round. Labels are
    written after each round; the driver only learns whether any changed.
    """
    both = written(
        links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links"
    )
    labels = written(
        both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
        "labels",
    )
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("step")
        )
        jump = labels.select(F.col("node").alias("step"), F.col("component").alias("jump"))
        moved = written(
            lower.join(jump, "step").select("node", "old", F.least("step", "jump").alias("component")),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return labels
