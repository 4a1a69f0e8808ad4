"""Connected components of a link table, by label propagation with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinesql.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round a node takes the smallest label among its neighbours and then
    its label's own label, so long chains shrink by half. Labels are written
    to the shared folder after each round and never reach the driver.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component"))
    labels = written(labels, "labels")
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy("a").agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        moved = written(
            lower.join(above, "component", "left").select(
                "node", F.coalesce("above", "component").alias("component"),
                (F.coalesce("above", "component") != F.col("old")).alias("moved")),
            "labels")
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels
