"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all ends of the links ``a``, ``b``.

    Each step gives every node the smallest label among its neighbours and
    then that label's own label, so the steps grow with the logarithm of the
    longest chain.  Labels are checkpointed after each step.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).toDF("node", "neighbour").distinct().checkpoint()
    labels = edges.groupBy("node").agg(F.min(F.least("node", "neighbour")).alias("component")).checkpoint()
    while True:
        offered = (
            edges.join(labels.toDF("neighbour", "offer"), "neighbour").groupBy("node").agg(F.min("offer").alias("offer"))
        )
        lowered = labels.join(offered, "node").select("node", "component", F.least("component", "offer").alias("lower"))
        onward = labels.select(F.col("node").alias("lower"), F.col("component").alias("onward"))
        step = lowered.join(onward, "lower").select("node", "component", F.least("lower", "onward").alias("next")).checkpoint()
        labels = step.select("node", F.col("next").alias("component"))
        if step.filter("next != component").isEmpty():
            return labels
