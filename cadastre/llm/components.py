"""Groups of linked items: within one task, and over a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastre.session import work_dir


def local_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `n` items, the smallest item that links a-b connect it to."""
    label = np.arange(n)
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            break
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label[label], label):
            label = label[label]
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every linked item.

    `links` has two columns of ids that are never null, in either order. Returns
    `node` and `component` for each item that has a smaller one in its group.
    Rounds shorten every chain by half or more: each item links to the smallest
    neighbour of its neighbour, then all of its neighbours to their smallest.
    Links are combined before each shuffle, so a hub's links don't meet in one task.
    """
    work_dir(links.sparkSession)
    a, b = links.columns
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .distinct()
        .checkpoint()
    )

    def smallest(df: DataFrame, name: str) -> DataFrame:
        # The sum gives the key a partitioning of its own, so that the join below
        # shuffles both sides and Spark can split a hub's partition.
        return df.groupBy("node").agg(F.min("to").alias("low")).select((F.col("node") + 0).alias(name), "low")

    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("to").alias("component"))
        before = state
        jumped = edges.join(smallest(edges, "to"), "to", "left").select("node", F.coalesce("low", "to").alias("to"))
        low = jumped.join(smallest(jumped, "node"), "node")
        edges = (
            low.select("node", F.col("low").alias("to"))
            .union(low.where("to != low").select("to", "low"))
            .distinct()
            .checkpoint()
        )
