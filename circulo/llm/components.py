"""Connected components of a table of links.

Union-find runs inside each task on that task's links and leaves a forest: one link from
each node to its root.  What the tasks found about a node meets by aggregation, and the
roots become the links of the next round, until no node has two roots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulo.llm.stored import stored

TASK_LINKS = 1 << 18


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links a-b and the smallest node that each is linked to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent = list(range(len(nodes)))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for x, y in zip(at[:len(a)].tolist(), at[len(a):].tolist()):
        x, y = find(x), find(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    return nodes, nodes[[find(x) for x in range(len(nodes))]]


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> pa.RecordBatch:
        node, root = roots(*(np.concatenate(x) for x in zip(*held)))
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], ["a", "b"])

    size = 0
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        size += len(batch)
        if size >= TASK_LINKS:
            yield merged()
            size = 0
    if held:
        yield merged()


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) between long ids: (node, component), the component being its smallest node.

    Nodes without a link are not listed.  Links are read in bounded blocks, a node's roots
    are reduced by minimum before they are shuffled, and each round is stored.
    """
    schema = "a long, b long"
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long"))
    while True:
        forest = stored(links.mapInArrow(_forest, schema), "components")
        lowest = forest.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
        lowest = stored(lowest, "components")
        # A node's own root links on where another block knows a smaller one.
        onward = (forest.join(lowest, "a").where("b <> low")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        up = lowest.select(F.col("a").alias("a"), F.col("low").alias("b"))
        climbing = (up.alias("x").join(up.where("a <> b").alias("y"), F.expr("x.b = y.a"))
                    .select("x.a", F.col("y.b").alias("b")))
        more = stored(onward.unionByName(climbing), "components")
        if more.isEmpty():
            return up.toDF("node", "component")
        links = up.unionByName(more)
