"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SMALL = 500_000  # links up to which a minimum per node (16 bytes each) is sent to every task
ROWS_PER_TASK = 50_000


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of the same orderable type, a link per row in
    either direction; links of a node to itself are ignored.  Returns ``node``
    and ``component`` for every node that is not the smallest of its own
    component.

    Each pass points all neighbours of a node at the smallest one, first those
    above the node, then those below it, until every component is a star around
    its smallest node.  The number of passes grows with the logarithm of a
    component's size.  Each is a minimum per node joined back to the links: by
    broadcast while there are few links, else by a shuffle, where a node with
    very many links is split like any other skewed key.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node > component").distinct().checkpoint()
    state = _state(edges)
    while True:
        count = state[0]
        sent = F.broadcast if count <= SMALL else lambda table: table
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        above = (
            both.where("component > node")
            .join(sent(least), "node")
            .select(F.col("component").alias("node"), F.least("least", "node").alias("component"))
        )
        lowest = above.groupBy("node").agg(F.min("component").alias("least"))
        below = (
            above.join(sent(lowest), "node")
            .where("component > least")
            .select(F.col("component").alias("node"), F.col("least").alias("component"))
        )
        stars = below.unionByName(lowest.withColumnRenamed("least", "component")).distinct()
        edges = stars.coalesce(count // ROWS_PER_TASK + 1).checkpoint()
        before, state = state, _state(edges)
        if state == before:
            return edges


def _state(edges: DataFrame) -> tuple:
    """The number of links, and a sum that differs for different ones."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(20,0)"))).first())
