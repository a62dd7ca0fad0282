"""Distributed connected components for graphs of any shape and size."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridewait.sources.scratch import Materializer

EDGE_SCHEMA = "node bigint, parent bigint"

_EDGES_PER_FILE = 2**20


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``edges`` point from a ``node`` to a smaller ``parent``. In each iteration, a node keeps only its
    smallest parent and shortcuts to that node's parent, while its other parents are linked to each
    other instead (Liu and Tarjan, 2019). Path lengths halve until only stars remain. The only skewed
    key is the centre of a large star, in a plain two-table join that adaptive execution can split.
    """
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("best")
    dst = F.coalesce("grandparent", "parent")
    src = F.when(parent == min_parent, node).otherwise(min_parent)

    edges = materialize(edges)
    num_edges = edges.count()
    num_files = max(
        edges.sparkSession.sparkContext.defaultParallelism, num_edges // _EDGES_PER_FILE
    )
    changed = num_edges > 0
    while changed:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("best")).coalesce(num_files)
        )
        observation = Observation()
        edges = materialize(
            edges.join(min_parents, "node")
            .join(min_parents.toDF("parent", "grandparent"), "parent", "left")
            .where(src != dst)
            .groupBy(
                F.greatest(src, dst).alias("node"),
                F.least(src, dst).alias("parent"),
            )
            .agg(F.bool_or((parent != min_parent) | (parent != dst)).alias("moved"))
            .observe(observation, F.bool_or("moved").alias("moved"))
            .drop("moved")
            .coalesce(num_files)
        )
        changed = observation.get["moved"]
    return edges.toDF("node", "root")


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself."""
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
