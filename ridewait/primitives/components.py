"""Connected components of graphs whose edges connect nearby ids, such as cells of a grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewait.functions.times import floor_div
from ridewait.kernels.union_find import smallest_connected
from ridewait.session import materialize

IDS_PER_BLOCK = 2**16
BLOCKS_PER_MERGE = 256


def with_components(nodes: DataFrame, node: str, neighbours: Column) -> DataFrame:
    """Add a ``component`` column with the smallest id in each node's connected component.

    ``node`` names a column of unique, non-negative ids. ``neighbours`` is an array of adjacent ids.
    Each edge only needs to be listed in one direction, and null or unknown ids are ignored.

    Union-find runs independently on each block of consecutive ids. Only cross-block edges carry
    over to the next pass, which uses much larger blocks. The number of passes is therefore
    logarithmic in the id range and independent of the graph's diameter.
    """
    nodes = materialize(nodes)
    node_id = F.col(node).cast("bigint")
    edges = nodes.select(
        node_id.alias("left"),
        F.explode(neighbours.cast("array<bigint>")).alias("right"),
    ).join(nodes.select(node_id.alias("right")), "right", "left_semi")
    labelled_df = nodes.withColumn("component", node_id)

    block_size = IDS_PER_BLOCK
    while not (edges := materialize(edges)).isEmpty():
        block_edges = edges.withColumn("block", floor_div(F.col("left"), block_size))
        is_intra_block = F.col("block") == floor_div(F.col("right"), block_size)
        mapping_df = materialize(
            block_edges.where(is_intra_block)
            .groupBy("block")
            .applyInPandas(smallest_connected, "member bigint, smallest bigint")
        )
        labelled_df = _relabel_components(labelled_df, "component", mapping_df)
        edges = _relabel_components(
            block_edges.where(~is_intra_block), "left", mapping_df
        )
        edges = (
            _relabel_components(edges, "right", mapping_df)
            .select("left", "right")
            .distinct()
        )
        block_size *= BLOCKS_PER_MERGE
    return labelled_df.select(*nodes.columns, "component")


def _relabel_components(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    lookup_df = mapping_df.withColumnRenamed("member", column)
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, F.coalesce("smallest", column))
        .drop("smallest")
    )
