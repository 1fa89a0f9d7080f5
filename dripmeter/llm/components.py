"""Connected components using alternating large-star and small-star operations.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and a node's neighbours are only aggregated or joined, never collected into a list.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dripmeter.sources.filesystem import Location
from dripmeter.sources.tables import save

ROWS_PER_FILE = 1 << 20


def components(input_edges: DataFrame, folder: Location) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of node ids. Each iteration is written under the new ``folder``.
    """
    endpoint_cols = input_edges.columns
    num_edges = input_edges.count()
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    for iteration in count():
        edges = edges.where(F.col("node") != F.col("root")).distinct()
        edges = save_narrow_table(edges, folder / str(iteration), num_edges)
        neighbours = save_narrow_table(
            _neighbours(edges), folder / f"{iteration}-neighbours", num_edges
        )
        if neighbours.where(
            (F.col("least") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return edges
        edges = _small_star(_large_star(edges, neighbours))


def save_narrow_table(df: DataFrame, folder: Location, expected_rows: int) -> DataFrame:
    """Save a narrow table, basing the file count on row count rather than shuffle partitions."""
    return save(df.repartition(expected_rows // ROWS_PER_FILE + 1), folder)


def _neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's degree and the smallest id among the node and its neighbours."""
    endpoints = edges.select(F.explode(F.array("node", "root")).alias("node"), "root")
    return endpoints.groupBy("node").agg(
        F.min("root").alias("least"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = neighbours.select(F.col("node").alias("root"), "least")
    return edges.join(min_neighbours, "root").select(
        "node", F.col("least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    # High-degree nodes skew the join. Spark only splits skewed partitions if both sides come
    # directly from a shuffle.
    min_neighbours = min_neighbours.hint("rebalance")
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(min_neighbours, "node").select(
        source_node.alias("node"), F.col("least").alias("root")
    )
