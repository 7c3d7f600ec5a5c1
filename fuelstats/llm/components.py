"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from fuelstats.operators.joins import join_lookup
from fuelstats.workspace import checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component_id``, the minimum id in its component.

    ``pairs`` has two id columns, in either order, and may contain duplicates and self-loops. Each
    step links nodes to the minimum of their neighbours' neighbours until every component is a star.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("neighbour")
    )
    while True:
        edges = checkpoint(edges.filter(col("node") != col("neighbour")).distinct())
        min_neighbours = checkpoint(
            _find_min_neighbours(edges.union(_reverse_edges(edges)))
        )
        if min_neighbours.filter(
            (col("degree") > 1) & (col("least") < col("node"))
        ).isEmpty():
            return edges.toDF("doc_id", "component_id")
        edges = checkpoint(
            _redirect_edges(_reverse_edges(edges), min_neighbours).distinct()
        )
        min_lower_neighbours = _find_min_neighbours(edges)
        edges = _redirect_edges(edges, min_lower_neighbours).union(
            min_lower_neighbours.select("node", "least")
        )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select("neighbour", "node").toDF("node", "neighbour")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    min_id = least("node", F.min("neighbour")).alias("least")
    return edges.groupBy("node").agg(min_id, count("*").alias("degree"))


def _redirect_edges(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Link each edge's neighbour to the minimum id among its node and that node's neighbours."""
    joined_df = join_lookup(edges, min_neighbours, ["node"], weight="degree")
    return joined_df.select("neighbour", "least").toDF("node", "neighbour")
