"""Connected components using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.scratch import Scratch


def label_components(df: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` reachable via ``links`` (doc_id, other_id), including a row's own.

    In each iteration, a node takes its smallest neighbour as parent and shortcuts to its grandparent, while its other
    edges are rewired to the parents of their endpoints (Liu and Tarjan, 2019). Path lengths halve, the edge count
    never grows, and no step collects an adjacency list, so a single component can safely contain most of the rows.
    Links with a null endpoint are ignored.
    """
    edges = scratch.save(
        _orient_edges(
            links.select(F.col("doc_id").alias("a"), F.col("other_id").alias("b"))
        ).distinct()
    )
    while True:
        parents = scratch.save(
            edges.groupBy("node").agg(F.min("lower").alias("parent"))
        )
        contracted = scratch.save(_contract_edges(edges, parents))
        if contracted.filter("moved").isEmpty():
            break
        edges = _orient_edges(contracted)
    labels = parents.select(
        F.col("node").alias("doc_id"), F.col("parent").alias("component_id")
    )
    return df.join(labels, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS lower"
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    lower_parents = parents.selectExpr("node AS lower", "parent AS parent_of_lower")
    return (
        edges.join(parents, "node")
        .join(lower_parents, "lower", "left")
        .selectExpr(
            "if(lower = parent, node, parent) AS a",
            "coalesce(parent_of_lower, lower) AS b",
            "lower != parent OR parent_of_lower IS NOT NULL AS moved",
        )
    )
