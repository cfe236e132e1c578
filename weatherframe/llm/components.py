"""Connected components of a graph stored as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
)

from weatherframe.operators.frames import explode_structs, named_struct
from weatherframe.operators.keyed import lookup_join
from weatherframe.storage.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (``node``, ``root``) to one edge from each node to its component's minimum node.

    The minimum node itself has no row. Alternates the large-star and small-star operations from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so even long chains
    converge in few iterations. Each operation is an aggregation and a join, so no task has to
    collect a node's adjacency list.
    """
    edges = checkpoint(_canonicalize_edges(edges))
    while not _has_converged(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    node = greatest("node", "root").alias("node")
    root = least("node", "root").alias("root")
    return edges.filter(col("node") != col("root")).select(node, root).distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest neighbour of its root."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_roots, ["root"])
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the smallest of those roots."""
    joined = lookup_join(edges, _min_root_per_node(edges), ["node"])
    endpoints = explode(array("node", "root")).alias("node")
    return _canonicalize_edges(joined.select(endpoints, col("lowest").alias("root")))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = explode_structs(
        named_struct(id=col(name), is_node=name == "node") for name in ("node", "root")
    )
    is_unresolved = (bool_or("is_node") & (count("*") > 1)).alias("tangled")
    return (
        not edges.select(endpoints)
        .groupBy("id")
        .agg(is_unresolved)
        .filter("tangled")
        .count()
    )
