"""Group search terms by the connected components of the job board's related-search graph."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmill.operators.api import parse_related_items
from advertmill.operators.skew import salted_lookup_join
from advertmill.scratch import checkpoint_to_parquet


def group_related_searches(responses: DataFrame) -> DataFrame:
    """Return each lower-cased term with the minimum term and the size of its component."""
    edges = (
        parse_related_items(responses)
        .where("problem IS NULL AND searched IS NOT NULL AND keywords IS NOT NULL")
        .select(
            F.lower("searched").alias("source"), F.lower("keywords").alias("target")
        )
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("root").agg(F.count("*").alias("group_size"))
    with_sizes = salted_lookup_join(
        components, component_sizes, "root", spread_by=["node"]
    )
    return with_sizes.selectExpr("node AS term", "root AS group_term", "group_size")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected (source, target) graph with its component's minimum, `root`.

    Each task first reduces its edges to stars, which is enough for a dense component. Large-star
    and small-star steps then alternate until every component is one star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The number of iterations is
    polylogarithmic in the length of the longest path, and no step increases the edge count.
    """
    initial_edges = checkpoint_to_parquet(
        _compute_local_stars(input_edges.select("source", "target").distinct())
    )
    edges = initial_edges.where("node != other")
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(
            _small_star(checkpoint_to_parquet(_large_star(edges)))
        )
    # Restore each local root's self-loop. If it has since gained a smaller parent, min() picks that.
    candidates = edges.union(initial_edges.where("node = other"))
    return candidates.groupBy("node").agg(F.min("other").alias("root"))


def _compute_local_stars(edges: DataFrame) -> DataFrame:
    """Run union-find per Arrow batch, mapping each `node` to its component's minimum, `other`."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while (parent := parents.setdefault(node, node)) != node:
                parents[node], node = parents[parent], parent
            return node

        for batch in batches:
            parents.clear()
            for edge in zip(*batch.to_pydict().values()):
                min_root, max_root = sorted(map(find_root, edge))
                parents[max_root] = min_root
            yield pa.record_batch(
                [list(parents), list(map(find_root, parents))], schema=batch.schema
            )

    return edges.mapInArrow(union_find, edges.schema).toDF("node", "other")


def _with_min_neighbour(edges: DataFrame, among: DataFrame) -> DataFrame:
    """Add `smallest` to each edge: the minimum of its `node` and that node's neighbours in `among`."""
    min_neighbours = among.groupBy("node").agg(
        F.min(F.least("node", "other")).alias("smallest")
    )
    return salted_lookup_join(edges, min_neighbours, "node", spread_by=["other"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.selectExpr("other AS node", "node AS other")
    edges_with_min = _with_min_neighbour(
        reversed_edges, among=edges.union(reversed_edges)
    )
    return edges_with_min.selectExpr("other AS node", "smallest AS other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = _with_min_neighbour(edges, among=edges)
    child_expr = "if(other = smallest, node, other) AS node"
    return edges_with_min.selectExpr(child_expr, "smallest AS other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("count(*) AS degree"), F.expr("any(points) AS leaf")
    )
    return degrees.where("leaf AND degree > 1").isEmpty()
