"""Distributed connected components for graphs too large to fit in a single task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, pmod, xxhash64

from wickline.operators.joins import join_salted
from wickline.session import get_max_group_rows
from wickline.sources.scratch import checkpoint


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component_id`` column holding the smallest ``id`` in each node's connected component.

    ``nodes`` must have a unique ``node`` and an ``id``. ``edges`` holds undirected (``node``, ``other``) pairs
    and may contain duplicates.
    """
    with_roots = nodes.join(find_component_roots(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    with_roots = checkpoint(with_roots)
    component_ids = with_roots.groupBy("root").agg(F.min("id").alias("component_id"))
    return join_salted(with_roots, component_ids, ["root"], spread_by="node").drop(
        "root"
    )


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots themselves have no row.

    Edges are directed from the larger node to the smaller and sharded by source node. On each iteration, every
    shard looks up the parents of its destination nodes and contracts the combined edges into stars. Lookups are
    deduplicated per shard, so the centre of a large star does not become a hot key. Path lengths shrink geometrically.
    """
    spark = input_edges.sparkSession
    directed = input_edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    edges = checkpoint(directed)
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(edges.count() / get_max_group_rows(spark)),
    )
    while not _is_star_forest(edges):
        sharded_edges = edges.withColumn(
            "shard", pmod(xxhash64("node"), lit(num_shards))
        )
        parents = edges.groupBy("node").agg(F.min("root").alias("root"))
        next_hops = (
            sharded_edges.selectExpr("root AS node", "shard")
            .distinct()
            .join(parents, "node")
        )
        combined_edges = sharded_edges.unionByName(next_hops).repartition(
            num_shards, "shard"
        )
        edges = checkpoint(
            combined_edges.groupBy("shard").applyInArrow(
                _contract_edges, "node long, root long"
            )
        )
    return edges.distinct()


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component into a star, returning an edge from every non-root node to the smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _contract_edges(edges: pa.Table) -> pa.Table:
    return pa.table(
        list(to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())),
        names=["node", "root"],
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root, treating each root as pointing to itself."""
    endpoints = edges.selectExpr("explode(array(node, root)) AS node", "root")
    conflicts = (
        endpoints.groupBy("node")
        .agg(expr("min(root) != max(root) AS is_undecided"))
        .filter("is_undecided")
    )
    return conflicts.count() == 0
