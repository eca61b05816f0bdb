"""Graph algorithms: connected components and root finding.

Both need a number of iterations logarithmic in the longest path. Each iteration is staged to
shared storage, which truncates the lineage and survives executor loss.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from fareledger.functions.columns import alias_columns, make_struct
from fareledger.functions.money import or_zero
from fareledger.operators.scale.joins import join_many_to_one
from fareledger.sources.scratch import staged

# Number of edges a task merges in memory at a time.
_LINKS_PER_MERGE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, group)`` for each non-isolated node; ``group`` is its component's minimum node.

    ``edges`` has two columns of the same type. Implements the large-star / small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It uses only min
    aggregations and joins, so a high-degree node's edges are never collected in a single task.
    """
    src, dst = edges.columns
    oriented = edges.where(col(src) != col(dst)).select(
        *alias_columns(node=greatest(src, dst), group=least(src, dst))
    )
    stars = _contract_edges(oriented)
    while not _has_converged(stars):
        stars = _contract_edges(_small_star(_large_star(stars)))
    roots = stars.select(col("group").alias("node"), "group").distinct()
    return stars.unionByName(roots)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Coalesce edges into partitions of about one merge batch and contract each locally.

    Merging more edges per task reduces the number of iterations.
    """
    edges = staged(edges)
    num_partitions = edges.count() // _LINKS_PER_MERGE + 1
    return staged(_merge_within_partitions(edges.coalesce(num_partitions)))


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key)).agg(
        F.min(edges["group"]).alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with its minimum neighbour, if that is smaller still."""
    joined = join_many_to_one(edges, _min_neighbours(edges, "group"), "group", "left")
    return joined.select("node", coalesce("lowest", "group").alias("group")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_many_to_one(edges, _min_neighbours(edges, "node"), "node")
    node = when(col("group") == col("lowest"), col("node")).otherwise(col("group"))
    return joined.select(*alias_columns(node=node, group="lowest")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the graph is a set of stars: every node with an outgoing edge has degree 1."""
    endpoints = array(
        make_struct(id="node", points=lit(True)),
        make_struct(id="group", points=lit(False)),
    )
    is_unconverged = bool_or("points") & (count("*") > 1)
    nodes = (
        edges.select(inline(endpoints))
        .groupBy("id")
        .agg(is_unconverged.alias("tangled"))
    )
    return nodes.where("tangled").isEmpty()


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars with union-find, as a map-side combine."""
    merge_size = _LINKS_PER_MERGE

    def build_stars(buffer: list[pd.DataFrame]) -> pd.DataFrame:
        endpoints = pd.concat(
            [batch[column] for column in ("node", "group") for batch in buffer]
        )
        indices, nodes = pd.factorize(endpoints, sort=True)
        src, dst = np.split(indices, 2)
        root = np.arange(len(nodes))
        while (unmerged := root[src] != root[dst]).any():
            src = root[src[unmerged]]
            dst = root[dst[unmerged]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(root, root[root]):
                root = root[root]
        is_leaf = root != np.arange(len(nodes))
        return pd.DataFrame({"node": nodes[is_leaf], "group": nodes[root[is_leaf]]})

    def merge_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += len(batch)
            if num_edges >= merge_size:
                yield build_stars(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield build_stars(buffer)

    return edges.mapInPandas(merge_batches, edges.schema)


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root by following ``(node, parent, weight)`` edges, one per node.

    Returns ``(node, root, depth, weight, circular)``; ``root``, ``depth`` and ``weight`` are null
    for paths that reach a cycle. Uses pointer jumping, so each iteration doubles the path length.
    If an iteration resolves no path, all unresolved paths must lead to cycles.
    """
    non_roots = edges.select(col("node").alias("parent"), lit(True).alias("open"))
    initial_paths = join_many_to_one(edges, non_roots, "parent", "left").select(
        "node",
        "parent",
        lit(1).cast("long").alias("depth"),
        or_zero("weight").cast("decimal(37,4)").alias("weight"),
        col("open").isNotNull().alias("open"),
    )
    current = staged(initial_paths)
    resolved = current.where("not open")
    prev_open_count = None
    open_count = current.where("open").count()
    while open_count not in (0, prev_open_count):
        paths = current.where("open")
        current = staged(_extend_paths(paths, resolved.unionByName(paths)))
        resolved = resolved.unionByName(current.where("not open"))
        prev_open_count = open_count
        open_count = current.where("open").count()
    rooted = resolved.select(
        "node", col("parent").alias("root"), "depth", "weight", "open"
    )
    cyclic = current.where("open").select("node", "open")
    paths = rooted.unionByName(cyclic, allowMissingColumns=True)
    return paths.withColumnRenamed("open", "circular")


def _extend_paths(paths: DataFrame, known: DataFrame) -> DataFrame:
    """Extend each path with the ``known`` path that starts at its last node."""
    next_paths = known.select(
        col("node").alias("parent"),
        struct("parent", "depth", "weight", "open").alias("next"),
    )
    return join_many_to_one(paths, next_paths, "parent").select(
        "node",
        "next.parent",
        (col("depth") + col("next.depth")).alias("depth"),
        (col("weight") + col("next.weight")).cast("decimal(37,4)").alias("weight"),
        "next.open",
    )
