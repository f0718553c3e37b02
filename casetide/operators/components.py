"""Connected components of a graph with string or integer node IDs.

Implements the alternating large-star/small-star algorithm (Kiveris et al., 2014), which converges
in a logarithmic number of iterations even on long chains. Before each iteration, edges are
coalesced into tasks of bounded size and merged locally, which resolves most small components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetide.operators.skew import join_lookup
from casetide.workspace import Store, materialize, scratch_tables

EDGES_PER_MERGE = 1_000_000
NEIGHBOUR_SALTS = 4096


def _merge_locally(edges: DataFrame, edges_per_merge: int) -> DataFrame:
    """Run union-find on each chunk of edges, linking each node to its smallest reachable node."""

    def merge_chunk(chunk: pa.Table) -> pa.Table:
        endpoints = [column.combine_chunks() for column in chunk.columns]
        nodes = pc.unique(pa.concat_arrays(endpoints)).sort()
        left, right = (
            pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints
        )
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            low = np.minimum(root[left], root[right])
            high = np.maximum(root[left], root[right])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.table(
            {"node": nodes.take(non_roots), "other": nodes.take(root[non_roots])}
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunk = [first_batch]
            while sum(map(len, chunk)) < edges_per_merge and (
                next_batch := next(batches, None)
            ):
                chunk.append(next_batch)
            yield from merge_chunk(pa.Table.from_batches(chunk)).to_batches()

    node_type = edges.schema["node"].dataType.simpleString()
    return edges.mapInArrow(merge_partition, f"node {node_type}, other {node_type}")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``smallest``, the minimum of each edge's ``node`` and all of that node's neighbours.

    The centre of a large component has most of the edges, so the key is salted to reduce skew.
    """
    salted = edges.withColumn("salt", F.pmod(F.hash("other"), NEIGHBOUR_SALTS))
    minima = (
        salted.groupBy("node", "salt")
        .agg(F.least(F.min("other"), "node").alias("smallest"))
        .withColumn("smallest", F.min("smallest").over(Window.partitionBy("node")))
    )
    return salted.join(minima, ["node", "salt"])


def _large_star(edges: DataFrame) -> DataFrame:
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("other") > F.col("node")
    )
    return (
        larger_neighbours.select("other", "smallest").distinct().toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    is_smallest = F.col("other") == F.col("smallest")
    source = F.when(is_smallest, F.col("node")).otherwise(F.col("other"))
    return _with_min_neighbour(edges).select(
        source.alias("node"), F.col("smallest").alias("other")
    )


def _parent_links(edges: DataFrame) -> DataFrame:
    """Return each node that has a smaller neighbour, with its smallest neighbour as ``other``.

    ``is_leaf`` is true if that is the node's only neighbour.
    """
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.min("other").alias("other"),
            (F.min("other") == F.max("other")).alias("is_leaf"),
        )
        .filter(F.col("other") < F.col("node"))
    )


def _has_converged(parent_links: DataFrame) -> bool:
    """Return True if every component is a star centred on its smallest node."""
    return parent_links.filter(~F.col("is_leaf")).isEmpty()


def _contract_to_stars(
    edges: DataFrame, edges_per_merge: int, store: Store
) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node in its component."""

    def coalesce_and_merge(links: DataFrame) -> tuple[DataFrame, int]:
        stored = store(links)
        num_partitions = 1 + stored.count() // edges_per_merge
        return (
            _merge_locally(stored.coalesce(num_partitions), edges_per_merge),
            num_partitions,
        )

    def merge_and_store(links: DataFrame) -> DataFrame:
        return store(coalesce_and_merge(links)[0])

    links, num_partitions = coalesce_and_merge(edges)
    if num_partitions == 1:
        return links
    links = store(links)
    parent_links = store(_parent_links(links))
    if _has_converged(parent_links):
        return parent_links.select("node", "other")
    # Leaves make up most of a large component but do not affect connectivity, so exclude them from
    # the iterations and reattach them afterwards.
    leaves = parent_links.filter("is_leaf").select("node", "other")
    core = merge_and_store(links.join(leaves, "node", "anti"))
    while not _has_converged(_parent_links(core)):
        core = merge_and_store(_small_star(_large_star(core)))
    leaves_with_roots = join_lookup(
        leaves, core.distinct().toDF("other", "root"), ["other"]
    )
    return core.distinct().union(
        leaves_with_roots.select("node", F.coalesce("root", "other"))
    )


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Label each non-isolated ``node`` with ``component``, the smallest node in its component.

    ``edges`` must have two non-null columns of the same type. Edge direction, duplicate edges and
    self-loops are ignored.
    """
    with scratch_tables(edges.sparkSession, "links") as store:
        stars = materialize(
            _contract_to_stars(edges.toDF("node", "other"), edges_per_merge, store)
        )
    roots = stars.select("other").distinct()
    return stars.union(roots.select("other", "other")).toDF("node", "component")
