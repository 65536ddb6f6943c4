"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
pass maps every node to the lowest-hash node in its neighbourhood and drops the resulting
self-loops. The graph shrinks by a constant factor per pass, so a path of n edges takes about
log n passes where label propagation would take n, and fully contracted components need no
further work.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.lookup import Lookup
from tallystar.storage.scratch import materialize

# Reusing a hash ordering for two passes contracts a star graph of any size; reseeding afterwards
# keeps long paths shrinking.
PASSES_PER_ORDER = 2

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, max_local_edges: int = 0) -> Lookup:
    """Find the connected components of an edge list with integer ``node`` and ``neighbour`` IDs.

    Returns a lookup from ``node`` to ``component``, the ID of one node in that component. Nodes
    that only have self-loops are omitted. Once at most ``max_local_edges`` edges remain, a single
    task resolves them, which avoids many small passes at the end.
    """
    edges = materialize(_deduplicate_edges(edges))
    mappings: list[DataFrame] = []
    while (edge_count := edges.count()) or not mappings:
        if 0 < edge_count <= max_local_edges:
            final_mapping = edges.coalesce(1).mapInArrow(
                _resolve_components_locally, "node long, target long"
            )
            mappings.append(materialize(final_mapping))
            break
        mapping = materialize(
            _find_contraction_targets(edges, seed=len(mappings) // PASSES_PER_ORDER)
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "node", mapping, mapping),
            "neighbour",
            mapping,
            mapping,
        )
        edges = materialize(_deduplicate_edges(contracted))
        mappings.append(mapping)

    # Compose the mappings in reverse order, since those from later passes are smaller.
    labels = later_mapping = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "target", labels, later_mapping)
        later_mapping = mapping
    return Lookup(
        labels.withColumnRenamed("target", "component"),
        ["node"],
        sized_by=[later_mapping],
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = ["node", "neighbour"]
    ordered = edges.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("neighbour")
    )
    return ordered.filter(F.col("node") != F.col("neighbour")).distinct()


def _find_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``target`` with the lowest hash among itself and its neighbours."""
    node_hash = partial(F.xxhash64, F.lit(seed))
    node = F.col("node")
    neighbour = F.col("neighbour")
    min_endpoint = F.when(node_hash(node) < node_hash(neighbour), node).otherwise(
        neighbour
    )
    return (
        edges.select(
            F.explode(F.array(node, neighbour)).alias("node"),
            min_endpoint.alias("target"),
        )
        .groupBy("node")
        .agg(F.min_by("target", node_hash("target")).alias("target"))
    )


def _resolve_components_locally(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find connected components in memory by hooking and pointer jumping.

    Each root is hooked onto its smallest neighbour until no edge connects two different roots.
    """
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns]).astype(
        np.int64
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "target": nodes[roots]})


def _relabel_nodes(
    df: DataFrame, node_col: str, mapping: DataFrame, sized_by: DataFrame
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their targets, leaving unmapped nodes unchanged."""
    renamed = mapping.select(
        F.col("node").alias(node_col), F.col("target").alias("moved_to")
    )
    joined = Lookup(renamed, [node_col], sized_by=[sized_by]).join_to(df, "left")
    return joined.withColumn(node_col, F.coalesce("moved_to", node_col)).drop(
        "moved_to"
    )
