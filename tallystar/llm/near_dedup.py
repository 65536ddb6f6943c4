"""Near-duplicate detection using MinHash LSH, odd-sketch filtering and exact verification.

Texts with identical shingle sets form one *node*. Nodes that share a band are candidates, but
candidate pairs are never materialized. Nodes are compared within *tiles* of bounded size: first
by sketch, so text is fetched only for likely matches, and then by exact Jaccard similarity. There
are two passes:

1. Compare each bucket member with the bucket's first member. This is linear and connects most of
   each duplicate group.
2. In buckets that still span multiple components, compare every pair from different components.
   This ensures no candidate is skipped, regardless of bucket size.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.arrays import RaggedArray, run_start_mask, run_bounds
from tallystar.llm.batches import map_column, map_rows
from tallystar.llm.minhash import (
    SIGNATURE_SCHEMA,
    MinHasher,
    hamming_distances,
    sketches_to_uint64,
)
from tallystar.llm.tables import (
    KeyFilter,
    IntermediateTables,
    document_key,
    pack_row_struct,
    materialize_retained,
    unpack_row_struct,
    with_group_totals,
)
from tallystar.operators.components import connected_components
from tallystar.operators.lookup import Lookup

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
BLOCK_SHINGLES = 200_000
# Per-node overhead, in shingles, used when sizing blocks. This also bounds the nodes per tile.
NODE_SHINGLES = 200
# Distributed edge contraction runs until at most this many edges remain.
EDGES_PER_TASK = 200_000

_TILE_ASSIGNMENT_SCHEMA = """tile long, component long, probe boolean, partner boolean, sketch binary,
    doc struct<doc_id: long, text_hash: long>"""


def find_near_duplicate_groups(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Texts are split on ASCII whitespace and A-Z is lowercased. Each text becomes a set of
    ``words``-word shingles, or a single shingle if it is shorter. Two sets share an edge when
    their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true if that is the row's own id. Each tile holds two
    blocks of about ``block_shingles`` shingles.

    A text with no words has an empty set and no edges. Each row is evaluated on its own text, so
    duplicate rows get the same result. A null id represents a component only if it has no other
    id. Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    groups = _assign_duplicate_groups(docs, MinHasher(words, threshold), block_shingles)
    is_representative = F.col("doc.doc_id").eqNullSafe(F.col("leader.doc_id"))
    component_id = F.col("leader.doc_id").alias("component_id")
    return groups.select(
        "doc.doc_id", "n_shingles", component_id, is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`find_near_duplicate_groups` group.

    Exact duplicates are reduced to one row. All columns are preserved, regardless of name.
    """
    groups = _assign_duplicate_groups(docs, MinHasher(words, threshold), block_shingles)
    key_counts = groups.groupBy(
        "doc", (F.col("doc") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize_retained(
        key_counts.filter(~F.col("leads") | (F.col("count") > 1))
    )
    duplicate_filter = KeyFilter(duplicate_keys.select("doc"))
    rows = pack_row_struct(docs, doc=document_key())
    representatives = duplicate_filter.candidates(rows).join(
        duplicate_keys.filter(~F.col("leads")), "doc", "left_anti"
    )
    return unpack_row_struct(
        representatives.dropDuplicates(["doc"]).unionByName(
            duplicate_filter.others(rows)
        )
    )


def _assign_duplicate_groups(
    docs: DataFrame, sketcher: MinHasher, block_shingles: int
) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles`` and group representative key (``leader``)."""
    with IntermediateTables(docs.sparkSession) as intermediates:
        texts = docs.select(document_key().alias("doc"), "text")
        signature = map_column(sketcher.signatures, SIGNATURE_SCHEMA, "text").alias(
            "signature"
        )
        signatures = intermediates.materialize(
            texts.select("doc", signature).select("doc", "signature.*")
        )
        sort_key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc")
        nodes = intermediates.materialize(
            signatures.filter(F.col("n_shingles") > 0)
            .groupBy("set_digest", "n_shingles", "bands", "sketch")
            .agg(F.min(sort_key).alias("claim"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        labelled_nodes = _ComponentFinder(
            sketcher, block_shingles, texts, nodes, intermediates
        ).components()
        with_representatives = with_group_totals(
            labelled_nodes, ["component"], "node", best=(F.min, "claim")
        )
        representatives = intermediates.materialize(
            with_representatives.select("set_digest", F.col("best.doc").alias("leader"))
        )
        rows = signatures.select("doc", "n_shingles", "set_digest")
        rows = Lookup(representatives, ["set_digest"]).join_to(rows, "left")
        return materialize_retained(
            rows.select(
                "doc", "n_shingles", F.coalesce("leader", "doc").alias("leader")
            )
        )


class _ComponentFinder:
    """Finds the connected components of the similarity graph over ``nodes``.

    A tile assignment (a row of ``seats``) maps a node to a tile. Within a tile, each ``probe`` is
    compared with every ``partner`` from a different component.
    """

    def __init__(
        self,
        sketcher: MinHasher,
        block_shingles: int,
        texts: DataFrame,
        nodes: DataFrame,
        intermediates: IntermediateTables,
    ):
        self._sketcher = sketcher
        self._block_shingles = block_shingles
        self._texts = texts
        self._nodes = nodes
        self._store = intermediates.materialize

    def components(self) -> DataFrame:
        """Return each ``node`` with its ``set_digest``, sort key (``claim``) and ``component``."""
        members = self._bucket_members()
        spokes = members.filter(F.col("node") != F.col("hub.node"))
        first_pass_labels = self._link(self._hub_seats(spokes))
        spokes = _relabel_components(
            spokes.withColumn("component", F.col("node")).drop("hub"), first_pass_labels
        )
        second_pass_labels = self._link(self._remaining_seats(self._store(spokes)))
        nodes = self._nodes.select(
            "node", "set_digest", "claim", F.col("node").alias("component")
        )
        return self._store(
            _relabel_components(
                _relabel_components(nodes, first_pass_labels), second_pass_labels
            )
        )

    def _bucket_members(self) -> DataFrame:
        """Return the members of each multi-node ``bucket``, with its lowest-id node as ``hub``."""
        weight = (F.col("n_shingles") + NODE_SHINGLES).alias("weight")
        members = self._nodes.select("node", weight, F.explode("bands").alias("bucket"))
        shared_buckets = (
            members.groupBy("bucket")
            .count()
            .filter(F.col("count") > 1)
            .select("bucket")
        )
        members = self._store(KeyFilter(shared_buckets).candidates(members))
        hub_agg = (F.min, F.struct("node", "weight"))
        return self._store(with_group_totals(members, ["bucket"], "node", hub=hub_agg))

    def _hub_seats(self, spokes: DataFrame) -> DataFrame:
        """Build tiles that each pair one hub with a block of nodes sharing any bucket with it."""
        pairs = spokes.select(
            F.col("hub.node").alias("hub"), "node", "weight"
        ).distinct()
        pairs = with_group_totals(pairs, ["hub"], "node", total=(F.sum, "weight"))
        tile_id = F.xxhash64("hub", _node_block_id(self._blocks("total")))
        pairs = self._store(pairs.select(tile_id.alias("tile"), "hub", "node"))
        hubs = pairs.select("tile", "hub", "hub", F.lit(True), F.lit(False)).distinct()
        assignments = hubs.union(
            pairs.select("tile", "node", "node", F.lit(False), F.lit(True))
        )
        return assignments.toDF("tile", "node", "component", "probe", "partner")

    def _remaining_seats(self, members: DataFrame) -> DataFrame:
        """Build tiles for all pairs in a bucket except within its largest component (``core``)."""
        component_weights = members.groupBy("bucket", "component").agg(
            F.sum("weight").alias("weight")
        )
        unresolved_buckets = self._store(
            component_weights.groupBy("bucket")
            .agg(
                F.max(F.struct("weight", "component"))["component"].alias("core"),
                self._blocks(F.max("weight")).alias("core_blocks"),
                self._blocks(F.sum("weight") - F.max("weight")).alias("outer_blocks"),
            )
            .filter(F.col("outer_blocks") > 0)
        )
        n_outer = F.col("outer_blocks")
        n_core = F.col("core_blocks")
        in_core = F.col("component") == F.col("core")
        block_id = F.when(in_core, n_outer + _node_block_id(n_core)).otherwise(
            _node_block_id(n_outer)
        )
        paired_block_ids = F.sequence(
            F.lit(0), F.when(in_core, n_outer).otherwise(n_outer + n_core) - 1
        )
        assignments = Lookup(unresolved_buckets, ["bucket"]).join_to(members)
        assignments = assignments.withColumn("own", block_id).withColumn(
            "opposite", F.explode(paired_block_ids)
        )
        block_pair = F.least("own", "opposite"), F.greatest("own", "opposite")
        return assignments.select(
            F.xxhash64("bucket", *block_pair).alias("tile"),
            "node",
            "component",
            (F.col("own") <= F.col("opposite")).alias("probe"),
            (F.col("own") >= F.col("opposite")).alias("partner"),
        )

    def _blocks(self, weight: Column | str) -> Column:
        return F.ceil(F.try_divide(weight, F.lit(self._block_shingles)))

    def _link(self, seats: DataFrame) -> Lookup:
        """Compare nodes within each tile and assign one label to components joined by an edge."""
        with_sketches = seats.join(
            self._nodes.select("node", "sketch", "claim.doc"), "node"
        )
        filter_candidates = partial(_filter_candidate_assignments, self._sketcher)
        candidates = self._store(
            map_rows(
                with_sketches,
                filter_candidates,
                _TILE_ASSIGNMENT_SCHEMA,
                together="tile",
            )
        )

        texts = (
            KeyFilter(candidates.select("doc"))
            .candidates(self._texts)
            .dropDuplicates(["doc"])
        )
        with_texts = candidates.join(texts, "doc").drop("doc")
        verify_edges = partial(_verify_candidate_edges, self._sketcher)
        edges = map_rows(
            with_texts, verify_edges, "node long, neighbour long", together="tile"
        )
        return connected_components(edges, EDGES_PER_TASK)


def _node_block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _relabel_components(rows: DataFrame, labels: Lookup) -> DataFrame:
    """Replace each ``component`` with its entry in ``labels``, if it has one."""
    label_mapping = labels.table.select("node", "component").toDF("component", "label")
    joined = Lookup(label_mapping, ["component"], labels.sized_by).join_to(rows, "left")
    return joined.withColumn("component", F.coalesce("label", "component")).drop(
        "label"
    )


def _iter_candidates(
    sketcher: MinHasher, seats: pa.RecordBatch, labels: np.ndarray
) -> Iterator[tuple[slice, int, np.ndarray]]:
    """Yield each probe's tile, index and differently labelled partners within sketch distance."""
    sketches = sketches_to_uint64(seats["sketch"])
    max_distance = sketcher.most_odd_bits
    is_probe, is_partner = (
        seats[name].to_numpy(zero_copy_only=False) for name in ("probe", "partner")
    )
    bounds = run_bounds(run_start_mask(seats["tile"].to_numpy()))
    for tile in map(slice, bounds[:-1], bounds[1:]):
        partners = tile.start + np.flatnonzero(is_partner[tile])
        for probe in tile.start + np.flatnonzero(is_probe[tile]):
            candidates = partners[labels[partners] != labels[probe]]
            candidates = candidates[
                hamming_distances(sketches[probe], sketches[candidates]) <= max_distance
            ]
            if len(candidates):
                yield tile, probe, candidates


def _filter_candidate_assignments(
    sketcher: MinHasher, seats: pa.RecordBatch
) -> Iterator[dict]:
    keep_mask = np.zeros(len(seats), bool)
    for _, probe, candidates in _iter_candidates(
        sketcher, seats, seats["component"].to_numpy()
    ):
        keep_mask[probe] = keep_mask[candidates] = True
    yield dict(zip(seats.column_names, seats.filter(keep_mask).columns))


def _verify_candidate_edges(
    sketcher: MinHasher, seats: pa.RecordBatch
) -> Iterator[dict]:
    """Check exact Jaccard similarity and yield a spanning forest over each tile's components."""
    shingle_sets = list(sketcher.shingle_sets(seats["text"]))
    shingle_sets = RaggedArray.of_lengths(
        np.concatenate(shingle_sets), list(map(len, shingle_sets))
    )
    unique_shingles, shingle_ids = np.unique(shingle_sets.values, return_inverse=True)
    shingle_sets, sizes = (
        RaggedArray(shingle_ids, shingle_sets.offsets),
        shingle_sets.lengths,
    )
    in_probe = np.zeros(len(unique_shingles), bool)
    numerator, denominator = (
        Fraction(sketcher.threshold).limit_denominator(10**6).as_integer_ratio()
    )

    labels = seats["component"].to_numpy().copy()
    edges = []
    for tile, probe, candidates in _iter_candidates(sketcher, seats, labels):
        probe_set = shingle_ids[
            shingle_sets.offsets[probe] : shingle_sets.offsets[probe + 1]
        ]
        candidate_sets = shingle_sets.take(candidates)
        in_probe[probe_set] = True
        intersection_sizes = RaggedArray(
            in_probe[candidate_sets.values], candidate_sets.offsets
        ).sums(np.int64)
        in_probe[probe_set] = False
        is_match = denominator * intersection_sizes >= numerator * (
            sizes[probe] + sizes[candidates] - intersection_sizes
        )
        for label in set(labels[candidates[is_match]].tolist()):
            edges.append((labels[probe], label))
            labels[tile][labels[tile] == label] = labels[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    yield {"node": endpoints[:, 0], "neighbour": endpoints[:, 1]}
