"""A multi-index Hamming join (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).

Signatures are split into chunks. Two signatures that differ in fewer than ``chunks * (chunk_errors + 1)`` positions
must have a chunk with at most ``chunk_errors`` mismatches. Each combination of that many positions is masked out of each
chunk, and the remaining values form a bucket key, so every pair within that radius shares a bucket.

Buckets can be heavily skewed (one may hold a third of all rows), so their pairs are never materialized. A small index
of unmasked chunks first assigns each node a few hubs, which the caller uses to cluster duplicates. The full index is
then searched only for cross-cluster pairs, skipping single-cluster buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from quitanda.llm.arrays import groups, lists_to_matrix
from quitanda.llm.meetings import assign_chunk_pairs
from quitanda.llm.workspace import Workspace, get_shuffle_partitions
from quitanda.operators.relational import lookup


@dataclass(frozen=True)
class SignatureLayout:
    """A signature is ``chunks`` longs. Each holds ``chunk_values`` values of ``bits`` bits, one per byte."""

    chunks: int = 32
    chunk_values: int = 6
    chunk_errors: int = 1
    bits: int = 8

    def __post_init__(self):
        if not (
            self.chunks >= 1
            and 0 <= self.chunk_errors < self.chunk_values <= 7
            and 1 <= self.bits <= 8
        ):
            raise ValueError(
                "A chunk holds 1 to 7 values of 1 to 8 bits, and allows fewer errors than it has values"
            )

    @property
    def values(self) -> int:
        return self.chunks * self.chunk_values

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in values, at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def masks(self, num_errors: int) -> list[int]:
        """Return one bitmask per combination of ``num_errors`` positions in a chunk, retaining only the other values."""
        unmasked_positions = combinations(
            range(self.chunk_values), self.chunk_values - num_errors
        )
        return [
            sum(0xFF << 8 * position for position in positions)
            for positions in unmasked_positions
        ]

    def are_close(self, signatures: np.ndarray, signature: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in ``signatures`` within the Hamming radius of ``signature``."""
        mismatches = (signatures.view(np.uint8) != signature.view(np.uint8)).view(
            np.uint64
        )
        return np.bitwise_count(mismatches).sum(axis=1) <= self.radius


def _build_index_entries(
    signatures: DataFrame, masks: list[int], *columns: str
) -> DataFrame:
    """Compute a ``bucket`` key for each combination of ``node``, chunk and mask."""
    repartitioned = signatures.select("node", "signature", *columns).repartition(
        get_shuffle_partitions(signatures.sparkSession), "node"
    )
    chunks = repartitioned.selectExpr(
        "node", *columns, "posexplode(signature) AS (chunk, content)"
    )
    masked = chunks.withColumn("mask", explode(lit(masks)))
    return masked.selectExpr(
        "xxhash64(chunk, mask, content & mask) AS bucket", "node", *columns
    )


def find_nearby_hubs(
    signatures: DataFrame, layout: SignatureLayout, workspace: Workspace
) -> DataFrame:
    """Return each ``node`` with every ``hub`` within the Hamming radius of its ``signature``, and their ``distance``.

    A hub is the smallest node among those that share an identical chunk.
    """
    entries = _build_index_entries(signatures, layout.masks(0))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("members")
    )
    hubs = workspace.store(buckets.filter("members > 1").drop("members"))
    pairs = (
        entries.join(hubs, "bucket")
        .filter("node != hub")
        .select("node", "hub")
        .distinct()
    )
    pairs = lookup(pairs, signatures.select("node", "signature"), "node")
    pairs = lookup(
        pairs, signatures.selectExpr("node AS hub", "signature AS other"), "hub"
    )
    # Adding 0x7F to the low bits of a byte carries into its high bit unless they are all zero.
    low_mask = f"{0x7F7F7F7F7F7F7F}L"
    high_mask = f"{0x80808080808080}L"
    mismatches_sql = f"zip_with(signature, other, (a, b) -> bit_count(((((a ^ b) & {low_mask}) + {low_mask}) | (a ^ b)) & {high_mask}))"
    distances = pairs.selectExpr(
        "node",
        "hub",
        f"aggregate({mismatches_sql}, 0, (sum, count) -> sum + count) AS distance",
    )
    return distances.filter(f"distance <= {layout.radius}")


def find_candidate_blocks(
    nodes: DataFrame, layout: SignatureLayout, rows_per_chunk: int, workspace: Workspace
) -> DataFrame:
    """Pair each ``node`` and its ``block`` with every ``other_block`` that has a node of another cluster within the radius.

    ``nodes`` must have the columns ``node``, ``signature``, ``cluster``, ``cluster_size`` and ``block``.
    """
    members = workspace.store(
        _find_multi_cluster_buckets(nodes, layout, rows_per_chunk // 8, workspace)
    )
    comparison_groups = workspace.store(
        _build_comparison_groups(members, nodes.select("cluster", "node"))
    )
    assignments = assign_chunk_pairs(
        comparison_groups.withColumn("weight", lit(1)), rows_per_chunk, rows_per_chunk
    )
    assignments = assignments.join(
        nodes.select("node", "signature", "cluster", "block"), "node"
    )

    def compare_chunk_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matches = (
            row
            for chunk_pair in groups(batches, "meeting")
            for row in _find_matches_in_chunk_pair(chunk_pair, layout)
        )
        for rows in batched(matches, 10_000):
            yield pa.record_batch(
                list(np.array(rows).T), ["node", "block", "other_block"]
            )

    chunk_pairs = assignments.repartition(
        get_shuffle_partitions(nodes.sparkSession), "meeting"
    ).sortWithinPartitions("meeting")
    return chunk_pairs.mapInArrow(
        compare_chunk_pairs, "node LONG, block LONG, other_block LONG"
    )


def _find_multi_cluster_buckets(
    nodes: DataFrame, layout: SignatureLayout, size_threshold: int, workspace: Workspace
) -> DataFrame:
    """Return ``bucket``, ``node`` and ``cluster`` for the members of buckets that span multiple clusters.

    A cluster larger than ``size_threshold`` appears in many buckets, so it is recorded as their ``host`` instead of
    listing its members, unless comparing the whole cluster would cost more than one such bucket per chunk and mask.
    """
    large_clusters = nodes.filter(
        f"node = cluster AND cluster_size > {size_threshold}"
    ).selectExpr("cluster AS large", "cluster_size")
    flagged_nodes = nodes.withColumn(
        "large", expr(f"if(cluster_size > {size_threshold}, cluster, NULL)")
    )
    masks = layout.masks(layout.chunk_errors)
    entries = _build_index_entries(flagged_nodes, masks, "cluster", "large")
    buckets = entries.groupBy("bucket").agg(
        expr("min(cluster) != max(cluster) AS is_mixed"),
        F.min("large").alias("large"),
        count("*").alias("members"),
    )
    host_sql = f"if(members * {layout.chunks * len(masks)} >= cluster_size, large, NULL) AS host"
    mixed_buckets = workspace.store(
        lookup(buckets.filter("is_mixed"), large_clusters, "large", "left").selectExpr(
            "bucket", host_sql
        )
    )
    return (
        entries.drop("large")
        .join(mixed_buckets.hint("shuffle_hash"), "bucket")
        .filter("cluster IS DISTINCT FROM host")
    )


def _build_comparison_groups(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Build (``group``, ``node``, ``side``) rows that cover every cross-cluster pair within each bucket.

    Buckets with identical members are deduplicated. Buckets that share a host are merged into one group with that cluster.
    """
    unhosted_members = members.filter("host IS NULL")
    bucket_digests = unhosted_members.groupBy("bucket").agg(
        F.min("node").alias("first"), expr("bit_xor(xxhash64(node)) AS digest")
    )
    distinct_buckets = bucket_digests.groupBy("first", "digest").agg(
        F.min("bucket").alias("bucket")
    )
    bucket_groups = unhosted_members.join(distinct_buckets, "bucket").selectExpr(
        "bucket AS group", "node", "cluster AS side"
    )
    external_nodes = (
        members.filter("host IS NOT NULL").select("host", "node", "cluster").distinct()
    )
    host_nodes = lookup(
        clusters, external_nodes.selectExpr("host AS cluster").distinct(), "cluster"
    )
    host_groups = external_nodes.union(host_nodes.select("cluster", "node", "cluster"))
    return bucket_groups.union(
        host_groups.selectExpr("xxhash64(host) AS group", "node", "cluster AS side")
    )


def _find_matches_in_chunk_pair(
    chunk_pair: pa.Table, layout: SignatureLayout
) -> set[tuple[int, int, int]]:
    nodes, blocks, clusters = (
        chunk_pair[name].to_numpy() for name in ("node", "block", "cluster")
    )
    signatures = lists_to_matrix(chunk_pair["signature"])
    matches = set()
    for probe_row in np.flatnonzero(chunk_pair["is_stranger"].to_numpy()):
        is_match = layout.are_close(signatures, signatures[probe_row]) & (
            clusters != clusters[probe_row]
        )
        if is_match.any():
            node, block = int(nodes[probe_row]), int(blocks[probe_row])
            matches.update(
                (node, block, other_block)
                for other_block in set(blocks[is_match].tolist())
            )
            matches.update(
                (*neighbour, block)
                for neighbour in zip(
                    nodes[is_match].tolist(), blocks[is_match].tolist()
                )
            )
    return matches
