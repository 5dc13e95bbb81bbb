"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Each shingle set gets a b-bit MinHash signature (Li and König, 2010), identical sets are deduplicated into one node, and
a multi-index Hamming join clusters nodes with similar signatures around hubs. Candidate links are verified against the
full sets in bounded-size tiles, each of which emits only a spanning forest. The first pass compares each node with its
hubs, which connects most of a duplicate group in linear time, and checks all cross-cluster candidate pairs. The second
pass compares the nodes that are still disconnected within each cluster, so no link is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, struct

from quitanda.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    groups,
    to_int64_list_array,
    lists_to_matrix,
    mix64,
    sorted_unique,
)
from quitanda.llm.components import connected_components
from quitanda.llm.hamming_index import (
    SignatureLayout,
    find_candidate_blocks,
    find_nearby_hubs,
)
from quitanda.llm.identity import KEY, KEY_SCHEMA, select_with_key
from quitanda.llm.meetings import assign_chunk_pairs, chunk_size_sql
from quitanda.llm.words import SPLIT_ON_WHITESPACE, hash_words, split_text_batches
from quitanda.llm.workspace import Workspace, get_shuffle_partitions
from quitanda.operators.relational import lookup

# When sizing blocks, a node gains one extra unit of weight per this many shingles.
_SHINGLES_PER_WEIGHT_UNIT = 4_096
_DOC_KEY_STRUCT_SQL = f"struct({', '.join(KEY)})"
_SHINGLE_SET_KEY = ["digest", "n_shingles"]


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and tuning parameters for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity for linking two shingle sets, as a percentage.
    min_percent: int = 80
    layout: SignatureLayout = SignatureLayout()
    # Roughly half the number of nodes compared at once. Bounds memory usage without affecting the result.
    block_size: int = 256

    def __post_init__(self):
        if (
            min(self.shingle_words, self.block_size) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "shingle_words and block_size must be at least 1, and min_percent from 1 to 100"
            )
        if self.miss_chance > 1e-3:
            raise ValueError(
                "The layout's radius is too small for min_percent; allow more errors per chunk"
            )

    @property
    def block_sizes(self) -> tuple[int, int]:
        """Block size range for exact set comparison. It is expensive, so smaller blocks improve parallelism."""
        return self.block_size // 8, self.block_size

    @property
    def miss_chance(self) -> float:
        """Probability that a pair exactly at the threshold falls outside the Hamming radius (1e-5 by default)."""
        num_hashes = self.layout.values
        mismatch_prob = (1 - self.min_percent / 100) * (1 - 0.5**self.layout.bits)
        tail_distances = range(self.layout.radius + 1, num_hashes + 1)
        return sum(
            comb(num_hashes, k)
            * mismatch_prob**k
            * (1 - mismatch_prob) ** (num_hashes - k)
            for k in tail_distances
        )


DEFAULTS = NearDuplicateSettings()


def group_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = DEFAULTS
) -> DataFrame:
    """Return one row per ``doc_id`` and text, with its ``KEY``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size forms a single
    shingle. The component id is the smallest id in the connected component, and that document is the one kept.

    Null, empty and blank texts have no shingles or links and are always kept. Duplicate rows count as one document.
    Different texts that share an id are separate documents, ordered by hash. Null is treated as a distinct id that
    sorts last. Other columns are ignored, and empty input returns an empty result.
    """
    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.store(_compute_doc_signatures(docs, settings))
        unique_sets = workspace.store(_deduplicate_shingle_sets(signatures))
        nodes = workspace.store(signatures.join(unique_sets.select(*KEY, "node"), KEY))
        components = _find_components(nodes, docs, settings, workspace)
        sets_with_roots = unique_sets.join(components, "node", "left").withColumn(
            "root", coalesce("parent", "node")
        )
        canonical_docs = sets_with_roots.groupBy("root").agg(
            expr(f"min({_DOC_KEY_STRUCT_SQL}) AS leader")
        )
        canonical_by_set = lookup(sets_with_roots, canonical_docs, "root").select(
            *_SHINGLE_SET_KEY, "leader"
        )
        flagged_docs = lookup(
            signatures, canonical_by_set, _SHINGLE_SET_KEY, "left"
        ).selectExpr("*", f"nvl(leader = {_DOC_KEY_STRUCT_SQL}, true) AS kept")
        component_id_sql = (
            "if(leader.doc_key < doc_key, leader.doc_key, doc_id) AS component_id"
        )
        return workspace.keep(
            flagged_docs.selectExpr(
                *KEY, "doc_id", "n_shingles", component_id_sql, "kept"
            )
        )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return the first document per shingle set. Its ``node`` is its id, or a hash if other texts share the id."""
    first_docs = (
        signatures.filter("n_shingles > 0")
        .groupBy(*_SHINGLE_SET_KEY)
        .agg(expr(f"min({_DOC_KEY_STRUCT_SQL}) AS first"))
    )
    duplicate_ids = signatures.groupBy("doc_key").count().filter("count > 1")
    with_id_counts = lookup(
        first_docs.select(*_SHINGLE_SET_KEY, "first.*"),
        duplicate_ids,
        "doc_key",
        "left",
    )
    return with_id_counts.selectExpr(
        *_SHINGLE_SET_KEY,
        *KEY,
        f"if(count IS NULL, doc_key, xxhash64({_DOC_KEY_STRUCT_SQL})) AS node",
    )


def _find_components(
    nodes: DataFrame,
    docs: DataFrame,
    settings: NearDuplicateSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return each non-root ``node`` with the smallest node in its connected component as ``parent``."""
    clustered = workspace.store(_assign_clusters(nodes, settings, workspace))
    candidate_blocks = find_candidate_blocks(
        clustered, settings.layout, settings.block_size, workspace
    )
    cross_cluster_tiles = workspace.store(
        candidate_blocks.selectExpr(
            "xxhash64(sort_array(array(block, other_block))) AS tile", "node"
        ).distinct()
    )
    non_singletons = clustered.filter("cluster_size > 1")
    candidates = clustered.join(
        non_singletons.select("node").union(cross_cluster_tiles.select("node")),
        "node",
        "left_semi",
    )
    texts = select_with_key(docs, "text").join(
        candidates.select(*KEY, "node", "signature").hint("shuffle_hash"), KEY
    )
    texts = workspace.store(texts.drop(*KEY).dropDuplicates(["node"]))

    hub_tiles = non_singletons.selectExpr(
        "block AS tile",
        "explode(array_compact(array(node, smallest, nearest))) AS node",
    )
    initial_components = connected_components(
        _verify_candidate_links(hub_tiles.union(cross_cluster_tiles), texts, settings),
        workspace,
    )
    with_components = non_singletons.join(
        initial_components, "node", "left"
    ).selectExpr("*", "cluster AS group", "coalesce(parent, node) AS side")
    intra_cluster_tiles = assign_chunk_pairs(
        with_components, *settings.block_sizes
    ).selectExpr("meeting AS tile", "node")
    return connected_components(
        initial_components.union(
            _verify_candidate_links(intra_cluster_tiles, texts, settings)
        ),
        workspace,
    )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = hash_words(pc.ascii_lower(texts), SPLIT_ON_WHITESPACE)
    window_hashes = mix64(RollingHash(words.hashes).windows(shingle_size))
    return [
        (
            sorted_unique(window_hashes[start : end - shingle_size + 1])
            if end - start >= shingle_size
            else mix64(
                RollingHash(words.hashes[start:end]).windows(max(end - start, 1))
            )
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], layout: SignatureLayout
) -> np.ndarray:
    """Return a row of signature chunks per set. Hashes are already random, so multiplying suffices to permute them."""
    multipliers = (
        mix64(np.arange(1, layout.values + 1, dtype=np.uint64)).astype(np.uint32)[
            :, None
        ]
        | 1
    )
    min_hashes = np.full((len(shingle_sets), layout.values), 2**32 - 1, np.uint32)
    for set_min_hashes, shingles in zip(min_hashes, shingle_sets):
        for start in range(0, len(shingles), 1024):
            permuted = multipliers * (
                shingles[start : start + 1024].astype(np.uint32) | 1
            )
            np.minimum(set_min_hashes, permuted.min(axis=1), out=set_min_hashes)
    chunks = np.zeros((len(shingle_sets), layout.chunks, 8), np.uint8)
    b_bit_hashes = mix64(min_hashes.astype(np.uint64)) >> (64 - layout.bits)
    chunks[:, :, : layout.chunk_values] = b_bit_hashes.reshape(
        len(shingle_sets), layout.chunks, layout.chunk_values
    )
    return chunks.view("<i8")[:, :, 0]


def _compute_doc_signatures(
    docs: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compute ``n_shingles``, a ``digest`` of the full shingle set and the MinHash ``signature`` per document."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], settings.shingle_words)
            chunks = compute_minhash_signatures(shingle_sets, settings.layout)
            signature_columns = {
                "n_shingles": np.array(
                    [len(shingles) for shingles in shingle_sets], np.int64
                ),
                "digest": np.array([shingles.sum() for shingles in shingle_sets]).view(
                    np.int64
                ),
                "signature": to_int64_list_array(
                    chunks.shape[1] * np.arange(len(shingle_sets) + 1), chunks.ravel()
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in (*KEY, "doc_id")} | signature_columns
            )

    output_schema = f"{KEY_SCHEMA}, doc_id LONG, n_shingles LONG, digest LONG, signature ARRAY<LONG>"
    signatures = select_with_key(docs, "bigint(doc_id) AS doc_id", "text").mapInArrow(
        compute_batch_signatures, output_schema
    )
    first_row = F.min(struct("doc_id", "n_shingles", "digest", "signature")).alias(
        "first"
    )
    return signatures.groupBy(*KEY).agg(first_row).select(*KEY, "first.*")


def _assign_clusters(
    nodes: DataFrame, settings: NearDuplicateSettings, workspace: Workspace
) -> DataFrame:
    """Assign each node a ``cluster`` via its hubs, plus the ``cluster_size`` and a bounded-size ``block`` within it."""
    nearby_hubs = workspace.store(find_nearby_hubs(nodes, settings.layout, workspace))
    clusters = connected_components(
        nearby_hubs.selectExpr("node", "hub AS parent"), workspace
    )
    hubs = nearby_hubs.groupBy("node").agg(
        expr("min(hub) AS smallest"), expr("min(struct(distance, hub)).hub nearest")
    )
    clustered = nodes.join(hubs.join(clusters, "node"), "node", "left").selectExpr(
        "* EXCEPT (parent)",
        "coalesce(parent, node) AS cluster",
        f"1 + n_shingles div {_SHINGLES_PER_WEIGHT_UNIT} AS weight",
    )
    block_count_sql = f"ceil(sum(weight) / {chunk_size_sql(nodes.sparkSession, 'sum(weight)', 1, *settings.block_sizes)}) AS blocks"
    cluster_sizes = clustered.groupBy("cluster").agg(
        count("*").alias("cluster_size"), expr(block_count_sql)
    )
    return lookup(clustered, cluster_sizes, "cluster").selectExpr(
        "*", "xxhash64(cluster, pmod(xxhash64(node), blocks)) AS block"
    )


def _verify_candidate_links(
    tile_assignments: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return links from ``node`` to ``parent`` that connect all similar nodes assigned to the same ``tile``."""

    def replace_text_with_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = compute_shingle_sets(batch["text"], settings.shingle_words)
        shingles = to_int64_list_array(
            sizes_to_offsets([len(shingles) for shingles in shingle_sets]),
            np.concatenate(shingle_sets),
        )
        return batch.drop_columns("text").append_column("shingles", shingles)

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = groups(
            map(replace_text_with_shingles, split_text_batches(batches)), "tile"
        )
        for links in batched(
            (_find_spanning_links(tile, settings) for tile in tiles), 1_000
        ):
            yield pa.record_batch(list(np.hstack(links)), ["node", "parent"])

    tiled_texts = (
        tile_assignments.distinct()
        .join(texts, "node")
        .repartition(get_shuffle_partitions(tile_assignments.sparkSession), "tile")
    )
    return tiled_texts.sortWithinPartitions("tile", "node").mapInArrow(
        verify_tiles, "node LONG, parent LONG"
    )


def _find_spanning_links(tile: pa.Table, settings: NearDuplicateSettings) -> np.ndarray:
    """Return the tile's spanning forest as two rows: non-root nodes and the smallest node in each one's component."""
    nodes = tile["node"].to_numpy()
    signatures = lists_to_matrix(tile["signature"])
    shingle_sets = [
        shingles.values.to_numpy().view(np.uint64) for shingles in tile["shingles"]
    ]
    roots = nodes.copy()
    for node_idx, node_shingles in enumerate(shingle_sets[:-1]):
        candidates = node_idx + np.flatnonzero(roots[node_idx:] != roots[node_idx])
        candidates = candidates[
            settings.layout.are_close(signatures[candidates], signatures[node_idx])
        ]
        if len(candidates):
            set_sizes = np.array([len(shingle_sets[i]) for i in candidates])
            candidate_shingles = np.concatenate([shingle_sets[i] for i in candidates])
            is_shared = (
                node_shingles.take(
                    np.searchsorted(node_shingles, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            intersection_sizes = np.add.reduceat(
                is_shared, sizes_to_offsets(set_sizes)[:-1]
            )
            matches = candidates[
                100 * intersection_sizes
                >= settings.min_percent
                * (len(node_shingles) + set_sizes - intersection_sizes)
            ]
            roots_to_merge = roots[np.append(matches, node_idx)]
            roots[np.isin(roots, roots_to_merge, kind="sort")] = roots_to_merge.min()
    return np.stack([nodes, roots])[:, roots != nodes]
