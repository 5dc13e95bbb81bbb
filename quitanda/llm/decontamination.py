"""Detect documents that contain benchmark items, even with reordered sentences or some words changed.

A seed is a hashed token n-gram. A single scan reduces each document to the excerpts that share seeds with the
benchmark, a join on the seeds generates candidate document-item pairs, and greedy string tiling measures item coverage
for each pair. The benchmark can be arbitrarily large because only a size-capped Bloom filter is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr

from quitanda.llm.arrays import RollingHash, sizes_to_offsets, to_int64_list_array
from quitanda.llm.identity import KEY, KEY_SCHEMA, annotate_docs, select_with_key
from quitanda.llm.tiling import find_greedy_tiles
from quitanda.llm.words import (
    DROP_PUNCTUATION,
    HashedWords,
    hash_words,
    split_text_batches,
)
from quitanda.llm.workspace import Workspace
from quitanda.operators.relational import lookup

# The Bloom filter uses 256 bits per seed, capped at 2 ** 27 (16 MB). Saturation only sends more false positives to the join.
_FILTER_SPARSITY_BITS = 8
_MAX_FILTER_BITS = 27
# Each seed sets two filter bits, indexed by its hash shifted right by these offsets.
_PROBE_SHIFTS = (37, 10)
# Typographic quotes, dashes and spaces, which separate words like their ASCII equivalents.
_UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{00A0}\x{00A1}\x{00AB}\x{00BB}\x{00BF}\x{2000}-\x{206F}]"
)


@dataclass(frozen=True)
class TilingSettings:
    """Thresholds for flagging a document as containing a benchmark item."""

    # Minimum tile length in tokens, which is also the seed length.
    min_match: int = 4
    # Minimum fraction of the item's tokens that the tiles must cover.
    min_coverage: float = 0.5
    # Minimum covered tokens (all of them for shorter items). Avoids flagging a common phrase that is half of an item.
    min_tokens: int = 10

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be at least 1, and min_coverage above 0 and at most 1"
            )


DEFAULTS = TilingSettings()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = DEFAULTS
) -> DataFrame:
    """Flag each row of ``docs`` as ``contaminated`` if it contains a benchmark item (``item_id``, ``text``).

    ``n_items`` is the number of distinct matching items. ``item_id``, ``coverage`` and ``n_tiles`` describe the match
    with the highest coverage, with ties broken by smallest id; for clean documents they are null, 0 and 0. Case and
    punctuation are ignored, and texts are not truncated.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Items with fewer than ``min_match``
    tokens never match, and identical items are deduplicated. Duplicate rows are preserved and get the same result,
    and ids may be null. Other columns pass through unless an output column overwrites them. Empty input returns an
    empty result.
    """
    with Workspace(docs.sparkSession) as workspace:
        items = workspace.store(_prepare_benchmark_items(benchmark, settings))
        item_seeds = items.selectExpr(
            "item", "needed", "posexplode(seeds) AS (position, seed)"
        )
        excerpts = workspace.store(
            _extract_candidate_excerpts(
                docs, _build_bloom_filter(item_seeds), settings.min_match
            )
        )
        doc_seeds = excerpts.selectExpr(*KEY, "explode(array_distinct(seeds)) AS seed")
        selective_seeds = _prune_common_seeds(item_seeds, doc_seeds, settings.min_match)
        pairs = doc_seeds.join(selective_seeds, "seed").select(*KEY, "item").distinct()
        scored_pairs = _compute_tile_coverage(
            lookup(
                lookup(pairs, excerpts.drop("seeds"), KEY), items.drop("seeds"), "item"
            ),
            settings,
        )
        best_match = expr(
            "min(struct(-coverage AS rank, item_id, coverage, n_tiles)) AS best"
        )
        contaminated = workspace.keep(
            scored_pairs.filter("covered >= needed")
            .groupBy(*KEY)
            .agg(count("*").alias("n_items"), best_match)
        )
    return annotate_docs(
        docs,
        contaminated,
        contaminated="n_items IS NOT NULL",
        n_items="coalesce(n_items, 0)",
        item_id="best.item_id",
        coverage="coalesce(best.coverage, 0)",
        n_tiles="coalesce(best.n_tiles, 0)",
    )


def _tokenize(texts: pa.Array) -> HashedWords:
    return hash_words(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
        ),
        DROP_PUNCTUATION,
    )


def _filter_complete_windows(
    words: HashedWords, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the start offsets whose windows do not cross a text boundary."""
    return starts[
        starts + window_size
        <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
    ]


def _prepare_benchmark_items(
    benchmark: DataFrame, settings: TilingSettings
) -> DataFrame:
    """Return each distinct ``item`` with its ``item_id``, ``tokens``, ``seeds`` and the token count ``needed`` to match."""
    seed_length = settings.min_match

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = _tokenize(batch["text"])
            starts = _filter_complete_windows(
                words, np.arange(len(words.hashes)), seed_length
            )
            seeds = to_int64_list_array(
                np.searchsorted(starts, words.bounds),
                RollingHash(words.hashes).windows(seed_length)[starts],
            )
            tokens = to_int64_list_array(words.bounds, words.hashes)
            yield pa.record_batch(
                {"item_id": batch["item_id"], "tokens": tokens, "seeds": seeds}
            )

    schema = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, tokens ARRAY<LONG>, seeds ARRAY<LONG>"
    items = (
        benchmark.select("item_id", "text")
        .mapInArrow(tokenize_batches, schema)
        .filter("size(seeds) > 0")
    )
    threshold_sql = f"greatest(ceil({settings.min_coverage}BD * size(tokens)), least({settings.min_tokens}, size(tokens)))"
    distinct_items = items.groupBy("tokens", "seeds").agg(
        F.min("item_id").alias("item_id")
    )
    return distinct_items.selectExpr(
        "*", "xxhash64(tokens) AS item", f"int({threshold_sql}) AS needed"
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the benchmark seeds as a byte array."""
    index_bits = min(
        item_seeds.count().bit_length() + _FILTER_SPARSITY_BITS, _MAX_FILTER_BITS
    )
    probes_sql = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {(1 << index_bits) - 1}"
        for shift in _PROBE_SHIFTS
    )
    set_bits = item_seeds.selectExpr(f"explode(array({probes_sql})) AS bit")
    words = set_bits.groupBy(expr("bit div 64 AS word")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    )
    bitmap = np.zeros((1 << index_bits) // 64, "<i8")
    collected = words.toArrow()
    bitmap[collected["word"].to_numpy()] = collected["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _probe_bloom_filter(
    bloom_filter: np.ndarray, seeds: np.ndarray, shift: int
) -> np.ndarray:
    bit = (seeds >> shift).view(np.int64) & (8 * len(bloom_filter) - 1)
    return (bloom_filter[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).view(bool)


def _extract_candidate_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, seed_length: int
) -> DataFrame:
    """Return the ``seeds`` that pass the Bloom filter and the tokens they cover (``excerpt``) for each document with a hit.

    Every tile token is covered by a seed, so tiling the excerpt is equivalent to tiling the document. Each run of
    covered tokens ends with a zero sentinel.
    """
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = _tokenize(batch["text"])
            seeds = RollingHash(words.hashes).windows(seed_length)
            starts = np.flatnonzero(
                _probe_bloom_filter(broadcast_filter.value, seeds, _PROBE_SHIFTS[0])
            )
            starts = _filter_complete_windows(
                words,
                starts[
                    _probe_bloom_filter(
                        broadcast_filter.value, seeds[starts], _PROBE_SHIFTS[1]
                    )
                ],
                seed_length,
            )
            covered = np.zeros(len(words.hashes), bool)
            covered[starts[:, None] + np.arange(seed_length)] = True
            excerpt_indices = np.flatnonzero(covered | np.roll(covered, 1))
            seed_bounds = np.searchsorted(starts, words.bounds)
            excerpt = to_int64_list_array(
                np.searchsorted(excerpt_indices, words.bounds),
                words.hashes[excerpt_indices] * covered[excerpt_indices],
            )
            with_seeds = batch.select(KEY).append_column(
                "seeds", to_int64_list_array(seed_bounds, seeds[starts])
            )
            yield with_seeds.append_column("excerpt", excerpt).filter(
                np.diff(seed_bounds) > 0
            )

    return (
        select_with_key(docs, "text")
        .mapInArrow(
            extract_excerpts, f"{KEY_SCHEMA}, seeds ARRAY<LONG>, excerpt ARRAY<LONG>"
        )
        .distinct()
    )


def _prune_common_seeds(
    item_seeds: DataFrame, doc_seeds: DataFrame, seed_length: int
) -> DataFrame:
    """Return the (``item``, ``seed``) pairs that are selective enough to join to the documents.

    An item's most frequent seeds are dropped as long as their combined coverage stays below the match threshold, so
    every true match still shares a remaining seed. This keeps common phrases from causing a many-to-many join explosion.
    """
    seed_frequencies = lookup(
        item_seeds, doc_seeds.groupBy("seed").agg(count("*").alias("docs")), "seed"
    )
    tokens = seed_frequencies.selectExpr(
        "*", f"explode(sequence(position, position + {seed_length - 1})) AS token"
    )
    max_frequencies = tokens.groupBy("item", "needed", "token").agg(
        F.max("docs").alias("most_docs")
    )
    ranked = max_frequencies.selectExpr(
        "*", "row_number() OVER (PARTITION BY item ORDER BY most_docs DESC) AS rank"
    )
    cutoffs = ranked.filter("rank = needed").select("item", "most_docs")
    return (
        seed_frequencies.join(cutoffs, "item")
        .filter("docs <= most_docs")
        .select("item", "seed")
        .distinct()
    )


def _compute_tile_coverage(pairs: DataFrame, settings: TilingSettings) -> DataFrame:
    """Compute ``n_tiles`` and the count (``covered``) and fraction (``coverage``) of item tokens matched per pair."""

    def compute_tile_lengths(items: pa.Array, excerpts: pa.Array) -> pa.Array:
        sequences = (
            [tokens.values.to_numpy().view(np.uint64) for tokens in pair]
            for pair in zip(items, excerpts)
        )
        tilings = [find_greedy_tiles(*pair, settings.min_match) for pair in sequences]
        lengths = np.array(
            [length for tiles in tilings for _, _, length in tiles], np.int64
        )
        return to_int64_list_array(
            sizes_to_offsets([len(tiles) for tiles in tilings]), lengths
        )

    # Mark the UDF as nondeterministic so the optimizer does not duplicate it in downstream filters.
    tiling_udf = arrow_udf(compute_tile_lengths, "ARRAY<LONG>").asNondeterministic()
    tiled = pairs.withColumn("tiles", tiling_udf("tokens", "excerpt"))
    tile_stats = tiled.selectExpr(
        "*",
        "size(tiles) AS n_tiles",
        "aggregate(tiles, 0L, (a, b) -> a + b) AS covered",
    )
    return tile_stats.selectExpr(
        *KEY,
        "item_id",
        "needed",
        "n_tiles",
        "covered",
        "covered / size(tokens) AS coverage",
    )
