"""Select documents that resemble a target corpus using importance resampling.

The target and the raw corpus each get a generative model, a distribution over hashed unigrams and bigrams. A
document's importance weight is the ratio of its probabilities under the two, and the Gumbel top-k trick samples
documents by weight without replacement (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). Texts are scanned but never shuffled; only fixed-size count vectors are collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from quitanda.functions.sampling import is_sampled
from quitanda.llm.arrays import GOLDEN_GAMMA, combine_hashes
from quitanda.llm.identity import KEY, KEY_SCHEMA, select_with_key
from quitanda.llm.words import (
    ISOLATE_PUNCTUATION,
    HashedWords,
    hash_words,
    split_text_batches,
)
from quitanda.llm.workspace import Workspace
from quitanda.operators.ranking import with_row_numbers

# All bigrams that repeat a word share this hash, because individually they are too rare to learn from.
_REPEATED_WORD_HASH = GOLDEN_GAMMA


@dataclass(frozen=True)
class ImportanceSettings:
    """Parameters for importance resampling."""

    # N-grams are hashed into 2 ** bucket_bits buckets.
    bucket_bits: int = 13
    # The target model is fitted on a random sample of at most this many of the documents labelled good.
    max_target_docs: int = 1_000_000
    seed: int = 42

    def __post_init__(self):
        if not 1 <= self.bucket_bits <= 22:
            raise ValueError("bucket_bits must lie between 1 and 22")


DEFAULTS = ImportanceSettings()


def select_target_docs(
    docs: DataFrame, labels: DataFrame, settings: ImportanceSettings = DEFAULTS
) -> DataFrame:
    """Return the documents whose ``quality`` in ``labels`` is 1, downsampled to ``max_target_docs`` if needed."""
    good_ids = labels.filter("quality = 1").select("doc_id")
    # Downsample first so that a huge label table does not pass through the single task that applies the limit.
    candidate_ids = good_ids.filter(
        is_sampled(
            2 * settings.max_target_docs / max(good_ids.count(), 1),
            settings.seed,
            "doc_id",
        )
    )
    sampled_ids = candidate_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(
        settings.max_target_docs
    )
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def estimate_good_share(
    docs: DataFrame, labels: DataFrame, margin: float = 1.5
) -> float:
    """Estimate the fraction of good documents from those with a ``quality`` label; return 1 if none is labelled.

    The estimate is raised by ``margin`` standard errors, since losing good text costs more than keeping a little junk.
    """
    labelled = labels.filter("quality IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    is_good_sql = "double(quality = 1)"
    return labelled.selectExpr(
        f"least(avg({is_good_sql}) + {margin} * stddev_pop({is_good_sql}) / sqrt(count(*)), 1D)"
    ).first()[0]


def resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: float,
    settings: ImportanceSettings = DEFAULTS,
) -> DataFrame:
    """Sample a ``fraction`` of the documents, weighted by their similarity to the ``target`` texts.

    Returns one row per document: its ``KEY``, ``doc_id``, ``log_weight``, ``sample_key`` (the log weight plus Gumbel
    noise), ``draw`` (its 1-based sampling rank), and whether it is ``kept``.

    A null or empty text has log weight 0, as does every text if the target is empty. The noise is a hash of the
    seed and the document, so results are deterministic; ties go to the smaller id. Duplicate rows each count in the
    raw model, but are sampled as one document. Ids may be null. Other columns are ignored, and empty input yields
    an empty result.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must lie between 0 and 1")
    log_ratios = compute_log_ratios(
        _count_ngrams_by_bucket(target, settings.bucket_bits),
        _count_ngrams_by_bucket(docs, settings.bucket_bits),
    )
    uniform_sql = f"(shiftrightunsigned(xxhash64({settings.seed}L, doc_key, text_key), 12) + 0.5D) / {2**52}"
    with Workspace(docs.sparkSession) as workspace:
        log_weights = _compute_log_weights(
            docs, log_ratios, settings.bucket_bits
        ).distinct()
        perturbed = workspace.store(
            log_weights.selectExpr(
                "*", f"log_weight - ln(-ln({uniform_sql})) AS sample_key"
            )
        )
        ranked = with_row_numbers(perturbed, [], [desc("sample_key"), *KEY], "draw")
        return ranked.withColumn(
            "kept", col("draw") <= round(fraction * perturbed.count())
        )


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Compute each bucket's log ratio of target-model probability to raw-model probability.

    The target model is smoothed towards the raw one, so buckets missing from a small target have little effect.
    """
    num_buckets = len(raw_counts)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    return np.log(
        (target_counts + num_buckets * raw_probs)
        / (target_counts.sum() + num_buckets)
        / raw_probs
    )


def _hash_ngram_buckets(words: HashedWords, bucket_bits: int) -> np.ndarray:
    """Return a two-row array: the bucket of each word, and the bucket of the bigram ending at that word."""
    prev_hashes = words.previous()
    bigram_hashes = np.where(
        prev_hashes == words.hashes,
        _REPEATED_WORD_HASH,
        combine_hashes(prev_hashes, words.hashes),
    )
    return (np.stack([words.hashes, bigram_hashes]) >> (64 - bucket_bits)).view(
        np.int64
    )


def _count_ngrams_by_bucket(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bucket_bits, np.int64)
        for batch in split_text_batches(batches):
            counts += np.bincount(
                _hash_ngram_buckets(
                    hash_words(batch["text"], ISOLATE_PUNCTUATION), bucket_bits
                ).ravel(),
                None,
                len(counts),
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "ngrams": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket LONG, ngrams LONG"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["ngrams"].to_numpy(), 1 << bucket_bits
    )


def _compute_log_weights(
    docs: DataFrame, log_ratios: np.ndarray, bucket_bits: int
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = hash_words(batch["text"], ISOLATE_PUNCTUATION)
            log_weights = words.totals(
                log_ratios[_hash_ngram_buckets(words, bucket_bits)].sum(axis=0)
            )
            yield batch.drop_columns("text").append_column(
                "log_weight", pa.array(log_weights)
            )

    texts = select_with_key(docs, "bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(
        score_partition, f"{KEY_SCHEMA}, doc_id LONG, log_weight DOUBLE"
    )
