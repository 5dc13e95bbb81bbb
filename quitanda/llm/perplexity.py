"""Score texts with a fitted Pitman-Yor model of any size.

Texts are split into blocks. Each block looks up its distinct words and bigrams in the model's shards, then scores its
tokens locally. The model is never broadcast, and a frequent bigram costs only one lookup per block.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from quitanda.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    factorize_hashes,
    sorted_unique,
)
from quitanda.llm.parcels import (
    MESSAGE_SCHEMA,
    SELF,
    Batches,
    Inbox,
    route_by_receiver,
    shuffle_and_apply,
    pack,
    route_by_key,
    unpack,
)
from quitanda.llm.pitman_yor import (
    KEY_DTYPE,
    PAIR_STATS_DTYPE,
    ModelSummary,
    PitmanYorModel,
    make_entry_dtype,
    tokenize,
)
from quitanda.llm.words import START_TOKEN, HashedWords, split_text_batches
from quitanda.llm.workspace import Workspace
from quitanda.operators.relational import union_by_name

_TEXT_DTYPE = np.dtype([("doc_id", "i8"), ("has_id", "?"), ("tokens", "i8")])
# Each token is stored as an index into its block's sorted vocabulary.
_TOKEN_DTYPE = np.dtype("i4")
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)


def score(docs: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Return one row per row of ``docs``, with the log10 probability of its full ``text`` as ``score``.

    Each token's predictive probability is averaged over the sampled seating arrangements. The other output columns
    are ``doc_id``, ``n_tokens`` (including the end token), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (from a unigram model with add-0.5 smoothing) and ``perplexity``.

    A null or empty text is a single end token. Duplicate rows are kept and get identical scores, and ids may be null.
    Other columns are ignored. Empty input returns an empty result, and a model fitted on no data scores every text 0.
    """
    summary = model.summary
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    tokenized = texts.mapInArrow(
        partial(_tokenize_blocks, summary.settings.block_bytes),
        "texts BINARY, words BINARY, tokens BINARY",
    )
    with Workspace(docs.sparkSession) as workspace:
        blocks = workspace.store(
            tokenized.withColumn("block", monotonically_increasing_id())
        )

        def fetch_stats(kind: str, entries: DataFrame, facts: np.dtype) -> DataFrame:
            requests = blocks.mapInArrow(
                partial(_build_lookup_requests, kind, summary.shards),
                from_arrow_schema(MESSAGE_SCHEMA),
            )
            return workspace.store(
                shuffle_and_apply(
                    entries.union(requests),
                    partial(_serve_lookup_requests, kind, facts),
                )
            )

        responses = [
            fetch_stats("pair", model.pairs, PAIR_STATS_DTYPE),
            fetch_stats("word", model.words, summary.settings.word_facts),
        ]
        unpivot_sql = (
            "stack(3, 'texts', texts, 'words', words, 'tokens', tokens) AS (kind, data)"
        )
        block_messages = blocks.selectExpr(
            "block AS receiver", f"{SELF}L AS sender", "true AS is_packed", unpivot_sql
        )
        scores = workspace.keep(
            shuffle_and_apply(
                union_by_name([*responses, block_messages]),
                partial(_score_block, summary),
                _SCORE_SCHEMA,
            )
        )
    return scores.selectExpr(
        *(
            "doc_id",
            "n_tokens",
            "n_known",
            f"{summary.tokens}L AS train_tokens",
            "base_score",
            "score",
        ),
        "pow(10, -score / n_tokens) AS perplexity",
    )


def _tokenize_blocks(size: int, batches: Batches) -> Batches:
    for batch in split_text_batches(batches, size):
        tokens = tokenize(batch["text"])
        doc_ids = batch["doc_id"]
        words, word_indices = factorize_hashes(np.append(tokens.hashes, START_TOKEN))
        texts = np.rec.fromarrays(
            [doc_ids.fill_null(0), doc_ids.is_valid(), np.diff(tokens.bounds)],
            dtype=_TEXT_DTYPE,
        )
        arrays = {"texts": texts, "words": words, "tokens": word_indices[:-1]}
        yield pa.record_batch({name: [pack(array)] for name, array in arrays.items()})


def _build_lookup_requests(kind: str, shards: int, batches: Batches) -> Batches:
    for batch in batches:
        for texts, words, tokens, block_id in zip(*batch.columns):
            keys = unpack(words, KEY_DTYPE)
            if kind == "pair":
                hashed_words = HashedWords(
                    keys[unpack(tokens, _TOKEN_DTYPE)],
                    sizes_to_offsets(unpack(texts, _TEXT_DTYPE)["tokens"]),
                )
                keys = sorted_unique(
                    combine_hashes(hashed_words.previous(), hashed_words.hashes)
                )
            yield route_by_key(kind, block_id.as_py(), keys, keys, shards)


def _serve_lookup_requests(
    kind: str, facts: np.dtype, shard: int, parcels: Batches
) -> Batches:
    """Serve a stream of lookup requests, returning zeros for missing keys. The shard's entries must arrive first."""
    keys = np.zeros(1, KEY_DTYPE)
    stats = np.zeros(1, facts)
    for inbox in (Inbox([batch]) for batch in parcels):
        if len(entries := inbox.records("entries", make_entry_dtype(facts))):
            keys = np.append(keys, entries["key"])
            stats = np.append(stats, entries["facts"])
            sort_order = np.argsort(keys, kind="stable")
            keys = keys[sort_order]
            stats = stats.take(sort_order)
        requested_keys, senders = inbox.with_senders(kind, KEY_DTYPE)
        indices = np.searchsorted(keys, requested_keys, "right") - 1
        yield route_by_receiver(
            kind,
            shard,
            senders,
            stats.take(indices * (keys[indices] == requested_keys)),
        )


def _score_block(summary: ModelSummary, _block: int, parcels: Batches) -> Batches:
    inbox, settings = Inbox(parcels), summary.settings
    texts = inbox.records("texts", _TEXT_DTYPE)
    words = inbox.records("words", KEY_DTYPE)
    tokens = inbox.records("tokens", _TOKEN_DTYPE)
    text_starts = sizes_to_offsets(texts["tokens"])[:-1]
    contexts = np.roll(tokens, 1)
    contexts[text_starts] = np.searchsorted(words, START_TOKEN)
    _, pair_indices = factorize_hashes(combine_hashes(words[contexts], words[tokens]))
    pair_stats = inbox.records("pair", PAIR_STATS_DTYPE)
    word_stats = inbox.records("word", settings.word_facts)

    discount = settings.discount
    strength = settings.strength
    num_outcomes = summary.vocabulary + 1
    masses = (pair_stats["count"] - discount * pair_stats["tables"] / settings.samples)[
        pair_indices
    ]
    for sample, root_customers, root_tables in zip(
        word_stats["samples"].T, summary.root_customers, summary.root_tables
    ):
        uniform_mass = (strength + discount * root_tables) / num_outcomes
        root_masses = (
            sample["root_customers"] - discount * sample["root_tables"] + uniform_mass
        )
        backoff = (
            (strength + discount * sample["tables"])
            / (strength + root_customers)
            / settings.samples
        )
        masses += backoff[contexts] * root_masses[tokens]
    token_metrics = (
        (word_stats["count"] > 0)[tokens],
        np.log10((word_stats["count"] + 0.5) / (summary.tokens + 0.5 * num_outcomes))[
            tokens
        ],
        np.log10(masses / (strength + word_stats["customers"])[contexts]),
    )
    doc_ids = pa.array(texts["doc_id"].copy(), mask=~texts["has_id"])
    totals = (np.add.reduceat(values, text_starts) for values in token_metrics)
    yield pa.record_batch(
        [doc_ids, texts["tokens"].copy(), *totals], schema=_SCORE_SCHEMA
    )
