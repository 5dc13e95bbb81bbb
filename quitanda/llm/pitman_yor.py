"""Fit a hierarchical Pitman-Yor bigram model (Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor
Processes", 2006).

In Chinese restaurant process terms, each context word is a restaurant, the tokens that follow it are its customers,
and each distinct following word is a dish. Each table adds one customer to the root restaurant, the parent shared by
all contexts. The root's base distribution is uniform over the vocabulary plus one unknown word. Gibbs sampling
alternates between the two levels:

* Word shards resample the root seating. They then sample each word's root probability and each restaurant's new-table
  weight, an auxiliary Gamma variable. Given those, the dishes of all context restaurants are independent.
* Pair shards resample the seating of their dishes and send the table counts back to the word shards.

Dishes are sharded by (context, word), so the restaurant of a frequent word is spread across all tasks. A dish with one
customer always has exactly one table and is excluded from sampling. Only a few totals are collected to the driver.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from quitanda.llm.arrays import (
    combine_hashes,
    factorize_hashes,
    argsort_hashes,
    is_run_start,
)
from quitanda.llm.parcels import (
    MESSAGE_SCHEMA,
    Batches,
    Inbox,
    route_by_receiver,
    shuffle_and_apply,
    sum_totals,
    kept,
    filter_by_kind,
    route_by_key,
)
from quitanda.llm.seating import (
    init_seating,
    resample_seating,
    resize_seating,
    count_tables,
)
from quitanda.llm.words import (
    SPLIT_ON_WHITESPACE,
    HashedWords,
    hash_words,
    split_text_batches,
)
from quitanda.llm.workspace import Workspace
from quitanda.operators.relational import union_by_name

END_TOKEN = np.uint64(2)
KEY_DTYPE = np.dtype("u8")
# Per-bigram statistics: the occurrence count, and the table count summed over all samples.
PAIR_STATS_DTYPE = np.dtype([("count", "i8"), ("tables", "i8")])

_INT_DTYPE = np.dtype("i8")
_PAIR_DTYPE = np.dtype([("context", "u8"), ("word", "u8"), ("count", "i8")])
# Per-word counts: occurrences and distinct contexts, then the customers and distinct dishes of its own restaurant.
_WORD_COUNTS_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("count", "i8"),
        ("contexts", "i8"),
        ("customers", "i8"),
        ("dishes", "i8"),
    ]
)
# A dish with more than one customer. Its context and word are indices into the shard's vocabulary.
_DISH_DTYPE = np.dtype(
    [("context", "i4"), ("word", "i4"), ("count", "i8"), ("tables", "i8")]
)
# Table counts, excluding each dish's first table: with the word as context ("inside") and as dish ("serving").
_TABLE_REPORT_DTYPE = np.dtype([("key", "u8"), ("inside", "i8"), ("serving", "i8")])
_DRAW_DTYPE = np.dtype([("appetite", "f4"), ("mass", "f4")])
_SAMPLE_DTYPE = np.dtype(
    [("tables", "i8"), ("root_customers", "i8"), ("root_tables", "i8")]
)
_CONTEXT_STATE_KINDS = ("words", "menu", "openers")
_ROOT_STATE_KINDS = ("guests", "openers")


@dataclass(frozen=True)
class PitmanYorSettings:
    """Prior hyperparameters shared by all restaurants, and Gibbs sampler settings."""

    discount: float = 0.8
    strength: float = 10.0
    # Each round exchanges table counts between the two levels. Samples after the burn-in rounds are averaged.
    burn_in: int = 2
    samples: int = 3
    sweeps_per_round: int = 2
    seed: int = 42
    # Bytes of text per shard and per block. Bounds the memory used by a task.
    block_bytes: int = 6 << 20

    def __post_init__(self):
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "discount must lie between 0 and 1, and strength must be positive"
            )
        if (
            self.burn_in < 0
            or min(self.samples, self.sweeps_per_round, self.block_bytes) < 1
        ):
            raise ValueError(
                "samples, sweeps_per_round and block_bytes must be at least 1, and burn_in at least 0"
            )

    @property
    def word_facts(self) -> np.dtype:
        """The dtype of per-word statistics: occurrence count, restaurant customer count, and per-sample counts."""
        return np.dtype(
            [
                ("count", "i8"),
                ("customers", "i8"),
                ("samples", _SAMPLE_DTYPE, (self.samples,)),
            ]
        )


DEFAULTS = PitmanYorSettings()


@dataclass(frozen=True)
class ModelSummary:
    """Global model statistics. Root customer and table counts have one value per sample."""

    settings: PitmanYorSettings
    shards: int
    tokens: int
    vocabulary: int
    root_customers: tuple[float, ...]
    root_tables: tuple[float, ...]


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model. ``words`` and ``pairs`` hold the ``entries`` messages of each shard."""

    summary: ModelSummary
    words: DataFrame
    pairs: DataFrame


def make_entry_dtype(stats_dtype: np.dtype) -> np.dtype:
    """Return the dtype of a model entry: a key and its statistics."""
    return np.dtype([("key", KEY_DTYPE), ("facts", stats_dtype)])


def tokenize(texts: pa.Array) -> HashedWords:
    """Lowercase A-Z, split on ASCII whitespace, hash the words, and append ``END_TOKEN`` to each text."""
    words = hash_words(pc.ascii_lower(texts), SPLIT_ON_WHITESPACE)
    return HashedWords(
        np.insert(words.hashes, words.bounds[1:], END_TOKEN),
        words.bounds + np.arange(len(words.bounds)),
    )


def fit(docs: DataFrame, settings: PitmanYorSettings = DEFAULTS) -> PitmanYorModel:
    """Fit the model on all tokens in the ``text`` column, without pruning words or bigrams.

    A null or empty text contributes one end token, duplicate rows are all counted, and other columns are ignored.
    Empty input yields a model with only the unknown word. Sampling is seeded per shard and round, so the result is
    independent of input partitioning and task retries.
    """
    texts = docs.select("text")
    shards = ceil(
        texts.selectExpr("nvl(sum(octet_length(text) + 1), 1)").first()[0]
        / settings.block_bytes
    )
    rng = np.random.default_rng(settings.seed)
    with Workspace(docs.sparkSession) as workspace:
        pair_counts = texts.mapInArrow(
            partial(_count_pairs, settings, shards), from_arrow_schema(MESSAGE_SCHEMA)
        )
        initial_state = context_state = workspace.store(
            shuffle_and_apply(
                pair_counts, partial(_init_restaurants, settings.samples, shards)
            )
        )
        word_counts = root_state = workspace.store(
            shuffle_and_apply(filter_by_kind(initial_state, "census"), _count_words)
        )
        num_tokens, vocab_size = sum_totals(word_counts, 2)
        root_tables, samples, root_sizes = vocab_size, [], []
        last_round = settings.burn_in + settings.samples
        for number in range(last_round + 1):
            root_weight = _sample_new_table_weight(root_tables, settings, rng) / (
                vocab_size + 1
            )
            root_inputs = union_by_name(
                [
                    word_counts,
                    filter_by_kind(root_state, *_ROOT_STATE_KINDS),
                    filter_by_kind(context_state, "report"),
                ]
            )
            root_state = workspace.store(
                shuffle_and_apply(
                    root_inputs, partial(_resample_root, settings, number, root_weight)
                )
            )
            root_customers, root_tables, root_mass = sum_totals(root_state, 3)
            if number > settings.burn_in:
                samples.append(filter_by_kind(root_state, "sample"))
                root_sizes.append((root_customers, root_tables))
            if number < last_round:
                resample_fn = partial(
                    _resample_contexts,
                    settings,
                    shards,
                    number,
                    root_mass + root_weight,
                )
                previous_state, draws = context_state, filter_by_kind(
                    root_state, "draw"
                )
                context_state = workspace.store(
                    shuffle_and_apply(
                        filter_by_kind(previous_state, *_CONTEXT_STATE_KINDS).union(
                            draws
                        ),
                        resample_fn,
                    )
                )
                if previous_state is not initial_state:
                    workspace.release(previous_state)
        words = workspace.keep(
            shuffle_and_apply(
                union_by_name([word_counts, *samples]),
                partial(_build_word_entries, settings),
            )
        )
        repeated_pairs = shuffle_and_apply(
            filter_by_kind(context_state, "words", "menu"), _build_pair_entries
        )
        pairs = workspace.keep(
            filter_by_kind(initial_state, "entries").union(repeated_pairs)
        )
    return PitmanYorModel(
        ModelSummary(
            settings, shards, int(num_tokens), int(vocab_size), *zip(*root_sizes)
        ),
        words,
        pairs,
    )


def _build_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _sample_new_table_weight(
    table_counts: np.ndarray | float,
    settings: PitmanYorSettings,
    rng: np.random.Generator,
) -> np.ndarray | float:
    """Sample a restaurant's new-table weight from a Gamma with mean ``strength + discount * table_counts``."""
    return rng.gamma(
        settings.strength / settings.discount + table_counts, settings.discount
    )


def _sum_pair_counts(
    contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by (context, word) and return the sorted keys and the aggregated pairs."""
    keys = combine_hashes(contexts, words)
    order = argsort_hashes(keys)
    run_starts = np.flatnonzero(is_run_start(keys[order]))
    first_idx = order[run_starts]
    return keys[first_idx], _build_records(
        _PAIR_DTYPE,
        contexts[first_idx],
        words[first_idx],
        np.add.reduceat(counts[order], run_starts),
    )


def _build_vocabulary(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary of the pairs, and their context and word indices into it."""
    vocab, indices = factorize_hashes(np.concatenate([pairs["context"], pairs["word"]]))
    return vocab, *np.split(indices, 2)


def _count_pairs(settings: PitmanYorSettings, shards: int, batches: Batches) -> Batches:
    for batch in split_text_batches(batches, settings.block_bytes):
        tokens = tokenize(batch["text"])
        keys, pairs = _sum_pair_counts(
            tokens.previous(), tokens.hashes, np.ones(len(tokens.hashes), np.int64)
        )
        yield route_by_key("pairs", 0, keys, pairs, shards)


def _init_restaurants(
    samples: int, shards: int, shard: int, parcels: Batches
) -> Batches:
    """Aggregate a shard's pairs, send partial counts to the word shards, and set up sampling for repeated pairs."""
    pairs = Inbox(parcels).records("pairs", _PAIR_DTYPE)
    keys, pairs = _sum_pair_counts(pairs["context"], pairs["word"], pairs["count"])
    vocab, context_idx, word_idx = _build_vocabulary(pairs)
    partial_counts = [
        np.bincount(indices, weights, len(vocab))
        for indices in (word_idx, context_idx)
        for weights in (pairs["count"], None)
    ]
    yield route_by_key(
        "census",
        shard,
        vocab,
        _build_records(_WORD_COUNTS_DTYPE, vocab, *partial_counts),
        shards,
    )

    is_repeated = pairs["count"] > 1
    yield kept(
        "entries",
        shard,
        _build_records(
            make_entry_dtype(PAIR_STATS_DTYPE),
            keys[~is_repeated],
            np.array((1, samples), PAIR_STATS_DTYPE),
        ),
    )
    vocab, context_idx, word_idx = _build_vocabulary(pairs[is_repeated])
    yield kept("words", shard, vocab)
    yield kept(
        "menu",
        shard,
        _build_records(
            _DISH_DTYPE, context_idx, word_idx, pairs["count"][is_repeated], 0
        ),
    )
    yield route_by_key(
        "report", shard, vocab, _build_records(_TABLE_REPORT_DTYPE, vocab, 0, 0), shards
    )


def _count_words(shard: int, parcels: Batches) -> Batches:
    partial_counts = Inbox(parcels).records("census", _WORD_COUNTS_DTYPE)
    keys, word_idx = factorize_hashes(partial_counts["key"])
    word_counts = _build_records(
        _WORD_COUNTS_DTYPE,
        keys,
        *(
            np.bincount(word_idx, partial_counts[name])
            for name in _WORD_COUNTS_DTYPE.names[1:]
        ),
    )
    yield kept(
        "census",
        shard,
        word_counts,
        [
            float(word_counts["count"].sum()),
            float(np.count_nonzero(word_counts["count"])),
        ],
    )


def _resample_root(
    settings: PitmanYorSettings,
    number: int,
    weight: float,
    shard: int,
    parcels: Batches,
) -> Batches:
    """Resample the root seating from the context table counts, then sample the weights for the next context step."""
    inbox = Inbox(parcels)
    rng = np.random.default_rng([settings.seed, 1, number, shard])
    word_counts, (reports, senders) = inbox.records(
        "census", _WORD_COUNTS_DTYPE
    ), inbox.with_senders("report", _TABLE_REPORT_DTYPE)
    word_idx = np.searchsorted(word_counts["key"], reports["key"])
    table_counts = word_counts["dishes"] + np.bincount(
        word_idx, reports["inside"], len(word_counts)
    ).astype(np.int64)
    customer_counts = word_counts["contexts"] + np.bincount(
        word_idx, reports["serving"], len(word_counts)
    ).astype(np.int64)

    has_customers = customer_counts > 0
    nonzero_counts = customer_counts[has_customers]
    weights = np.full(has_customers.sum(), weight)
    if number:
        openers = resize_seating(
            inbox.records("openers", _INT_DTYPE),
            inbox.records("guests", _INT_DTYPE),
            nonzero_counts,
        )
    else:
        openers = init_seating(nonzero_counts, weights, rng)
    for _ in range(settings.sweeps_per_round):
        openers = resample_seating(
            openers, nonzero_counts, weights, settings.discount, rng
        )
    yield from (
        kept(kind, shard, records)
        for kind, records in zip(_ROOT_STATE_KINDS, (nonzero_counts, openers))
    )
    root_tables = np.zeros_like(customer_counts)
    root_tables[has_customers] = count_tables(openers, nonzero_counts)

    mass = (
        rng.gamma(customer_counts - settings.discount * root_tables)
        + weight * has_customers
    )
    yield route_by_receiver(
        "draw",
        shard,
        senders,
        _build_records(
            _DRAW_DTYPE, _sample_new_table_weight(table_counts, settings, rng), mass
        ).take(word_idx),
    )
    # Round the mass up to a multiple of 1/16 so the floating-point sum is exact regardless of shard order.
    totals = [
        float(customer_counts.sum()),
        float(root_tables.sum()),
        ceil(16 * mass.sum()) / 16,
    ]
    yield kept(
        "sample",
        shard,
        _build_records(_SAMPLE_DTYPE, table_counts, customer_counts, root_tables),
        totals,
        sender=number,
    )


def _resample_contexts(
    settings: PitmanYorSettings,
    shards: int,
    number: int,
    root_mass: float,
    shard: int,
    parcels: Batches,
) -> Batches:
    """Resample the seating of a shard's dishes given the sampled word weights, and report the table counts."""
    inbox = Inbox(parcels)
    rng = np.random.default_rng([settings.seed, 2, number, shard])
    vocab = inbox.records("words", KEY_DTYPE)
    dishes = inbox.records("menu", _DISH_DTYPE)
    draws = inbox.records("draw", _DRAW_DTYPE)
    customer_counts = dishes["count"].copy()
    weights = (
        draws["appetite"][dishes["context"]].astype(np.float64)
        * draws["mass"][dishes["word"]]
        / root_mass
    )
    openers = (
        inbox.records("openers", _INT_DTYPE)
        if number
        else init_seating(customer_counts, weights, rng)
    )
    for _ in range(settings.sweeps_per_round):
        openers = resample_seating(
            openers, customer_counts, weights, settings.discount, rng
        )
    table_counts = count_tables(openers, customer_counts)
    if number >= settings.burn_in:
        dishes["tables"] += table_counts
    yield from (
        kept(kind, shard, records)
        for kind, records in zip(_CONTEXT_STATE_KINDS, (vocab, dishes, openers))
    )
    extra_tables = (
        np.bincount(dishes[field], table_counts - 1, len(vocab))
        for field in ("context", "word")
    )
    yield route_by_key(
        "report",
        shard,
        vocab,
        _build_records(_TABLE_REPORT_DTYPE, vocab, *extra_tables),
        shards,
    )


def _build_word_entries(
    settings: PitmanYorSettings, shard: int, parcels: Batches
) -> Batches:
    inbox = Inbox(parcels)
    word_counts = inbox.records("census", _WORD_COUNTS_DTYPE)
    samples = inbox.records("sample", _SAMPLE_DTYPE).reshape(settings.samples, -1)
    stats = _build_records(
        settings.word_facts, word_counts["count"], word_counts["customers"], samples.T
    )
    yield kept(
        "entries",
        shard,
        _build_records(make_entry_dtype(stats.dtype), word_counts["key"], stats),
    )


def _build_pair_entries(shard: int, parcels: Batches) -> Batches:
    inbox = Inbox(parcels)
    vocab = inbox.records("words", KEY_DTYPE)
    dishes = inbox.records("menu", _DISH_DTYPE)
    keys = combine_hashes(vocab[dishes["context"]], vocab[dishes["word"]])
    stats = dishes[list(PAIR_STATS_DTYPE.names)]
    yield kept(
        "entries",
        shard,
        _build_records(make_entry_dtype(PAIR_STATS_DTYPE), keys, stats),
    )
